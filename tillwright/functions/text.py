"""Column expressions for parsing, formatting and tokenizing text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwright.schemas import LONG

# Eighteen digits always fit in a 64-bit integer.
_ID_PATTERN = r"\A[0-9]{1,18}\z"
_WORD_PATTERN = r"[\p{L}\p{N}_]+"
# Matches a comma followed by either a complete quoted field or everything up to the next comma.
_CSV_FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*)'


def strip_carriage_return(line: Column) -> Column:
    """Strip the single trailing carriage return left by a CRLF line ending."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def csv_fields(line: Column, quoted: bool = False) -> Column:
    """Split a CSV line into fields. If ``quoted``, double-quoted fields may contain commas and doubled quotes."""
    if not quoted:
        return F.split(line, ",")

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.like('"%"'), unescaped).otherwise(field)

    return F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD_PATTERN)),
        unquote,
    )


def parse_id(text: Column) -> Column:
    """Parse up to 18 ASCII digits as a long; null for any other input, including signs and spaces."""
    return F.when(text.rlike(_ID_PATTERN), text.try_cast(LONG))


def full_name(
    first_name: Column | str = "first_name", last_name: Column | str = "last_name"
) -> Column:
    """Format a full name for reports; null if the first or last name is null."""
    return F.concat(first_name, F.lit(" "), last_name)


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase runs of letters, digits and underscores, keeping duplicates."""
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0)


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase user-entered text for comparison."""
    return F.lower(F.trim(text))
