"""Column expressions for exact monetary amounts with cent precision."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwright.schemas import MONEY

_PRICE_PATTERN = r"\A-?[0-9]{1,15}(\.[0-9]+)?\z"


def parse_price(text: Column) -> Column:
    """Parse a price such as ``$4.99``, rounding to cents with ties away from zero; null if it is not numeric."""
    numeric_text = F.trim(F.replace(text, F.lit("$")))
    return F.when(numeric_text.rlike(_PRICE_PATTERN), numeric_text.try_cast(MONEY))


def line_amount(price: Column | str) -> Column:
    """Multiply ``price`` by the order line's ``quantity``; null if either is null."""
    price = F.col(price) if isinstance(price, str) else price
    return (price * F.col("quantity")).cast(MONEY)


def total(amounts: Column | str) -> Column:
    """Sum the non-null amounts in a group; null if there are none."""
    return F.sum(amounts).cast(MONEY)


def zero_money() -> Column:
    return F.lit(0).cast(MONEY)
