"""Build JSON by concatenating serialized fragments.

``to_json`` needs the entire nested value in memory. Fragments can be serialized within each partition and
concatenated afterwards, so a large document can be built incrementally.
"""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_string(text: Column | str) -> Column:
    """Serialize text as a quoted and escaped JSON string, or ``null``."""
    return F.btrim(F.to_json(F.array(text)), F.lit("[]"))


def json_number(column: str) -> Column:
    """Serialize a column as a JSON number or ``null``, preserving trailing zeros in decimals."""
    return F.coalesce(F.col(column).cast("string"), F.lit("null"))


def json_array(elements: Column | str) -> Column:
    """Wrap comma-separated JSON values in brackets, or return JSON ``null`` if ``elements`` is null."""
    return F.coalesce(F.concat(F.lit("["), elements, F.lit("]")), F.lit("null"))


def json_object(fields: Mapping[str, Column]) -> Column:
    """Build a JSON object from serialized values, preserving key order."""
    fragments = []
    for key, value in fields.items():
        fragments += [F.lit(("," if fragments else "") + json.dumps(key) + ":"), value]
    return F.concat(F.lit("{"), *fragments, F.lit("}"))
