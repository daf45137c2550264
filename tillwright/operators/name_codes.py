"""Short codes for customers' names, so that a shuffle of purchases doesn't carry the same texts over and over.

A few thousand first and last names cover most people. The commonest are numbered in a table of bounded size, which
is broadcast. Any other half of a name travels as text, so every name comes back exactly as it was.
The commoner a half, the smaller its code, so that the upper bytes of most codes are alike and compress well.
"""

from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NAME = ["last_name", "first_name"]
# Two names are equal just if these columns are.
CODED_NAME = ["name_code", "rare_last_name", "rare_first_name"]

# A name's code has that of the first name in so many low bits, and that of the last name above them.
_CODE_BITS = 16
# A half's code is below this; 0 stands for one that has none.
_CODES = 2**_CODE_BITS
_LONGEST_CODED_HALF = 64


class NameEncoder:
    """The codes for the names of ``customers``. They depend on its rows alone, not on their order or division."""

    def __init__(self, customers: DataFrame):
        self._halves = (
            customers.select(F.explode(F.array(*NAME)).alias("half"))
            .filter(F.length("half") <= _LONGEST_CODED_HALF)
            .groupBy("half")
            .count()
            .orderBy(F.desc("count"), "half")
            .limit(_CODES - 1)
            .agg(
                F.sort_array(F.collect_list(F.struct(-F.col("count"), "half"))).alias(
                    "ranked"
                )
            )
            .select(F.posexplode("ranked.half"))
            .selectExpr("pos + 1L AS code", "col AS half")
        )

    @cached_property
    def by_code(self) -> pa.Array:
        """The half that each code stands for, as ``decoded_halves`` takes them."""
        halves = self._halves.toArrow().sort_by("code")["half"]
        return pa.concat_arrays([pa.nulls(1, halves.type), *halves.chunks])

    def encode(self, rows: DataFrame) -> DataFrame:
        """Put ``CODED_NAME`` in the place of ``NAME``."""
        others = [column for column in rows.columns if column not in NAME]
        for half in NAME:
            rows = rows.join(
                F.broadcast(self._halves.toDF(f"{half}_code", half)), half, "left"
            )
        return rows.selectExpr(
            *others,
            f"nvl(last_name_code, 0) * {2**_CODE_BITS} + nvl(first_name_code, 0) AS name_code",
            *(f"IF({half}_code IS NULL, {half}, NULL) AS rare_{half}" for half in NAME),
        )

    def decode(self, rows: DataFrame) -> DataFrame:
        """Add ``NAME`` beside ``CODED_NAME``, without moving any row."""
        for half, code in zip(
            NAME, (f"name_code DIV {2**_CODE_BITS}", f"name_code % {2**_CODE_BITS}")
        ):
            found = rows.join(
                F.broadcast(self._halves), F.expr(f"{code} = code"), "left"
            )
            rows = found.select(
                *rows.columns, F.coalesce("half", f"rare_{half}").alias(half)
            )
        return rows


def decode_name_columns(rows: pa.Table, by_code: pa.Array) -> list[pa.Array]:
    """Within a task, the ``NAME`` columns of rows that have ``CODED_NAME``."""
    codes = divmod(rows["name_code"].to_numpy(), 2**_CODE_BITS)
    return [
        pc.coalesce(by_code.take(code), rows[f"rare_{half}"].combine_chunks())
        for half, code in zip(NAME, codes)
    ]
