"""Filter a large stored table by key without shuffling the whole table.

A batch can have too many keys to broadcast yet match only a small fraction of a table. The table is therefore
prefiltered map-side with a Bloom filter of those keys (``Sieve``), and only candidate rows reach the exact join.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import accumulate
from operator import and_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.sources.files import SharedPath
from tillwright.sources.scratch import materialize

# Session config key for the minimum stored table size at which Bloom filtering is worthwhile.
LARGE_TABLE_BYTES = "spark.tillwright.largeTableBytes"
_DEFAULT_LARGE_TABLE_BYTES = 2**22
# Conservative size estimate per key. Key sets that fit within the large-table threshold are broadcast directly.
_BYTES_PER_BROADCAST_KEY = 256

# Four bits per key and five keys per 64-bit word give about 1% false positives. The rate rises past ``_MOST_WORDS``.
_BITS = " | ".join(
    f"shiftleft(1L, int(shiftright(_digest, {6 * n}) & 63))" for n in range(4)
)
_KEYS_PER_WORD = 5
_MOST_WORDS = 2**22
# Keys are shuffled by block of words, so a key's word offset within the block and its 24 hash bits fit in one integer.
_WORDS_PER_BLOCK = 2**7


@dataclass(frozen=True)
class Sieve:
    """A deterministic Bloom filter with some false positives but no false negatives. Keys with a null never match."""

    columns: Sequence[str]
    word: Column
    words: DataFrame

    @classmethod
    def of(cls, keys_df: DataFrame, count: int) -> "Sieve":
        """Build a Bloom filter from ``keys_df``, sized for approximately ``count`` keys."""
        word_index = F.pmod(
            F.shiftright("_digest", 24),
            F.lit(min(count // _KEYS_PER_WORD + 1, _MOST_WORDS)),
        )
        packed_key = F.expr(
            f"int(shiftleft(_word % {_WORDS_PER_BLOCK}, 24) | (_digest & {2**24 - 1}))"
        )
        words_df = (
            keys_df.select(F.xxhash64(*keys_df.columns).alias("_digest"))
            .withColumn("_word", word_index)
            .groupBy(F.expr(f"_word DIV {_WORDS_PER_BLOCK}").alias("_block"))
            .agg(F.collect_set(packed_key).alias("_keys"))
            .select("_block", F.explode("_keys").alias("_digest"))
            .groupBy("_block", F.shiftright("_digest", 24).alias("_place"))
            .agg(F.expr(f"bit_or({_BITS}) AS _bits"))
            .selectExpr(f"_block * {_WORDS_PER_BLOCK} + _place AS _word", "_bits")
        )
        return cls(keys_df.columns, word_index, materialize(words_df))

    def mark(self, df: DataFrame) -> DataFrame:
        """Flag possible matches in ``_caught``. Key column types must match those used to build the filter."""
        has_non_null_key = reduce(
            and_, (F.col(column).isNotNull() for column in self.columns)
        )
        return (
            df.withColumn("_digest", F.xxhash64(*self.columns))
            .join(F.broadcast(self.words), self.word == F.col("_word"), "left")
            .select(
                *df.columns,
                (has_non_null_key & F.expr(f"(~_bits & ({_BITS})) <=> 0")).alias(
                    "_caught"
                ),
            )
        )

    def caught(self, df: DataFrame) -> DataFrame:
        return self.mark(df).filter("_caught").drop("_caught")

    def missed(self, df: DataFrame) -> DataFrame:
        return self.mark(df).filter("NOT _caught").drop("_caught")


class KeySet:
    """A set of join keys for filtering tables that have the same key column names. Null keys never match.

    Filtering a large table reads the keys several times, so they are materialized first unless ``is_stored`` is set.
    """

    def __init__(self, keys_df: DataFrame, is_stored: bool = False):
        self._keys = keys_df
        self._is_stored = is_stored
        self._columns = keys_df.columns

    def narrow(self, df: DataFrame) -> DataFrame:
        """Prefilter ``df`` by key ahead of an exact join. The result may include false positives."""
        return (
            self._sieve.caught(df) if self._sieves(df) else self._join(df, "left_semi")
        )

    def keep(self, df: DataFrame) -> DataFrame:
        """Return exactly the rows of ``df`` whose key is in the set (semi join)."""
        if not self._sieves(df):
            return self._join(df, "left_semi")
        return self._sieve.caught(df).join(self._stored, self._columns, "left_semi")

    def drop(self, df: DataFrame) -> DataFrame:
        """Return exactly the rows whose key is not in the set (anti join). For dropped rows, only keys are shuffled."""
        if not self._sieves(df):
            return self._join(df, "left_anti")
        candidate_keys_df = self._sieve.caught(df.select(self._columns)).distinct()
        false_positives = KeySet(
            candidate_keys_df.join(self._stored, self._columns, "left_anti")
        )
        return false_positives.keep(df).unionByName(self._sieve.missed(df))

    def _sieves(self, df: DataFrame) -> bool:
        key_types_match = df.select(self._columns).dtypes == self._keys.dtypes
        return key_types_match and _is_large(df) and not self._is_small

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        keys_df = (
            F.broadcast(self._stored)
            if _is_large(df) and self._is_small
            else self._keys
        )
        return df.join(keys_df, self._columns, how)

    @cached_property
    def _stored(self) -> DataFrame:
        return self._keys if self._is_stored else materialize(self._keys)

    @cached_property
    def _count(self) -> int:
        return self._stored.count()

    @cached_property
    def _is_small(self) -> bool:
        return self._count * _BYTES_PER_BROADCAST_KEY <= _get_large_table_threshold(
            self._keys.sparkSession
        )

    @cached_property
    def _sieve(self) -> Sieve:
        return Sieve.of(self._stored, self._count)


def _is_large(df: DataFrame) -> bool:
    spark = df.sparkSession
    threshold = _get_large_table_threshold(df.sparkSession)
    return any(
        size >= threshold
        for size in accumulate(
            SharedPath(spark, unquote(f)).size() for f in df.inputFiles()
        )
    )


def _get_large_table_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(LARGE_TABLE_BYTES, str(_DEFAULT_LARGE_TABLE_BYTES)))
