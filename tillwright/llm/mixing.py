"""Mix sources according to target weights by sampling blocks of words.

1. Each source's documents are concatenated in hash order, and the resulting stream is split into fixed-size blocks.
2. A source's target determines its number of *slots*. Each output shard samples its per-source slot counts from a
   multinomial distribution and takes the next slots from each source.
3. A source's slots cover its blocks once per *epoch*, using a different pseudorandom permutation each time.
4. Slots are joined to blocks by index.

Only counts are shuffled until texts are requested, and each source is distributed across all tasks regardless of size.
Only one row per source is collected to the driver. Words are delimited by ASCII whitespace.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwright.llm.arrays import concat_ranges
from tillwright.llm.permutations import permute
from tillwright.llm.tasks import (
    Columns,
    join_deduplicated_texts,
    map_batches,
    temp_column_name,
)
from tillwright.operators.skew import get_shuffle_partitions
from tillwright.session import map_concurrently
from tillwright.sources.scratch import materialize

MOST_SOURCES = 2**20

_WORD = r"[^\x20\x09-\x0D]+"
_WORD_AND_GAP = rf"{_WORD}[\x20\x09-\x0D]*"
_ROWS_PER_BUCKET = 2**10
_BUCKETS_PER_SOURCE = 2**16
_COPIES_AT_ONCE = 2**12
_FAN_OUT = 256
_QUOTAS = (
    "first_shard long, sources array<long>, firsts array<long>, counts array<long>"
)
_SLOTS = (
    "shard long, position long, source_number long, epoch long, block long, words long"
)


@dataclass(frozen=True)
class Mixture:
    """A sampled mixture of sources.

    ``sources``: ``source_number``, ``source``, ``source_size`` and ``target``.
    ``layout``: each input row's ``document`` key, ``size`` and ``start`` offset in its source's word stream.
    ``slots``: the source ``block`` and number of ``words`` for each ``position`` of each output ``shard``.
    """

    docs: DataFrame
    block_words: int
    sources: DataFrame
    layout: DataFrame
    slots: DataFrame

    def pieces(self) -> DataFrame:
        """Return one row per slot and overlapping document, with the sampled span as ``first_word`` and ``n_words``."""
        block_range = F.expr(
            f"sequence(start DIV {self.block_words}, (start + size - 1) DIV {self.block_words})"
        )
        blocks_df = self.layout.filter("size > 0").withColumn(
            "block", F.explode(block_range)
        )
        block_offset = F.col("block") * self.block_words - F.col("start")
        first_word = F.greatest(block_offset, F.lit(0))
        span_cols = {
            "first_word": first_word,
            "n_words": F.least(block_offset + F.col("words"), "size") - first_word,
        }
        return (
            self.slots.join(blocks_df, ["source_number", "block"])
            .withColumns(span_cols)
            .filter("n_words > 0")
        )

    def usage(self) -> DataFrame:
        """Return the number of words sampled from each input row.

        The columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (words sampled) and ``source``.
        """
        join_keys = ["source_number", "start", "size"]
        sampled_df = (
            self.pieces().groupBy(*join_keys).agg(F.sum("n_words").alias("taken"))
        )
        joined_df = self.layout.join(sampled_df, join_keys, "left").join(
            F.broadcast(self.sources), "source_number"
        )
        return joined_df.select(
            "document.doc_id", "size", "source_size", "target", "taken", "source"
        ).fillna(0, "taken")

    def documents(self) -> DataFrame:
        """Return one row per sampled document and epoch, with the input columns and only sampled words in ``text``."""
        key_col = temp_column_name()
        spans_col = temp_column_name()
        sampled = self.pieces().groupBy(
            F.col("document").alias(key_col), "start", "size", "epoch"
        )
        spans = F.sort_array(F.collect_list(F.struct("first_word", "n_words")))
        sampled = sampled.agg(
            F.when(F.sum("n_words") < F.col("size"), spans).alias(spans_col)
        ).select(key_col, spans_col)
        partial_text = F.when(
            F.col(spans_col).isNotNull(),
            F.array_join(_extract_excerpts(F.col(spans_col)), ""),
        )
        joined_df = join_deduplicated_texts(
            self.docs, _source_document_key(), sampled, key_col
        )
        return joined_df.withColumn("text", F.coalesce(partial_text, "text")).drop(
            key_col, spans_col
        )

    def blocks(self) -> DataFrame:
        """Return one row per output block, with ``shard``, ``position``, ``source``, ``doc_ids`` and ``texts``."""
        span = F.struct("first_word", "n_words", "shard", "position", "start")
        spans_df = (
            self.pieces()
            .groupBy("document", "start")
            .agg(F.collect_list(span).alias("parts"))
        )
        exploded_excerpts = F.inline(
            F.arrays_zip("parts", _extract_excerpts(F.col("parts")).alias("excerpt"))
        )
        sorted_excerpts = F.sort_array(
            F.collect_list(F.struct("parts.start", "document.doc_id", "excerpt"))
        )
        return (
            join_deduplicated_texts(
                self.docs.select("doc_id", "source", "text"),
                _source_document_key(),
                spans_df,
                "document",
            )
            .select("document", exploded_excerpts)
            .groupBy("parts.shard", "parts.position", "document.source")
            .agg(
                sorted_excerpts["doc_id"].alias("doc_ids"),
                sorted_excerpts["excerpt"].alias("texts"),
            )
        )


def mix_sources(
    docs: DataFrame,
    weight_fn: Callable[[list[str | None]], Sequence[float]],
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> Mixture:
    """Sample ``share`` times the total word count, allocated across ``source`` values in proportion to their weights.

    ``weight_fn`` receives up to ``MOST_SOURCES`` source names, sorted by code point with null last, and returns their
    weights. No document is sampled more than ``max_epochs`` times (see ``compute_capped_targets``), and each source
    meets its target to the nearest word. The result depends on the rows and ``seed``, not on row order or partitioning.

    A null source is treated as a regular source. Texts that are null or have no words have size 0 and are never
    sampled. Each row is a separate document regardless of its ID, and long documents span multiple blocks. Empty input
    produces an empty mixture.
    """
    if min(max_epochs, block_words, shard_blocks) < 1 or min(share, seed) < 0:
        raise ValueError(
            "Epochs, block and shard sizes must be positive, and share and seed can't be negative."
        )
    spark = docs.sparkSession
    word_count = F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long")
    grouped_docs = docs.groupBy(
        _source_document_key().alias("document"), word_count.alias("size")
    )
    doc_sizes_df = materialize(grouped_docs.agg(F.count("*").alias("copies")))
    names, sizes, doc_counts = _collect_source_totals(doc_sizes_df)
    targets = compute_capped_targets(
        sizes, weight_fn(names), Fraction(share) * sum(sizes), max_epochs
    )
    num_buckets = np.minimum(
        -(-np.array(doc_counts, np.int64) // _ROWS_PER_BUCKET), _BUCKETS_PER_SOURCE
    )
    columns = {
        "source_number": np.arange(len(names)),
        "source": pa.array(names, pa.string()),
        "source_size": np.array(sizes, np.int64),
        "target": np.array(targets, float),
    }
    sources = spark.createDataFrame(pa.table({**columns, "buckets": num_buckets}))
    plan = SamplingPlan(
        columns["source_size"],
        np.array([*map(round, targets)], np.int64),
        block_words,
        shard_blocks,
        seed,
    )
    # Slots are generated from a single row. Materialize them so Spark doesn't underestimate their size and broadcast them.
    layout, slots = map_concurrently(
        spark,
        materialize,
        [
            _assign_start_offsets(doc_sizes_df, sources, seed),
            _generate_slots(spark, plan),
        ],
    )
    return Mixture(docs, block_words, sources.drop("buckets"), layout, slots)


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], total: Fraction, max_epochs: int
) -> list[Fraction]:
    """Allocate ``total`` by weight, capping each source at ``max_epochs`` times its size and redistributing the excess."""
    if len(weights) != len(sizes) or any(weight < 0 for weight in weights):
        raise ValueError("Every source needs a weight, and none can be negative.")
    weights, targets = [Fraction(weight) for weight in weights], [Fraction(0)] * len(
        sizes
    )
    remaining_weight = sum(weights)
    # Sources with the lowest size-to-weight ratio reach their cap first.
    for source in sorted(
        (i for i, weight in enumerate(weights) if weight),
        key=lambda i: sizes[i] / weights[i],
    ):
        targets[source] = min(
            total * weights[source] / remaining_weight,
            Fraction(max_epochs * sizes[source]),
        )
        total = total - targets[source]
        remaining_weight = remaining_weight - weights[source]
    return targets


@dataclass(frozen=True)
class SamplingPlan:
    """Parameters for generating any shard, including available (``sizes``) and target (``wanted``) words per source.

    A *quota* assigns slots to a contiguous range of shards, as a first slot and a count for each contributing source.
    """

    sizes: np.ndarray
    wanted: np.ndarray
    block_words: int
    shard_blocks: int
    seed: int

    def slot_counts(self) -> np.ndarray:
        epochs, remainder = np.divmod(self.wanted, np.maximum(self.sizes, 1))
        return epochs * self._blocks(self.sizes) + self._blocks(remainder)

    def divide(self, quota: dict, shards_each: int) -> Iterator[dict]:
        """Split a quota into sub-quotas of ``shards_each`` shards.

        Each sub-quota samples its counts in proportion to the remaining slots, resampling any excess over a source's
        capacity. This offsets earlier sampling variation, and the last sub-quota gets exactly the remaining slots.
        """
        rng = np.random.default_rng([self.seed, quota["first_shard"], shards_each])
        shard, (sources, first_slots, remaining) = quota["first_shard"], map(
            np.array, list(quota.values())[1:]
        )
        while remaining.any():
            counts = np.zeros_like(remaining)
            capacity = min(shards_each * self.shard_blocks, remaining.sum())
            while shortfall := capacity - counts.sum():
                available = remaining - counts
                counts += np.minimum(
                    rng.multinomial(shortfall, available / available.sum()), available
                )
            has_slots = counts > 0
            yield {
                "first_shard": shard,
                "sources": sources[has_slots],
                "firsts": first_slots[has_slots],
                "counts": counts[has_slots],
            }
            shard = shard + shards_each
            first_slots = first_slots + counts
            remaining = remaining - counts

    def fill(self, quota: dict) -> Columns:
        """Generate the slots for one shard. A source's partial block, if any, comes last in each epoch."""
        source = np.repeat(quota["sources"], quota["counts"])
        slot = concat_ranges(np.array(quota["firsts"]), quota["counts"])
        size = self.sizes[source]
        epoch, slot_in_epoch = np.divmod(slot, self._blocks(size))
        remaining_words = (
            np.minimum(size, self.wanted[source] - epoch * size)
            - slot_in_epoch * self.block_words
        )
        full_blocks = size // self.block_words
        permutation_key = (epoch * MOST_SOURCES + source) ^ (self.seed % 2**31 << 32)
        block = slot_in_epoch.copy()
        is_full = slot_in_epoch < full_blocks
        block[is_full] = permute(
            slot_in_epoch[is_full], full_blocks[is_full], permutation_key[is_full]
        )
        position = np.random.default_rng([self.seed, quota["first_shard"]]).permutation(
            len(slot)
        )
        shard = np.full(len(slot), quota["first_shard"])
        return [
            shard,
            position,
            source,
            epoch,
            block,
            np.minimum(remaining_words, self.block_words),
        ]

    def _blocks(self, words: np.ndarray) -> np.ndarray:
        return -(-words // self.block_words)


def _source_document_key() -> Column:
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("source").cast("string").alias("source"),
        F.xxhash64("text").alias("text_hash"),
    )


def _collect_source_totals(
    doc_sizes_df: DataFrame,
) -> tuple[list[str | None], list[int], list[int]]:
    """Collect the sorted source names with their word counts and distinct document counts."""
    totals_df = doc_sizes_df.groupBy("document.source").agg(
        F.expr("sum(size * copies) AS words"), F.expr("count(*) AS rows")
    )
    totals_table = (
        totals_df.orderBy(F.asc_nulls_last("source")).limit(MOST_SOURCES + 1).toArrow()
    )
    if len(totals_table) > MOST_SOURCES:
        raise ValueError(
            f"A mixture can have {MOST_SOURCES} sources. Group them into fewer."
        )
    return tuple(column.to_pylist() for column in totals_table.columns)


def _assign_start_offsets(
    doc_sizes_df: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Compute each row's ``start`` as a running sum within its hash bucket plus the bucket's offset in the source."""
    joined_df = doc_sizes_df.join(
        F.broadcast(sources), F.col("document.source").eqNullSafe(F.col("source"))
    )
    doc_hash = F.xxhash64("document", F.lit(seed))
    bucketed_df = joined_df.withColumns(
        {
            "lot": doc_hash,
            "bucket": F.pmod(doc_hash, "buckets"),
            "words": F.expr("size * copies"),
        }
    )
    bucket_keys = ["source_number", "bucket"]

    def sum_preceding_words(partition_cols: Sequence[str], *order_cols: str) -> Column:
        return F.sum("words").over(
            Window.partitionBy(*partition_cols).orderBy(*order_cols)
        ) - F.col("words")

    totals_df = bucketed_df.groupBy(*bucket_keys).agg(F.sum("words").alias("words"))
    bucket_offsets_df = totals_df.select(
        *bucket_keys, sum_preceding_words(["source_number"], "bucket").alias("opening")
    )
    doc_offsets_df = bucketed_df.withColumn(
        "within", sum_preceding_words(bucket_keys, "lot", "document", "size")
    ).join(bucket_offsets_df, bucket_keys)
    # Duplicate rows were counted rather than shuffled. Explode them in two stages to avoid skewing a single task.
    batches_df = doc_offsets_df.withColumn(
        "first_copy", F.expr(f"explode(sequence(0L, copies - 1, {_COPIES_AT_ONCE}L))")
    )
    copies_df = batches_df.repartition("lot", "first_copy").withColumn(
        "copy",
        F.expr(
            f"explode(sequence(first_copy, least(first_copy + {_COPIES_AT_ONCE}, copies) - 1))"
        ),
    )
    return copies_df.selectExpr(
        "document", "source_number", "size", "opening + within + copy * size AS start"
    )


def _generate_slots(spark: SparkSession, draw: SamplingPlan) -> DataFrame:
    """Split the root quota into progressively smaller shard ranges in parallel, then generate each shard's slots."""
    counts = draw.slot_counts()
    root_quota = {
        "first_shard": [0],
        "sources": [np.arange(len(counts))],
        "firsts": [0 * counts],
        "counts": [counts],
    }
    quotas_df = spark.createDataFrame(pa.table(root_quota))
    range_sizes = [1]
    while range_sizes[-1] * _FAN_OUT * draw.shard_blocks < counts.sum():
        range_sizes.append(range_sizes[-1] * _FAN_OUT)
    for shards_each in reversed(range_sizes):
        quotas_df = map_batches(
            quotas_df,
            partial(_split_quotas, draw=draw, shards_each=shards_each),
            _QUOTAS,
        )
        quotas_df = quotas_df.repartition(get_shuffle_partitions(spark), "first_shard")
    return map_batches(
        quotas_df, lambda batches: map(draw.fill, _iter_rows(batches)), _SLOTS
    )


def _split_quotas(
    batches: Iterator[pa.RecordBatch], draw: SamplingPlan, shards_each: int
) -> Iterator[Columns]:
    for quota in _iter_rows(batches):
        for sub_quota in draw.divide(quota, shards_each):
            yield [[value] for value in sub_quota.values()]


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _extract_excerpts(spans: Column) -> Column:
    """Extract each word span from ``text``, preserving the whitespace after each word. The text is tokenized once."""

    def slice_words(words: Column) -> Column:
        return F.transform(
            spans,
            lambda span: F.array_join(
                F.slice(words, span.first_word + 1, span.n_words), ""
            ),
        )

    return F.transform(
        F.array(F.regexp_extract_all("text", F.lit(_WORD_AND_GAP), 0)), slice_words
    )[0]
