"""Skew-tolerant joins, window functions and ordered aggregations.

Spark splits the skewed partitions of a plain join, and partially aggregates sums and counts before the shuffle. Windows
and ordered aggregations get neither optimization: each group goes to a single task. This module detects hot groups in
a small sample of the input and splits them into *slices*, contiguous ranges of their sort order. Each slice is
processed independently, and one summary row per slice supplies the state that the other slices need.

Sampling only affects partitioning. Every row is processed, and results are the same for any partitioning.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# Session config key for the row count at which a group is considered hot and gets sliced.
HOT_GROUP_ROWS = "spark.tillwright.hotGroupRows"
_DEFAULT_HOT_GROUP_ROWS = 100_000

# Expected number of sampled rows for a group exactly at the hot threshold.
_SAMPLE_ROWS_PER_HOT_GROUP = 100
_SAMPLE_ROWS_PER_SLICE = 20
_SEED = 7

_ROWS_PER_TASK = 1_000_000
# Below this multiple of the hot group threshold, task sizing is left to Spark.
_FEW_HOT_GROUPS = 10


def join_summary(
    df: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a ``summary_df`` already grouped or joined by ``keys``, preserving skew join optimization.

    Spark only splits a skewed join if both sides come directly from a shuffle, and the summary is already partitioned
    by ``keys``. Null-safe equality makes it a different join key, at the cost of one more shuffle of the summary. It
    also means that null keys match each other.
    """
    key_aliases = {key: f"_summary_{key}" for key in keys}
    join_condition = reduce(
        and_,
        (F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()),
    )
    return df.join(
        summary_df.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def sample_for_hot_keys(df: DataFrame) -> DataFrame:
    """Return a random sample of ``df`` just large enough for ``build_hot_key_predicate`` to detect hot groups."""
    return df.sample(_get_sample_fraction(df.sparkSession), _SEED)


def sample_for_boundaries(df: DataFrame, row_count: int, num_slices: int) -> DataFrame:
    """Sample about 100 rows per slice, which is enough for ``Cuts`` even if a join drops most of them."""
    return df.sample(
        min(1.0, 5 * _SAMPLE_ROWS_PER_SLICE * num_slices / row_count), _SEED
    )


def build_hot_key_predicate(
    sample_df: DataFrame, keys: Sequence[Column | str]
) -> Column | None:
    """Return a predicate matching the rows of hot groups, or ``None`` if no group is hot.

    The number of groups is capped at the shuffle partition count. Any further group is below average partition size.
    """
    spark = sample_df.sparkSession
    key_hash = F.xxhash64(*keys)
    hot_groups = (
        sample_df.groupBy(key_hash.alias("digest"))
        .count()
        .filter(
            F.col("count")
            >= get_hot_group_threshold(spark) * _get_sample_fraction(spark)
        )
        .orderBy(F.desc("count"), "digest")
        .take(get_shuffle_partitions(spark))
    )
    return key_hash.isin([row.digest for row in hot_groups]) if hot_groups else None


@dataclass(frozen=True)
class Cuts:
    """Range boundaries that split sorted rows into evenly sized slices, by default one per shuffle partition.

    Boundary values are stored as strings to avoid time zone conversion on the round trip through Python.
    """

    order: StructType
    points: list[dict[str, str]]

    @classmethod
    def of(
        cls, df: DataFrame, order_by: Sequence[str], num_slices: int | None = None
    ) -> "Cuts":
        num_slices, sort_keys_df = (
            num_slices or get_shuffle_partitions(df.sparkSession),
            df.select(*order_by).dropna(),
        )
        sample_size = num_slices * _SAMPLE_ROWS_PER_SLICE
        sample_df = (
            sort_keys_df.sample(
                min(1.0, sample_size / max(sort_keys_df.count(), 1)), _SEED
            )
            .orderBy(*order_by)
            .limit(2 * sample_size)
        )
        samples = sample_df.selectExpr(
            *(f"string({name}) AS {name}" for name in order_by)
        ).collect()
        return cls(
            sort_keys_df.schema,
            [
                samples[len(samples) * i // num_slices].asDict()
                for i in range(1, num_slices)
                if samples
            ],
        )

    def assign(self, df: DataFrame, condition: Column | None = None) -> DataFrame:
        """Add ``_slice``: the number of boundaries at or before each row, or 0 if it doesn't match ``condition``.

        Uses a binary search with one projection per step, so that it stays within Spark's code generation.
        """
        json_schema = ArrayType(
            StructType([StructField(name, StringType()) for name in self.order.names])
        )
        boundaries = F.from_json(F.lit(json.dumps(self.points)), json_schema).cast(
            ArrayType(self.order.toNullable())
        )
        slice_id = F.col("_slice")
        sort_key = F.struct(*self.order.names)
        df = df.withColumns(
            {
                "_slice": F.lit(0),
                "_is_cut": F.lit(True) if condition is None else condition,
            }
        )
        for power in reversed(range(len(self.points).bit_length())):
            candidate_id = slice_id + 2**power
            reaches_boundary = F.col("_is_cut") & (
                F.try_element_at(boundaries, candidate_id) <= sort_key
            )
            df = df.withColumn(
                "_slice", F.when(reaches_boundary, candidate_id).otherwise(slice_id)
            )
        return df.drop("_is_cut")

    @property
    def slices(self) -> int:
        return len(self.points) + 1

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition to one partition per slice, so a grouping that includes ``_slice`` needs no further shuffle."""
        return self.assign(df).repartitionById(self.slices, "_slice")


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function that can be evaluated per slice and then merged across the slices of a group.

    ``look`` evaluates ``value`` over a window: first over the rows of a slice, then over the per-slice aggregates from
    ``summarize``. ``combine`` merges the result from the row's own slice with the result from the other slices.
    """

    value: Column
    look: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def last_preceding_value(value: Column) -> SlicedWindowFunction:
    """Return the last non-null ``value`` among the preceding rows. Wrap the value in a struct to include nulls."""
    return SlicedWindowFunction(
        value,
        look=lambda col, window: F.last(col, ignorenulls=True).over(
            _preceding_rows(window)
        ),
        summarize=lambda col, sort_key: F.max_by(
            col, F.when(col.isNotNull(), sort_key)
        ),
        combine=F.coalesce,
    )


def next_row(*columns: str) -> SlicedWindowFunction:
    """Return the next row's ``columns`` as a struct, or null for the last row."""
    return SlicedWindowFunction(
        F.struct(*columns),
        look=lambda col, window: F.lead(col).over(window),
        summarize=F.min_by,
        combine=F.coalesce,
    )


def sum_preceding(value: Column) -> SlicedWindowFunction:
    """Return the sum of ``value`` over all preceding rows, or 0 for the first row."""
    return SlicedWindowFunction(
        value,
        look=lambda col, window: F.coalesce(
            F.sum(col).over(_preceding_rows(window)), F.lit(0)
        ),
        summarize=lambda col, _: F.sum(col),
        combine=lambda local_sum, offset: local_sum + F.coalesce(offset, F.lit(0)),
    )


@dataclass(frozen=True)
class OrderedGroups:
    """A plan for grouping rows by ``keys``, sorting each group by ``order`` and slicing the hot groups."""

    keys: Sequence[str]
    order: Sequence[str]
    is_hot: Column | None = None
    cuts: Cuts | None = None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "OrderedGroups":
        """Build a plan from ``df``, which can be the input or a cheaper table with the same distribution."""
        is_hot = build_hot_key_predicate(sample_for_hot_keys(df), keys)
        return (
            cls(keys, order_by)
            if is_hot is None
            else cls(keys, order_by, is_hot, Cuts.of(df.filter(is_hot), order_by))
        )

    @classmethod
    def of_join(
        cls,
        sample_df: DataFrame,
        keys: Sequence[str],
        members_df: DataFrame,
        order_by: Sequence[str],
    ) -> "OrderedGroups":
        """Plan for a join without running it: ``sample_df`` supplies group sizes and ``members_df`` sort keys."""
        is_hot = build_hot_key_predicate(sample_df, keys)
        return (
            cls(keys, order_by)
            if is_hot is None
            else cls(keys, order_by, is_hot, Cuts.of(members_df, order_by))
        )

    def scan(self, df: DataFrame, **window_fns: SlicedWindowFunction) -> DataFrame:
        """Add one column per window function, with the same result as a window over each entire group."""
        if self.is_hot is None:
            return df.withColumns(self._look(window_fns, self.keys))
        # A single struct key lets null keys match, and lets the join below reuse the window's shuffle.
        sliced_df = self.cuts.assign(df, self.is_hot).withColumn(
            "_part", F.struct(*self.keys, "_slice")
        )
        cross_slice_window = Window.partitionBy(
            *(f"_part.{key}" for key in self.keys)
        ).orderBy("_part._slice")
        cross_slice_df = (
            sliced_df.filter(self.is_hot)
            .groupBy("_part")
            .agg(
                *(
                    fn.summarize(fn.value, F.struct(*self.order)).alias(name)
                    for name, fn in window_fns.items()
                )
            )
            .select(
                "_part",
                *(
                    fn.look(F.col(name), cross_slice_window).alias(f"_far_{name}")
                    for name, fn in window_fns.items()
                ),
            )
        )
        return (
            sliced_df.withColumns(self._look(window_fns, ["_part"]))
            .join(cross_slice_df, "_part", "left")
            .select(
                *df.columns,
                *(
                    fn.combine(F.col(name), F.col(f"_far_{name}")).alias(name)
                    for name, fn in window_fns.items()
                ),
            )
        )

    def join_texts(
        self,
        df: DataFrame,
        render: Callable[[Column], Column],
        alias: str,
        each_once: bool = False,
        weed: Callable[[Column], Column] | None = None,
        tasks: int | None = None,
    ) -> DataFrame:
        """Return one row per group with its members as an ordered, comma-separated string, or null if none has text.

        A member is a struct of a row's non-key columns, and members are deduplicated. ``render`` returns a member's
        text, or null to skip it. ``each_once`` also deduplicates the rendered texts, keeping the first occurrence.
        ``weed`` filters an array of consecutive texts; members that tie in ``order`` are always in the same array.
        ``tasks``, from ``estimate_task_count``, is the number of partitions to repartition to before aggregating.

        Hot groups are deduplicated, sorted, rendered and concatenated per slice. Only the final concatenation, of one
        string per slice, runs in a single task.
        """
        member = F.struct(
            *self.order,
            *(name for name in df.columns if name not in (*self.keys, *self.order)),
        )
        texts = F.array_compact(
            F.transform(F.sort_array(F.collect_set(member)), render)
        )
        if weed:
            # Bind the array to a lambda variable, or Spark would rebuild it for every element that references it.
            texts = F.transform(F.array(texts), weed)[0]
        joined_text = F.when(F.size("texts") > 0, F.array_join("texts", ","))

        def group_members(members_df: DataFrame, *keys: str) -> GroupedData:
            return (
                members_df.repartition(tasks, *keys) if tasks else members_df
            ).groupBy(*keys)

        if self.is_hot is None:
            group_texts_df = group_members(df, *self.keys).agg(
                (F.array_distinct(texts) if each_once else texts).alias("texts")
            )
        else:
            if each_once:
                first_occurrences_df = df.groupBy(*self.keys, render(member)).agg(
                    F.min(member).alias("_first")
                )
                df = first_occurrences_df.select(*self.keys, "_first.*")
            slice_texts_df = group_members(
                self.cuts.assign(df, self.is_hot), *self.keys, "_slice"
            ).agg(texts.alias("texts"))
            sorted_slices = F.sort_array(
                F.collect_list(F.struct("_slice", joined_text.alias("text")))
            )
            group_texts_df = slice_texts_df.groupBy(*self.keys).agg(
                F.array_compact(sorted_slices["text"]).alias("texts")
            )
        return group_texts_df.select(*self.keys, joined_text.alias(alias))

    def _look(
        self, window_fns: dict[str, SlicedWindowFunction], partition_by: Sequence[str]
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_by).orderBy(*self.order)
        return {name: fn.look(fn.value, window) for name, fn in window_fns.items()}


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], alias: str, first: int = 1
) -> DataFrame:
    """Add consecutive row numbers starting at ``first``, without a single-partition sort.

    ``order_by`` must uniquely identify each row. ``df`` is evaluated several times, so materialize it if expensive.
    """
    sliced_df = Cuts.of(df, order_by).assign(df)
    slice_sizes = dict(sliced_df.groupBy("_slice").count().collect())
    offsets = accumulate(
        (
            slice_sizes.get(slice_id, 0)
            for slice_id in range(max(slice_sizes, default=0))
        ),
        initial=first,
    )
    slice_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_slice]"
    )
    row_number = F.row_number().over(Window.partitionBy("_slice").orderBy(*order_by))
    return sliced_df.withColumn(alias, slice_offset + row_number - 1).drop("_slice")


def estimate_task_count(spark: SparkSession, row_count: int) -> int | None:
    """Return the task count for sorting or grouping ``row_count`` rows, or ``None`` to leave a small input to Spark.

    Spark sizes tasks by compressed bytes, but rows of IDs and names take ten times as much space in memory.
    """
    if row_count < _FEW_HOT_GROUPS * get_hot_group_threshold(spark):
        return None
    return max(spark.sparkContext.defaultParallelism, row_count // _ROWS_PER_TASK + 1)


def get_hot_group_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_GROUP_ROWS, str(_DEFAULT_HOT_GROUP_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before any adaptive coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def _get_sample_fraction(spark: SparkSession) -> float:
    return min(1.0, _SAMPLE_ROWS_PER_HOT_GROUP / get_hot_group_threshold(spark))
