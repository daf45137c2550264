import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.support import get_executed_plan, sort_rows, collect_sorted_rows, settings
from tillwright.operators.skew import (
    HOT_GROUP_ROWS,
    OrderedGroups,
    join_summary,
    last_preceding_value,
    next_row,
    add_row_numbers,
    sum_preceding,
)
from tillwright.schemas import LONG, TEXT, declare_table
from tillwright.sources.tables import create_dataframe

EVENTS = declare_table("events", [], team=TEXT, day=LONG, id=LONG, points=LONG)


@pytest.fixture(scope="module")
def events() -> list[tuple]:
    """Generate skewed events: half share a team, a quarter have a null team, most share a day and few have points."""
    rng = random.Random(5)
    return sort_rows(
        (
            rng.choice(["hot", "hot", None, f"team {rng.randrange(40)}"]),
            rng.choice([7, 7, 7, rng.randrange(20)]),
            event_id,
            rng.randrange(9) if rng.random() < 0.02 else None,
        )
        for event_id in range(800)
    )


def make_ordered_groups(spark, df, hot_rows: int) -> OrderedGroups:
    with settings(spark, {HOT_GROUP_ROWS: str(hot_rows)}):
        return OrderedGroups.of(df, ["team"], ["day", "id"])


def test_hot_group_splits_evenly_despite_ties_in_first_sort_column(spark, events):
    df = create_dataframe(spark, EVENTS, events)
    groups = make_ordered_groups(spark, df, hot_rows=100)
    assert collect_sorted_rows(df.filter(groups.is_hot).select("team").distinct()) == [
        (None,),
        ("hot",),
    ]
    slice_sizes = [
        row["count"]
        for row in groups.cuts.assign(df.filter("team = 'hot'"))
        .groupBy("_slice")
        .count()
        .collect()
    ]
    assert len(slice_sizes) == 8 and max(slice_sizes) < sum(slice_sizes) / 4


@pytest.mark.parametrize("hot_rows", [2, 100, 10_000])
def test_scan_matches_sequential_reference_for_any_slice_size(spark, events, hot_rows):
    expected = []
    for _, team_events in groupby(events, key=lambda event: event[0]):
        group, last_points, total = list(team_events), None, 0
        for (*_, event_id, points), next_id in zip(
            group, [*(event[2] for event in group[1:]), None]
        ):
            expected.append((event_id, last_points, total, next_id))
            last_points = last_points if points is None else points
            total = total + (points or 0)

    df = create_dataframe(spark, EVENTS, events)
    scan_specs = dict(
        last=last_preceding_value(F.col("points")),
        total=sum_preceding(F.col("points")),
        following=next_row("id"),
    )
    result_df = make_ordered_groups(spark, df, hot_rows).scan(df, **scan_specs)
    assert collect_sorted_rows(
        result_df, "id", "last", "total", "following.id"
    ) == sorted(expected)


@pytest.mark.parametrize("hot_rows", [2, 10_000])
def test_string_aggregation_keeps_first_occurrences_in_order_across_slices(
    spark, events, hot_rows
):
    expected = [
        (
            team,
            ",".join(
                dict.fromkeys(
                    str(event[3]) for event in team_events if event[3] is not None
                )
            )
            or None,
        )
        for team, team_events in groupby(events, key=lambda event: event[0])
    ]
    df = create_dataframe(spark, EVENTS, events)
    groups = make_ordered_groups(spark, df, hot_rows)
    result_df = groups.join_texts(
        df, lambda event: event["points"].cast("string"), "all", each_once=True
    )
    assert collect_sorted_rows(result_df) == expected


def test_row_numbers_are_contiguous_and_avoid_single_partition(spark):
    numbered_df = add_row_numbers(
        spark.range(500).selectExpr("id * id * id AS cube"),
        ["cube"],
        "number",
        first=10,
    )
    assert "SinglePartition" not in get_executed_plan(numbered_df)
    assert collect_sorted_rows(numbered_df) == [(n**3, 10 + n) for n in range(500)]


def test_join_summary_enables_aqe_skew_join(spark):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    counts_df = df.groupBy("key").count()
    skew_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    with settings(spark, skew_conf):
        assert "skew=true" not in get_executed_plan(df.join(counts_df, "key", "left"))
        assert "skew=true" in get_executed_plan(join_summary(df, counts_df, ["key"]))
