"""Check physical plan properties that matter at scale but are not visible in query results."""

import re

import pyarrow.parquet as pq
import pytest

from tests.support import get_executed_plan, settings
from tillwright import open_shop
from tillwright.operators import reports as report_operators
from tillwright.operators.changes import (
    build_change_batch,
    build_line_patch,
    order_patch,
    build_row_patch,
)
from tillwright.operators.documents import customer_documents
from tillwright.operators.search import buyer_tokens
from tillwright.plans.outputs import PARKED_TOTALS
from tillwright.queries import analysis, reports
from tillwright.schemas import CHANGE_LOG, LINES, ORDERS
from tillwright.sources.scratch import materialize
from tillwright.sources.tables import create_dataframe, read_table

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def folder(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(autouse=True)
def whole_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield


@pytest.mark.parametrize(
    ("operator", "shuffles"),
    [
        (report_operators.product_customers, 6),
        (customer_documents, 6),
        (buyer_tokens, 8),
    ],
)
def test_main_reports_avoid_broadcasts_python_udfs_and_single_partitions(
    spark, folder, operator, shuffles
):
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        plan = get_executed_plan(operator(open_shop(spark, folder)))
    assert not re.search("Broadcast|Cartesian|Python|InArrow|SinglePartition", plan)
    assert plan.count("Exchange hashpartitioning") <= shuffles


def test_buyer_report_prunes_unused_columns(spark, folder):
    plan = get_executed_plan(
        report_operators.product_customers(open_shop(spark, folder))
    )
    assert "ReadSchema: struct<order_id:bigint,product_id:bigint>" in plan
    assert not re.search("email|price|quantity", plan)


def test_lookup_filters_are_pushed_down_to_parquet_scan(spark, folder):
    assert "In(token, [dravock,ilvena,ørvesk])" in get_executed_plan(
        reports.search_buyers_any(spark, folder)
    )
    assert "StringStartsWith(app,Velmora)" in get_executed_plan(
        reports.find_products_by_prefix(spark, folder)
    )


def test_rare_token_matches_min_max_stats_of_at_most_two_index_files(
    spark, folder, as_if_large
):
    index_df = reports.buyer_tokens(spark, folder)
    footers = [
        pq.read_metadata(file.removeprefix("file:")) for file in index_df.inputFiles()
    ]
    file_stats = [footer.row_group(0).column(0).statistics for footer in footers]
    rare_tokens = [
        row.token
        for row in index_df.groupBy("token").count().filter("count < 10").collect()
    ]
    assert len(file_stats) == 8 and rare_tokens
    assert all(
        sum(stats.min <= token <= stats.max for stats in file_stats) <= 2
        for token in rare_tokens
    )


def test_top_products_by_state_applies_group_limit_before_shuffle(spark, folder):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_executed_plan(analysis.top_products_by_state(spark, folder)),
    )


def test_small_batch_updates_totals_without_sorting_stored_tables(spark, folder):
    shop = open_shop(spark, folder)
    batch = build_change_batch(read_table(spark, folder, CHANGE_LOG))
    patches = {
        ORDERS: materialize(build_row_patch(batch, "order")),
        LINES: materialize(build_line_patch(batch, shop.products)),
    }
    plan = get_executed_plan(
        order_patch(batch, shop, patches, create_dataframe(spark, PARKED_TOTALS, []))
    )
    assert "Sort" not in plan and plan.count("LeftSemi, BuildRight") == 2
