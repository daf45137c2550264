"""Tests that bundled shuffles preserve all rows, reduce shuffle size and spread hot keys across tasks."""

import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows, settings, get_shuffle_metrics
from tillwright.operators import bundles, reports
from tillwright.operators.buyer_lists import with_buyer_lists
from tillwright.operators.name_codes import NameEncoder
from tillwright.operators.skew import HOT_GROUP_ROWS
from tillwright.schemas import CUSTOMERS, LINES, ORDERS, PRODUCTS
from tillwright.shop import Shop
from tillwright.sources.tables import create_dataframe


@pytest.mark.parametrize("hot_rows", ["100", "100000"])
def test_join_to_parents_matches_inner_join_with_null_duplicate_and_orphan_keys(
    spark, hot_rows
):
    child_df = spark.range(3000).selectExpr(
        "IF(id % 2 = 0, 0, nullif(id % 301 - 150, 7) * 10000000000) AS key", "id"
    )
    parent_df = spark.range(400).selectExpr(
        "nullif(id DIV 2 - 90, 9) * 10000000000 AS key", "string(nullif(id, 4)) AS t"
    )
    with settings(spark, {HOT_GROUP_ROWS: hot_rows}):
        assert collect_sorted_rows(
            bundles.join_to_parents(child_df, parent_df, "key", 40)
        ) == collect_sorted_rows(child_df.join(parent_df, "key").drop("key"))
        assert (
            collect_sorted_rows(
                bundles.join_to_parents(
                    child_df, parent_df.filter("t = 'none'"), "key", 3
                )
            )
            == []
        )
        assert (
            collect_sorted_rows(
                bundles.join_to_parents(child_df.filter("id < 0"), parent_df, "key", 3)
            )
            == []
        )


def test_bundles_all_rows_when_partition_exceeds_buffer_size(spark):
    df = spark.range(0, 3_000_000, 1, 1).withColumn("_slice", F.lit(0))
    bundle_table = bundles.bundled(df, "id").toArrow()
    assert bundle_table.num_rows == 2
    assert bundles.deserialize_bundles(bundle_table)["id"].to_numpy().tolist() == list(
        range(3_000_000)
    )


def test_hot_key_rows_are_spread_across_buckets(spark, monkeypatch):
    captured_dfs = []
    original_bundled = bundles.bundled
    monkeypatch.setattr(
        bundles,
        "bundled",
        lambda df, key: captured_dfs.append(df) or original_bundled(df, key),
    )
    child_df = spark.range(4000).selectExpr("5 AS key", "id")
    parent_df = spark.range(10).toDF("key")
    with settings(spark, {HOT_GROUP_ROWS: "100"}):
        assert bundles.join_to_parents(child_df, parent_df, "key", 8).count() == 4000
    assert (
        max(
            count
            for _, count in collect_sorted_rows(
                captured_dfs[0].groupBy("_slice").count()
            )
        )
        < 700
    )


def test_bundling_produces_same_buyer_report_with_under_half_the_shuffle_bytes(spark):
    name_exprs = [
        "concat('F', id % 97) AS first_name",
        "concat('L', id % 1009) AS last_name",
    ]
    table_specs = {
        CUSTOMERS: (5000, ["id AS customer_id", *name_exprs]),
        PRODUCTS: (2000, ["id AS product_id", "concat('app ', id) AS app"]),
        ORDERS: (70_000, ["id AS order_id", "pmod(xxhash64(id), 5000) AS customer_id"]),
        LINES: (
            210_000,
            ["id DIV 3 AS order_id", "pmod(xxhash64(id), 2000) AS product_id"],
        ),
    }
    shop = Shop.of(
        {
            table: spark.range(0, num_rows, 1, 1).selectExpr(exprs)
            for table, (num_rows, exprs) in table_specs.items()
        }
    )
    with settings(
        spark, {HOT_GROUP_ROWS: "10000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        bundled_df = reports.product_customers(shop)
        unbundled_df = reports.product_customers(shop, shares_shuffles=True)
        assert (
            sum(get_shuffle_metrics(bundled_df, "shuffleBytesWritten"))
            < sum(get_shuffle_metrics(unbundled_df, "shuffleBytesWritten")) / 2
        )
        assert collect_sorted_rows(bundled_df) == collect_sorted_rows(unbundled_df)


def test_bundled_buyer_lists_match_unbundled_with_null_and_duplicate_keys(spark):
    # Synthetic names. Two format to the same full name, and the last two sort differently by code point than in UTF-16.
    names = [
        ("A B", "C"),
        ("A", "B C"),
        ("", ""),
        (None, "N"),
        ("é" * 70, "a,b"),
        ("x", "Ａ"),
        ("x", "\U0001f600"),
    ]
    tables = {
        CUSTOMERS: [(n, *name) for n, name in enumerate(names)]
        + [(0, "Same", "Id"), (None, "No", "Id")],
        PRODUCTS: [(n, f"app {n}") for n in range(-1, 30)]
        + [(0, "again"), (5, None), (None, "no id")],
        ORDERS: [(n, n % 8) for n in range(240)] + [(9, 5), (None, 1), (240, None)],
        LINES: [(n, product_id) for n in range(250) for product_id in (0, n // 8)]
        + [(None, 3), (3, None)],
    }
    shop = Shop.of(
        {table: create_dataframe(spark, table, rows) for table, rows in tables.items()}
    )
    expected = collect_sorted_rows(reports.product_customers(shop))
    with settings(spark, {HOT_GROUP_ROWS: "20"}):
        assert collect_sorted_rows(reports.product_customers(shop)) == expected


def test_most_frequent_names_get_smallest_codes(spark):
    # Synthetic names.
    customers_df = create_dataframe(
        spark, CUSTOMERS, [(1, "Ann", "Zed"), (2, "Max", "Zed"), (3, "Max", "Zed")]
    )
    assert NameEncoder(customers_df).by_code.to_pylist() == [None, "Zed", "Max", "Ann"]


def test_shuffle_bytes_per_purchase_do_not_grow_with_bucket_count(spark):
    name_exprs = ["'A' AS first_name", "'B' AS last_name"]
    encoder = NameEncoder(spark.range(1).selectExpr(name_exprs))
    products_df = create_dataframe(spark, PRODUCTS, [(77,)])

    def measure_bytes_per_purchase(num_buckets: int) -> float:
        purchases_df = encoder.encode(
            spark.range(0, 2000 * num_buckets, 1, 1).selectExpr(
                "id AS product_id", *name_exprs
            )
        )
        report_df = with_buyer_lists(
            products_df, purchases_df, encoder, num_buckets
        ).select("product_id", "customers")
        assert collect_sorted_rows(report_df) == [(77, "A B")]
        return max(get_shuffle_metrics(report_df, "dataSize")) / (2000 * num_buckets)

    assert measure_bytes_per_purchase(32) < 1.05 * measure_bytes_per_purchase(2)


def test_bucket_and_index_is_unique_per_id_and_balances_strided_ids(spark):
    ids = {
        *range(-20, 20),
        *range(0, 8000, 8),
        -(2**63),
        1 - 2**63,
        2**63 - 2,
        2**63 - 1,
    }
    products_df = create_dataframe(spark, PRODUCTS, [(n,) for n in ids])
    assignments = collect_sorted_rows(
        products_df.select(*bundles.bucket_and_index(8, "product_id"))
    )
    assert len(set(assignments)) == len(ids)
    assert all(
        90 < sum(bucket == n for bucket, _ in assignments) < 170 for n in range(8)
    )
