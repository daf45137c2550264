"""Test the large-table code paths on small datasets by lowering the size thresholds."""

import pytest

from tests.awkward_shop import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    get_executed_plan,
    collect_sorted_rows,
    settings,
    write_tables,
)
from tillwright import Warehouse, open_shop
from tillwright.operators import change_checks, change_rules, report_upkeep, reports
from tillwright.operators.changes import (
    build_change_batch,
    build_line_patch,
    order_patch,
    build_row_patch,
)
from tillwright.operators.skew import HOT_GROUP_ROWS
from tillwright.plans import reporting
from tillwright.plans.outputs import PARKED_TOTALS, WORD_INDEX
from tillwright.queries import changes, changes_sql, reports_sql
from tillwright.schemas import (
    CHANGE_LOG,
    CUSTOMERS,
    LINES,
    ORDERS,
    PRODUCTS,
    SHOP_TABLES,
    ZIPS,
)
from tillwright.sources.scratch import materialize
from tillwright.sources.sieve import LARGE_TABLE_BYTES, KeySet
from tillwright.sources.tables import create_dataframe, read_table
from tillwright.sources.warehouse import FILE_BYTES_CONFIG_KEY

EMPTY_SHOP = dict.fromkeys(SHOP_TABLES, [])


@pytest.fixture(autouse=True)
def everything_is_large(spark):
    with settings(
        spark,
        {
            LARGE_TABLE_BYTES: "0",
            HOT_GROUP_ROWS: "8",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield


def get_shuffle_row_counts(df) -> list[int]:
    """Run the query and return the number of rows written by each shuffle."""

    def collect_counts(node) -> list[int]:
        if node.nodeName().endswith("QueryStage"):
            return collect_counts(node.plan())
        node_counts = (
            [node.metrics().apply("shuffleRecordsWritten").value()]
            if node.nodeName() == "Exchange"
            else []
        )
        return node_counts + [
            count
            for n in range(node.children().size())
            for count in collect_counts(node.children().apply(n))
        ]

    df.collect()
    return collect_counts(df._jdf.queryExecution().executedPlan().executedPlan())


@pytest.mark.parametrize("key_type", ["long", "int"])
def test_key_set_filters_exactly_with_null_and_duplicate_keys(spark, key_type):
    df = materialize(spark.range(20_000).selectExpr("nullif(id DIV 2, 7) AS key", "id"))
    keys = KeySet(
        spark.range(2000).selectExpr(
            f"CAST(nullif(id DIV 2 * 7, 7) AS {key_type}) AS key"
        )
    )
    expected_keys = set(range(0, 7000, 7)) - {7}
    all_rows = collect_sorted_rows(df)
    assert collect_sorted_rows(keys.keep(df)) == [
        row for row in all_rows if row[0] in expected_keys
    ]
    assert collect_sorted_rows(keys.drop(df)) == [
        row for row in all_rows if row[0] not in expected_keys
    ]
    assert (
        key_type == "int"
        or max(
            get_shuffle_row_counts(keys.keep(df))
            + get_shuffle_row_counts(keys.drop(df))
        )
        < 3000
    )


def test_rejections_cascade_without_revalidating_the_whole_batch(
    spark, tmp_path, monkeypatch
):
    dependent_changes = [
        dict(seq=1, entity="customer", op="I", customer_id=1, zip=5),
        dict(seq=2, entity="order", op="I", order_id=1, customer_id=1),
        dict(seq=3, entity="line", op="I", order_id=1, product_id=1),
    ]
    unrelated_changes = [
        dict(seq=n, entity="order", op="I", order_id=n) for n in range(4, 1000)
    ]
    folder = write_tables(
        tmp_path,
        EMPTY_SHOP
        | {PRODUCTS: [(1,)], CHANGE_LOG: dependent_changes + unrelated_changes},
    )
    rows_per_pass = []
    original_findings = change_rules._findings
    monkeypatch.setattr(
        change_rules,
        "_findings",
        lambda *args: rows_per_pass.append(args[0].count()) or original_findings(*args),
    )
    validated_df = change_rules.validate_changes(
        open_shop(spark, folder), read_table(spark, folder, CHANGE_LOG)
    )
    assert collect_sorted_rows(validated_df, "seq", "status") == [
        (n, "admitted" if n > 3 else "missing_parent") for n in range(1, 1000)
    ]
    assert rows_per_pass[0] > 999 and sum(rows_per_pass[1:]) < 100


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory) -> str:
    """Write skewed synthetic data: one customer has half the orders, product 0 is in all, and two full names collide."""
    names = [
        ("Ann B", "Zed"),
        ("Ann", "B Zed"),
        ("", ""),
        (None, "Nash"),
        *((f"F{n}", f"L{n % 9}") for n in range(96)),
    ]
    tables = {
        CUSTOMERS: [(n, *names[n % 100]) for n in range(120)],
        PRODUCTS: [(n, f"app {n}") for n in range(290)],
        ORDERS: [(n, n // 2 % 120 if n % 2 else 50) for n in range(1000)],
        LINES: [
            (n, product_id) for n in range(1000) for product_id in {0, n % 7, n % 299}
        ],
        CHANGE_LOG: [
            dict(seq=1, entity="line", op="I", order_id=3, product_id=0),
            dict(seq=2, entity="line", op="I", order_id=3, product_id=200),
            dict(seq=3, entity="order", op="D", order_id=9),
            dict(seq=4, entity="order", op="D", order_id=5000),
        ],
    }
    return write_tables(tmp_path_factory.mktemp("busy"), EMPTY_SHOP | tables)


def test_buyer_lists_are_built_from_name_ranges(spark, busy_dir):
    report_df = reports.product_customers(open_shop(spark, busy_dir))
    assert_same_rows(
        report_df.toArrow(),
        connect_duckdb(busy_dir)
        .sql(reports_sql.PRODUCT_CUSTOMERS_SQL)
        .to_arrow_table(),
    )
    assert "shufflepartitionidpassthrough" in get_executed_plan(report_df).lower()


def test_hot_product_and_customer_keys_are_spread_across_partitions(spark, busy_dir):
    shop = open_shop(spark, busy_dir)
    partition_counts_df = (
        reports.get_report_purchases(shop)
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    sizes = [count for _, count in collect_sorted_rows(partition_counts_df)]
    assert max(sizes) < 2 * sum(sizes) / spark.sparkContext.defaultParallelism
    expected = (
        connect_duckdb(busy_dir)
        .sql(reports_sql.PRODUCT_BUYER_NAMES_SQL)
        .to_arrow_table()
    )
    assert_same_rows(reports.product_buyer_names(shop).toArrow(), expected)


def test_order_totals_are_computed_without_shuffling_stored_tables(spark, busy_dir):
    shop = open_shop(spark, busy_dir)
    batch = build_change_batch(read_table(spark, busy_dir, CHANGE_LOG))
    patches = {
        ORDERS: materialize(build_row_patch(batch, "order")),
        LINES: materialize(build_line_patch(batch, shop.products)),
    }
    patch_df = order_patch(
        batch, shop, patches, create_dataframe(spark, PARKED_TOTALS, [])
    )
    assert sum(get_shuffle_row_counts(patch_df)) < 200
    assert collect_sorted_rows(patch_df, "order_id", "removed") == [
        (3, False),
        (9, True),
        (5000, True),
    ]


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=2)
    )


def test_word_index_updates_incrementally_from_added_and_removed_names(
    spark, awkward_dir, monkeypatch
):
    input_columns = []
    original_name_words = report_upkeep.name_words
    monkeypatch.setattr(
        report_upkeep,
        "name_words",
        lambda *args: input_columns.append(args[0].columns)
        or original_name_words(*args),
    )
    expected = (
        connect_duckdb(awkward_dir)
        .sql(changes_sql.BUYER_TOKENS_AFTER_CHANGES_SQL)
        .to_arrow_table()
    )
    assert_same_rows(
        changes.buyer_tokens_after_changes(spark, awkward_dir).toArrow(), expected
    )
    assert input_columns == [["product_id", "printed", "move"]]


def test_word_index_shuffles_purchases_twice_and_tokens_once(spark, busy_dir):
    index_df = reporting.REPORT_BUILDERS[WORD_INDEX](open_shop(spark, busy_dir))
    assert sum(count > 1000 for count in get_shuffle_row_counts(index_df)) == 3


def test_stale_row_detection_uses_one_join_for_old_and_new_states(
    spark, busy_dir, monkeypatch
):
    shuffle_row_counts = []
    original_name_drift = report_upkeep._name_drift

    def name_drift_spy(*args):
        shuffle_row_counts.extend(get_shuffle_row_counts(original_name_drift(*args)))
        return original_name_drift(*args)

    monkeypatch.setattr(report_upkeep, "_name_drift", name_drift_spy)
    expected = (
        connect_duckdb(busy_dir).sql(changes_sql.STALE_REPORT_ROWS_SQL).to_arrow_table()
    )
    assert_same_rows(changes.stale_report_rows(spark, busy_dir).toArrow(), expected)
    assert sum(count > 1050 for count in shuffle_row_counts) == 2


def test_upsert_touching_every_file_preserves_order_of_unchanged_rows(spark, tmp_path):
    with settings(spark, {FILE_BYTES_CONFIG_KEY: "20000"}):
        txn = Warehouse(spark, str(tmp_path)).draft()
    txn.replace(
        ZIPS,
        spark.range(16_000, numPartitions=1).selectExpr(
            "-id AS zip", "string(id) AS state"
        ),
    )
    txn.upsert(
        ZIPS,
        materialize(
            spark.range(0, 16_000, 100).selectExpr("-id AS zip", "'Ely' AS city")
        ),
    )
    stored_df = txn.read(ZIPS)
    assert collect_sorted_rows(stored_df, "zip", "city") == [
        (n, None if n % 100 else "Ely") for n in range(-15_999, 1)
    ]
    zips = [row.zip for row in stored_df.collect()]
    assert (
        sum(current_zip > next_zip for current_zip, next_zip in zip(zips, zips[1:]))
        > 15_000
    )


def test_conflict_detection_does_not_shuffle_stored_keys(spark, busy_dir):
    conflicts_df = change_checks.find_change_conflicts(
        open_shop(spark, busy_dir), read_table(spark, busy_dir, CHANGE_LOG)
    )
    assert sum(get_shuffle_row_counts(conflicts_df)) < 200
    assert collect_sorted_rows(conflicts_df, "seq", "problem") == [
        (1, "duplicate_key"),
        (4, "missing_row"),
    ]


@pytest.mark.parametrize(
    "name", ["run_change_batch", "apply_changes", "stale_report_rows"]
)
def test_prefiltered_and_unsorted_tables_match_reference_sql(spark, awkward_dir, name):
    expected = (
        connect_duckdb(awkward_dir)
        .sql(getattr(changes_sql, f"{name.upper()}_SQL"))
        .to_arrow_table()
    )
    with settings(spark, {FILE_BYTES_CONFIG_KEY: "4000"}):
        assert_same_rows(getattr(changes, name)(spark, awkward_dir).toArrow(), expected)


@pytest.mark.parametrize(("patched_files", "lookups"), [(4, 1), (2, 2)])
def test_full_key_lookup_scans_only_files_missed_by_key_sample(
    spark, monkeypatch, patched_files, lookups
):
    """The patch deletes every other row from some of the four files, plus one row from the last file."""
    lookup_key_counts, original_keep = [], KeySet.keep

    def keep_spy(keys, rows):
        if "file_path" in rows.columns:
            lookup_key_counts.append(keys._count)
        return original_keep(keys, rows)

    monkeypatch.setattr(KeySet, "keep", keep_spy)
    orders_df = spark.range(0, 80_000, 1, 4).toDF("order_id")
    is_removed = (
        f"order_id % 2 = 0 AND order_id < {20_000 * patched_files} OR order_id = 79999"
    )
    with settings(spark, {FILE_BYTES_CONFIG_KEY: "65536"}), Warehouse(
        spark
    ).next_version() as txn:
        original_files = set(txn.replace(ORDERS, orders_df).inputFiles())
        txn.patch(
            ORDERS,
            materialize(
                orders_df.filter(is_removed).selectExpr("*", "true AS removed")
            ),
        )
    assert len(lookup_key_counts) <= lookups and lookup_key_counts[0] < 11_000
    assert len(original_files & set(txn.read(ORDERS).inputFiles())) == lookups - 1
    assert collect_sorted_rows(txn.read(ORDERS), "order_id") == collect_sorted_rows(
        orders_df.filter(f"NOT ({is_removed})")
    )


def test_deleted_lines_are_not_reshuffled_for_price_lookup(spark, tmp_path):
    deletes = [
        dict(seq=n, entity="line", op="D", order_id=n, product_id=n) for n in range(500)
    ]
    reinsert = dict(
        seq=500, entity="line", op="I", order_id=0, product_id=0, quantity=3
    )
    batch = build_change_batch(
        read_table(
            spark,
            write_tables(tmp_path, {CHANGE_LOG: [*deletes, reinsert]}),
            CHANGE_LOG,
        )
    )
    patch_df = build_line_patch(
        batch,
        spark.range(500).selectExpr(
            "id AS product_id", "CAST(2 AS decimal(18,2)) AS price"
        ),
    )
    assert collect_sorted_rows(patch_df, "order_id", "removed") == [
        (n, n > 0) for n in range(500)
    ]
    assert collect_sorted_rows(
        patch_df.filter("NOT removed"), "unit_price", "total_price"
    ) == [(2, 6)]
    assert sum(count >= 499 for count in get_shuffle_row_counts(patch_df)) <= 2


def test_line_moves_patch_only_affected_orders_and_shuffle_their_lines_once(
    spark, tmp_path
):
    move = dict(entity="line", op="U", product_id=9, old_product_id=0, quantity=1)
    tables = {
        PRODUCTS: [(9, "app", 10)],
        ORDERS: [(n, 7) for n in range(5000)],
        LINES: [(n, k, 1, 1, 1) for n in range(6000) for k in range(8)],
        CHANGE_LOG: [
            dict(seq=n, order_id=n + 1, old_order_id=n, **move)
            for n in range(0, 500, 2)
        ],
    }
    folder = write_tables(tmp_path, tables)
    shop = open_shop(spark, folder)
    batch = build_change_batch(read_table(spark, folder, CHANGE_LOG))
    patches = {LINES: materialize(build_line_patch(batch, shop.products))}
    patch_df = order_patch(
        batch, shop, patches, create_dataframe(spark, PARKED_TOTALS, [])
    )
    assert collect_sorted_rows(patch_df) == [
        (n, 7, 18 if n % 2 else 7, False) for n in range(500)
    ]
    assert sum(count >= 500 * 8 for count in get_shuffle_row_counts(patch_df)) == 1
