"""Check report shuffle volume on the large-table code paths, using small datasets and lowered size thresholds."""

from datetime import datetime

import pytest

from tests.support import (
    assert_same_rows,
    connect_duckdb,
    settings,
    get_shuffle_metrics,
    write_tables,
)
from tillwright import open_shop
from tillwright.operators import name_codes, reports
from tillwright.operators.skew import HOT_GROUP_ROWS
from tillwright.plans import reporting
from tillwright.plans.outputs import REPORT
from tillwright.queries import changes, changes_sql, reports_sql
from tillwright.schemas import (
    CHANGE_LOG,
    CHECKOUT_ROWS,
    CUSTOMERS,
    LINES,
    ORDERS,
    PRODUCTS,
    SHOP_TABLES,
)
from tillwright.sources.sieve import LARGE_TABLE_BYTES
from tillwright.sources.warehouse import Transaction

NOON = datetime(2025, 1, 1, 12)
ORDER_PRODUCT_PAIRS = [
    (n, (3 * n + k) % 301 + 1) for n in range(1000) for k in range(3)
] + [(n, 0) for n in range(150)]


@pytest.fixture(autouse=True)
def lines_are_many(spark):
    with settings(
        spark,
        {
            LARGE_TABLE_BYTES: "0",
            HOT_GROUP_ROWS: "12",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield


@pytest.fixture(scope="module")
def wordy_dir(tmp_path_factory) -> str:
    """Write tables with long synthetic names. Product 0 is a hot key; each change type affects nearly all the others."""
    line_changes = [
        *(dict(op="I", order_id=900, product_id=n) for n in range(300)),
        *(
            dict(op="U", order_id=n + 1, product_id=p, old_order_id=n, old_product_id=p)
            for n, p in ORDER_PRODUCT_PAIRS[:300]
        ),
        *(
            dict(op="D", order_id=n, product_id=p)
            for n, p in ORDER_PRODUCT_PAIRS[600:900]
        ),
    ]
    tables = {
        CUSTOMERS: [(n, f"{n % 10:F>60}", f"{n // 10:L>60}") for n in range(200)],
        PRODUCTS: [(n, f"app {n}") for n in range(302)],
        ORDERS: [(n, n % 199) for n in range(1000)],
        LINES: ORDER_PRODUCT_PAIRS,
        CHANGE_LOG: [
            dict(seq=n, txn_id=n, arrived_at=NOON, entity="line", **change)
            for n, change in enumerate(line_changes)
        ],
        CHECKOUT_ROWS: [(n, n, NOON, "line", 900, n) for n in range(300)],
    }
    return write_tables(
        tmp_path_factory.mktemp("wordy"), dict.fromkeys(SHOP_TABLES, []) | tables
    )


@pytest.fixture
def shuffled_per_character(monkeypatch) -> list[float]:
    """Record the shuffle bytes per output character each time buyer lists are built and written."""
    ratios, original_write = [], Transaction._write

    def write_spy(txn, table, rows, **options):
        if table == REPORT and any(
            CUSTOMERS.name in path for path in rows.inputFiles()
        ):
            char_count = sum(len(row.customers or "") for row in rows.collect())
            ratios.append(sum(get_shuffle_metrics(rows, "dataSize")) / char_count)
        return original_write(txn, table, rows, **options)

    monkeypatch.setattr(Transaction, "_write", write_spy)
    return ratios


@pytest.mark.parametrize(
    "query",
    [
        changes.report_after_line_changes,
        changes.report_after_line_inserts,
        changes.refresh_report,
        changes.report_after_line_deletes,
        changes.report_after_line_updates,
    ],
)
def test_report_build_and_refresh_avoid_shuffling_a_row_per_order(
    spark, wordy_dir, monkeypatch, query
):
    largest_shuffles = []
    original_write = Transaction._write

    def write_spy(txn, table, rows, **options):
        if table == REPORT and any(
            CUSTOMERS.name in path for path in rows.inputFiles()
        ):
            largest_shuffles.append(
                max(get_shuffle_metrics(rows, "shuffleRecordsWritten"))
            )
        return original_write(txn, table, rows, **options)

    monkeypatch.setattr(Transaction, "_write", write_spy)
    query(spark, wordy_dir)
    assert len(largest_shuffles) == 2 and max(largest_shuffles) < 1000


@pytest.fixture(scope="module")
def odd_names_dir(tmp_path_factory) -> str:
    """Write tables with synthetic names that collide, are incomplete or are too long to encode. Two customers are hot keys."""
    edge_case_names = [
        ("Ann B", "Zed"),
        ("Ann", "B Zed"),
        ("", ""),
        (None, "Nash"),
        ("Zed", None),
        (None, None),
    ]
    names = [
        *edge_case_names,
        ("é" * 70, "a,b"),
        *((f"F{n % 7}", f"L{n % 9}") for n in range(50)),
    ]
    tables = {
        CUSTOMERS: [(n, *names[n % 57]) for n in range(70)] + [(70, "Never", "Bought")],
        PRODUCTS: [(n, f"app {n % 50}" if n % 11 != 5 else None) for n in range(95)]
        + [(200, "unsold")],
        ORDERS: [
            (n, n % 70 if n < 140 else (3, 20, 99, None)[n % 4]) for n in range(200)
        ],
        LINES: [(n, product_id) for n in range(205) for product_id in {0, n // 2 % 99}],
    }
    return write_tables(
        tmp_path_factory.mktemp("odd_names"), dict.fromkeys(SHOP_TABLES, []) | tables
    )


@pytest.mark.parametrize("codes", [4, 2**16])
def test_buyer_lists_are_complete_regardless_of_name_dictionary_size(
    spark, odd_names_dir, monkeypatch, codes
):
    monkeypatch.setattr(name_codes, "_CODES", codes)
    expected = (
        connect_duckdb(odd_names_dir)
        .sql(reports_sql.PRODUCT_CUSTOMERS_SQL)
        .to_arrow_table()
    )
    assert_same_rows(
        reports.product_customers(open_shop(spark, odd_names_dir)).toArrow(), expected
    )


@pytest.mark.parametrize("name", ["customer_products", "order_line_detail"])
def test_reports_preserve_rows_with_hot_keys_and_unencoded_names(
    spark, odd_names_dir, monkeypatch, name
):
    monkeypatch.setattr(name_codes, "_CODES", 4)
    expected = (
        connect_duckdb(odd_names_dir)
        .sql(getattr(reports_sql, f"{name.upper()}_SQL"))
        .to_arrow_table()
    )
    assert_same_rows(
        getattr(reports, name)(open_shop(spark, odd_names_dir)).toArrow(), expected
    )


def test_query_over_all_views_reuses_order_line_shuffles(spark, wordy_dir):
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": str(
                spark.sparkContext.defaultParallelism + 1
            )
        },
    ):
        reporting.register_views(spark, open_shop(spark, wordy_dir))
        summary_df = reporting.describe_views(spark)
        assert (
            sum(
                count > 0.8 * len(ORDER_PRODUCT_PAIRS)
                for count in get_shuffle_metrics(summary_df, "shuffleRecordsWritten")
            )
            == 4
        )
        assert sum(get_shuffle_metrics(summary_df, "dataSize")) < 250 * len(
            ORDER_PRODUCT_PAIRS
        )
    expected = (
        connect_duckdb(wordy_dir)
        .sql(changes_sql.LIVE_REPORT_VIEWS_SQL)
        .to_arrow_table()
    )
    assert_same_rows(changes.live_report_views(spark, wordy_dir).toArrow(), expected)
