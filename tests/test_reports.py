import time
from decimal import Decimal as D

from tests import corner_shop
from tests.support import sort_rows, collect_sorted_rows, write_tables
from tillwright import Warehouse
from tillwright.operators import totals
from tillwright.plans import totals as totals_runs
from tillwright.queries import reports
from tillwright.schemas import CUSTOMERS, LINES, ORDERS, PRODUCTS
from tillwright.sources.tables import create_dataframe


def test_customer_products_merges_customers_with_the_same_name(spark, corner_dir):
    assert [
        tuple(row) for row in reports.customer_products(spark, corner_dir).collect()
    ] == [
        ("Abel", "Zoe", "Atlas,Beacon"),
        ("Moss", "Bob", None),
        ("Nash", None, "Beacon"),
        ("Young", "Amy", "Atlas"),
    ]


def test_customer_products_is_sorted_by_name(spark, data_root, as_if_large):
    names = [
        row[:2]
        for row in reports.customer_products(
            spark, str(data_root / "sf0.001")
        ).collect()
    ]
    assert names == sort_rows(names)


def test_long_app_list_is_deduplicated_case_insensitively_in_one_pass(spark, tmp_path):
    """Check that the list is sorted only once; sorting it once per entry would take many minutes."""
    apps = [
        f"{prefix} {number:05d}"
        for number in range(15_000)
        for prefix in ("APP", "app")
    ]
    tables = {
        CUSTOMERS: [(1, "Zoe", "Abel")],
        ORDERS: [(1, 1)],
        PRODUCTS: list(enumerate(apps)),
        LINES: [(1, product_id) for product_id in range(len(apps))],
    }
    folder = write_tables(tmp_path, tables)
    start_time = time.monotonic()
    assert collect_sorted_rows(
        reports.customer_products_ignore_case(spark, folder)
    ) == [("Abel", "Zoe", 1, ",".join(apps[::2]))]
    assert time.monotonic() - start_time < 90


def test_pagination_covers_all_buyers(spark, corner_dir):
    assert collect_sorted_rows(
        reports.product_customer_pages(spark, corner_dir, names_per_page=1)
    ) == [
        (1, 1, "Zoe Abel"),
        (1, 2, "Amy Young"),
        (2, 1, "Zoe Abel"),
        (3, 1, "Amy Young"),
    ]


def test_report_views_are_queryable_and_replace_existing_views(spark, corner_dir):
    spark.range(1).createOrReplaceTempView("v_product_customers")
    reports.register_report_views(spark, corner_dir)
    assert (
        collect_sorted_rows(
            spark.sql("SELECT product_id, customers FROM v_product_customers")
        )
        == corner_shop.BUYERS
    )
    detail_df = spark.sql(
        "SELECT app, total_price FROM v_order_line_detail WHERE order_id = 10"
    )
    assert collect_sorted_rows(detail_df) == [
        ("Atlas", D("13.98")),
        ("Beacon", D("13.98")),
    ]


def test_searches_reuse_stored_index_and_ignore_case_and_duplicate_terms(
    spark, corner_dir, tmp_path
):
    def run_search(search, *terms):
        return collect_sorted_rows(
            search(spark, corner_dir, str(tmp_path), terms), "product_id", "score"
        )

    assert run_search(reports.search_buyers_any, "zoe", "YOUNG") == [
        (1, 2),
        (2, 1),
        (3, 1),
    ]
    version = Warehouse(spark, str(tmp_path)).current().version
    assert run_search(reports.search_buyers_all, "Zoe", "young", "ZOE") == [(1, 2)]
    assert (
        run_search(reports.search_buyers_any, "zo", "zoe abel")
        == run_search(reports.search_buyers_all)
        == []
    )
    assert Warehouse(spark, str(tmp_path)).current().version == version


def test_name_lookups_are_literal(spark, corner_dir, tmp_path):
    def find_product_ids(lookup, text):
        return [
            product_id
            for (product_id,) in collect_sorted_rows(
                lookup(spark, corner_dir, str(tmp_path), text), "product_id"
            )
        ]

    assert (
        find_product_ids(reports.find_products_by_name, "Atlas")
        == find_product_ids(reports.find_products_by_prefix, "At")
        == [1, 3]
    )
    assert (
        find_product_ids(reports.find_products_by_name, "atlas")
        == find_product_ids(reports.find_products_by_prefix, "A%")
        == []
    )


def test_calculate_and_fill_missing_totals_differ_on_priced_line_without_total(
    spark, corner
):
    def run_and_collect_totals(job):
        txn = corner.draft()
        txn.replace(
            LINES, create_dataframe(spark, LINES, [(10, 1, 2, D("1.00")), (10, 2, 1)])
        )
        txn.replace(
            ORDERS, create_dataframe(spark, ORDERS, [(10, 1), (13, 1, D("7.00"))])
        )
        txn.publish()
        first_run, second_run = (
            collect_sorted_rows(job(corner).read(ORDERS), "order_id", "total_price")
            for _ in range(2)
        )
        assert first_run == second_run
        return first_run

    assert run_and_collect_totals(totals_runs.calculate_totals) == [
        (10, D("12.00")),
        (13, D("7.00")),
    ]
    assert run_and_collect_totals(totals_runs.fill_missing_totals) == [
        (10, D("13.98")),
        (13, None),
    ]


def test_total_columns_are_added_when_missing(corner):
    shop = corner.current().shop()
    input_lines_df = shop.lines.drop("unit_price", "total_price")
    input_orders_df = shop.orders.drop("total_price")
    lines_df = totals.recompute_line_totals(
        totals.backfill_unit_prices(input_lines_df, shop[PRODUCTS])
    )
    assert collect_sorted_rows(lines_df) == corner_shop.TABLES[LINES]
    assert (
        collect_sorted_rows(totals.update_order_totals(input_orders_df, lines_df))
        == corner_shop.TABLES[ORDERS]
    )
