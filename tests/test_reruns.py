"""Consecutive queries on the same output directory must never return stale results."""

from decimal import Decimal as D

import pytest

from tests import corner_shop
from tests.corner_shop import make_change
from tests.support import collect_sorted_rows, write_tables
from tillwright import Shop, Warehouse
from tillwright.operators.integrity import audit_tables
from tillwright.plans import upkeep
from tillwright.queries import integrity, loads, reports, totals
from tillwright.schemas import CHANGE_LOG, LINES, PRICE_LOG, PRODUCTS
from tillwright.sources.tables import create_dataframe
from tillwright.sources.warehouse import ConflictingInputError


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def other_dir(tmp_path) -> str:
    return write_tables(
        tmp_path / "other", corner_shop.TABLES | {PRODUCTS: [(2, "Dynamo", D("3.00"))]}
    )


def write_feeds(feed_dir, files: dict[str, str]) -> str:
    for name, text in files.items():
        (feed_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (feed_dir / name).write_text(text)
    return str(feed_dir)


def apply(spark, output_dir: str, *changes: dict):
    return upkeep.apply_changes(
        Warehouse(spark, output_dir), create_dataframe(spark, CHANGE_LOG, changes)
    )


def test_catalog_reload_updates_lookups_and_new_line_prices(
    spark, corner, corner_dir, tmp_path
):
    old_change = make_change(
        1, "product", "U", product_id=1, app="Atlas", price=D("2.00")
    )
    assert (
        reports.find_products_by_name(spark, corner_dir, corner.root, "Zephyr").count()
        == 0
    )
    apply(spark, corner.root, old_change)

    feed_dir = write_feeds(
        tmp_path / "feeds", {"feed_products.csv": "id,app,price\n1,Zephyr,$50.00\n"}
    )
    loads.load_products(spark, feed_dir, corner.root)
    assert collect_sorted_rows(
        reports.find_products_by_name(spark, corner_dir, corner.root, "Zephyr")
    ) == [(1, "Zephyr", D(50))]
    snapshot = apply(
        spark,
        corner.root,
        old_change,
        make_change(2, "line", "I", order_id=13, product_id=1, quantity=1),
    )
    assert collect_sorted_rows(
        snapshot.read(LINES).filter("order_id = 13"), "unit_price"
    ) == [(D(50),)]


def test_switching_data_dir_invalidates_derived_tables(
    spark, corner_dir, other_dir, out
):
    assert reports.search_buyers_any(spark, corner_dir, out, ["zoe"]).count() == 2
    assert collect_sorted_rows(reports.product_customers(spark, other_dir, out)) == [
        ("Dynamo", 2, "Zoe Abel")
    ]
    assert collect_sorted_rows(
        reports.search_buyers_any(spark, other_dir, out, ["zoe", "amy"])
    ) == [(2, "Dynamo", 1, 1)]


def test_switching_data_dir_raises_if_it_would_overwrite_job_output(
    spark, corner_dir, other_dir, out
):
    totals.calculate_totals(spark, corner_dir, out)
    version = Warehouse(spark, out).current().version
    with pytest.raises(ConflictingInputError, match="shop_orders"):
        totals.calculate_totals(spark, other_dir, out)
    assert Warehouse(spark, out).current().version == version


def test_integrity_checks_pass_after_full_build(spark, tmp_path, out):
    loads.run_full_build(
        spark, write_feeds(tmp_path / "feeds", corner_shop.CSV_FILES), out
    )
    assert (
        integrity.check_foreign_keys(spark, out).count()
        == integrity.check_domains(spark, out).count()
        == 0
    )


def test_audit_counts_violations(spark):
    lines = [(10, 1, 1000, D(100), D(1)), (10, 1, 1, None, D(2)), (None, 1), (98, 99)]
    tables = corner_shop.TABLES | {LINES: lines, PRICE_LOG: [(1, 99)]}
    audit_df = audit_tables(
        Shop.of(
            {
                table: create_dataframe(spark, table, rows)
                for table, rows in tables.items()
            }
        )
    )
    assert collect_sorted_rows(
        audit_df.filter("bad_key_count + orphan_count + over_limit_count > 0")
    ) == [
        ("order_lines", 4, 3, 1, 2, D(3)),
        ("price_history", 1, 0, 1, 0, None),
    ]


def test_warehouse_views_reflect_batches_from_any_job(spark, corner):
    reports.register_report_views(spark, corner.root)
    apply(spark, corner.root, make_change(1, "customer", "D", customer_id=1))
    assert spark.sql("SELECT count(*) FROM v_customers").first()[0] == 4
