"""Queries for line prices and order totals."""

from pyspark.sql import DataFrame, SparkSession

from tillwright.operators import totals
from tillwright.plans import totals as totals_runs
from tillwright.schemas import LINES, ORDERS, PRODUCTS
from tillwright.sources.warehouse import Warehouse, open_shop


def calculate_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill missing unit prices and recompute all totals. Return the written orders joined with their lines."""
    result = totals_runs.calculate_totals(
        Warehouse(spark, output_dir).adopt(data_dir, PRODUCTS, ORDERS, LINES)
    )
    return totals.join_orders_with_lines(result.shop()).drop("customer_id")


def fill_missing_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fill only missing line prices and totals, and reset order totals. Return the orders joined with their lines."""
    result = totals_runs.fill_missing_totals(
        Warehouse(spark, output_dir).adopt(data_dir, PRODUCTS, ORDERS, LINES)
    )
    return totals.join_orders_with_lines(result.shop()).drop("customer_id")


def backfill_unit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with null unit prices backfilled from the list price."""
    shop = open_shop(spark, data_dir)
    return totals.backfill_unit_prices(shop.lines, shop.products)


def recompute_line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with totals recomputed using only their stored unit prices."""
    return totals.recompute_line_totals(open_shop(spark, data_dir).lines)


def sum_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the stored line totals for each order that has lines."""
    return totals.sum_lines_by_order(open_shop(spark, data_dir).lines)


def update_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with totals recomputed from their stored lines, without backfilling line prices."""
    shop = open_shop(spark, data_dir)
    return totals.update_order_totals(shop.orders, shop.lines)


def lines_with_list_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line with its amount at the current list price."""
    return totals.compute_line_list_amounts(open_shop(spark, data_dir))


def audit_stored_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose stored totals are inconsistent with their lines."""
    return totals.audit_stored_totals(open_shop(spark, data_dir))


def compare_totals_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders for which ``calculate_totals`` and ``fill_missing_totals`` would produce different totals."""
    return totals.compare_totals_methods(open_shop(spark, data_dir))


def repricing_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in each product's booked amount if its priced lines used the current list price."""
    return totals.compute_repricing_impact(open_shop(spark, data_dir))
