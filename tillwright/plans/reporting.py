"""Materialize and incrementally update the buyer report and its word index, and expose reports as SQL views."""

from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillwright.operators import reports
from tillwright.operators.report_upkeep import (
    find_affected_products,
    compute_index_changes,
    build_buyer_names_patch,
    build_report_patch,
)
from tillwright.operators.search import buyer_tokens
from tillwright.operators.totals import sum_lines_by_order
from tillwright.plans.outputs import (
    BUYER_NAMES,
    PRODUCTS_BY_NAME,
    REPORT,
    WORD_INDEX,
    WORD_INDEX_CHANGES,
)
from tillwright.schemas import PRODUCTS, Table
from tillwright.session import map_concurrently
from tillwright.shop import Shop
from tillwright.sources.scratch import materialize
from tillwright.sources.tables import partition_by_range
from tillwright.sources.warehouse import Transaction, Snapshot, Warehouse, unsubscribe

# Maps each stored report to the function that builds it from the shop's tables.
REPORT_BUILDERS: dict[Table, Callable[[Shop], DataFrame]] = {
    REPORT: reports.product_customers,
    WORD_INDEX: buyer_tokens,
    BUYER_NAMES: reports.product_buyer_names,
    PRODUCTS_BY_NAME: lambda shop: partition_by_range(shop.products, PRODUCTS_BY_NAME),
}


def rebuild(draft: Transaction, report: Table) -> None:
    """Recompute a stored report from the transaction's tables and overwrite it."""
    draft.replace(report, REPORT_BUILDERS[report](draft.shop()))


def refresh_reports(warehouse: Warehouse, *stored_reports: Table) -> Snapshot:
    """Fully refresh and publish the given reports. Later jobs that patch tables update them incrementally."""
    with warehouse.next_version() as draft:
        map_concurrently(draft.spark, partial(rebuild, draft), stored_reports)
    return warehouse.current()


def ensure_report(warehouse: Warehouse, report: Table) -> Snapshot:
    """Return the current snapshot, first building and publishing the report if it is missing."""
    snapshot = warehouse.current()
    return snapshot if snapshot.has(report) else refresh_reports(warehouse, report)


def patch_reports(
    draft: Transaction,
    before: Shop,
    patches: Mapping[Table, DataFrame],
    insert_only: bool = False,
) -> None:
    """Incrementally update the existing stored reports, for only the products affected by ``patches``.

    The patches must already be written to the transaction's tables. Set ``insert_only`` if they only add new keys.
    """
    if draft.has(PRODUCTS_BY_NAME) and PRODUCTS in patches:
        draft.patch(PRODUCTS_BY_NAME, patches[PRODUCTS])
    stored_reports = [
        report for report in (REPORT, WORD_INDEX, BUYER_NAMES) if draft.has(report)
    ]
    if not stored_reports:
        return
    affected_products = find_affected_products(before, patches, insert_only)
    if affected_products.isEmpty():
        if WORD_INDEX in stored_reports:
            draft.replace(WORD_INDEX_CHANGES, affected_products)
        return

    def build_patch(report: Table) -> DataFrame:
        if report == BUYER_NAMES:
            return materialize(
                build_buyer_names_patch(
                    draft.read(BUYER_NAMES), before, patches, affected_products
                )
            )
        changes = compute_index_changes(
            draft.read(WORD_INDEX), before, patches, affected_products
        )
        stored_changes = draft.replace(
            WORD_INDEX_CHANGES, changes.sortWithinPartitions("token")
        )
        return stored_changes.selectExpr(
            "*", "new_occurrences AS occurrences", "new_occurrences <= 0 AS removed"
        )

    def update_report(report: Table) -> None:
        if report == REPORT:
            draft.exchange(
                REPORT,
                affected_products,
                build_report_patch(draft.shop(), affected_products),
            )
        else:
            draft.patch(report, build_patch(report))

    map_concurrently(draft.spark, update_report, stored_reports)


class ViewDefinition(NamedTuple):
    """A view's builder function, and the column whose non-null ratio measures the view's completeness."""

    rows: Callable[[Shop], DataFrame]
    telling_column: str


VIEWS = {
    "v_customers": ViewDefinition(reports.customer_directory, "email"),
    "v_customer_products": ViewDefinition(reports.customer_products, "apps"),
    "v_product_customers": ViewDefinition(
        partial(reports.product_customers, shares_shuffles=True), "customers"
    ),
    "v_order_line_detail": ViewDefinition(reports.order_line_detail, "total_price"),
    "v_order_totals": ViewDefinition(
        lambda shop: sum_lines_by_order(shop.lines), "total"
    ),
}


def register_views(spark: SparkSession, shop: Shop) -> None:
    """Create or replace temporary views of the standard reports, pinned to the tables in ``shop``."""
    unsubscribe(spark)
    _create_temp_views(spark, shop)


def register_live_views(warehouse: Warehouse) -> None:
    """Register the views on a warehouse, and refresh them whenever a job in this application publishes a version."""
    spark = warehouse.spark
    warehouse.follow(
        spark,
        lambda snapshot: _create_temp_views(
            spark, warehouse.at(snapshot.version).shop()
        ),
    )
    _create_temp_views(spark, warehouse.current().shop())


def describe_views(spark: SparkSession) -> DataFrame:
    """Profile each registered view with SQL: its row count, and the non-null count and sum of its completeness column.

    ``filled_sum`` sums the values of a numeric column, or the lengths of a string column.
    """

    def build_profile_query(view_name: str, column: str) -> str:
        value_expr = (
            f"length({column})"
            if dict(spark.table(view_name).dtypes)[column] == "string"
            else column
        )
        return (
            f"SELECT '{view_name}' AS view_name, count(*) AS row_count, count({column}) AS filled_count,"
            f" CAST(coalesce(sum({value_expr}), 0) AS decimal(38,2)) AS filled_sum FROM {view_name}"
        )

    return spark.sql(
        " UNION ALL ".join(
            build_profile_query(name, view.telling_column)
            for name, view in VIEWS.items()
        )
    )


def _create_temp_views(spark: SparkSession, shop: Shop) -> None:
    view_dfs = map_concurrently(spark, lambda view: view.rows(shop), VIEWS.values())
    for name, df in zip(VIEWS, view_dfs):
        df.createOrReplaceTempView(name)
