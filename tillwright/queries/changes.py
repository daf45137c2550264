"""Queries that apply the change log to the tables and incrementally update the stored report and word index."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.operators import changes
from tillwright.operators.report_upkeep import find_stale_rows
from tillwright.operators.totals import join_orders_with_lines
from tillwright.plans import reporting, upkeep
from tillwright.plans.outputs import (
    CHANGE_VERDICTS,
    COMPACTED_CHANGES,
    RECEIVED_CHANGES,
    REPORT,
    WORD_INDEX,
    WORD_INDEX_CHANGES,
)
from tillwright.queries.prices import RUN_TIME
from tillwright.schemas import (
    CHANGE_LOG,
    ENTITIES,
    LINES,
    ORDERS,
    PRICE_LOG,
    PRODUCTS,
    ZIPS,
    Table,
)
from tillwright.sources.tables import read_table
from tillwright.sources.warehouse import Snapshot, Warehouse, open_shop


def run_change_batch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime | None = RUN_TIME,
) -> DataFrame:
    """Update tables, totals, price history and report in one transaction, and return the resulting product overview."""
    warehouse = Warehouse(spark, output_dir).adopt(
        data_dir, *ENTITIES.values(), optional=[PRICE_LOG]
    )
    reporting.ensure_report(warehouse, REPORT)
    return upkeep.build_product_overview(
        upkeep.run_change_batch(warehouse, read_table(spark, data_dir, CHANGE_LOG), now)
    )


def admit_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime | None = RUN_TIME,
) -> DataFrame:
    """Apply only changes that preserve key uniqueness and referential integrity, and return each change's status."""
    warehouse = Warehouse(spark, output_dir).adopt(
        data_dir, ZIPS, *ENTITIES.values(), optional=[PRICE_LOG]
    )
    reporting.ensure_report(warehouse, REPORT)
    return upkeep.apply_valid_changes(
        warehouse, read_table(spark, data_dir, CHANGE_LOG), now
    ).read(CHANGE_VERDICTS)


def live_report_views(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Register the five report views once, and profile them with the same SQL before and after applying the changes."""
    warehouse = Warehouse(spark, output_dir).adopt(data_dir, ZIPS, *ENTITIES.values())
    reporting.register_live_views(warehouse)
    profile_before = reporting.describe_views(spark).selectExpr(
        "'before' AS stage", "*"
    )
    upkeep.apply_changes(warehouse, read_table(spark, data_dir, CHANGE_LOG))
    return profile_before.union(
        reporting.describe_views(spark).selectExpr("'after' AS stage", "*")
    )


def apply_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge all changes, pricing each line as of when it was written, and return orders joined with their lines."""
    warehouse = Warehouse(spark, output_dir).adopt(data_dir, *ENTITIES.values())
    return join_orders_with_lines(
        upkeep.apply_changes(warehouse, read_table(spark, data_dir, CHANGE_LOG)).shop()
    )


def apply_line_inserts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert new lines at list price, along with any new orders, and increase the order totals."""
    warehouse = Warehouse(spark, output_dir).adopt(data_dir, PRODUCTS, ORDERS, LINES)
    inserts = changes.get_line_inserts(
        read_table(spark, data_dir, CHANGE_LOG), warehouse.current().read(ORDERS)
    )
    return _apply_sales_changes(warehouse, inserts)


def apply_line_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply line updates, including key changes, reprice those lines, and adjust the totals of their old and new orders."""
    warehouse = Warehouse(spark, output_dir).adopt(data_dir, PRODUCTS, ORDERS, LINES)
    return _apply_sales_changes(
        warehouse, changes.get_line_updates(read_table(spark, data_dir, CHANGE_LOG))
    )


def apply_line_deletes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete lines and reduce their order totals. An order with no remaining lines gets a total of zero."""
    warehouse = Warehouse(spark, output_dir).adopt(data_dir, ORDERS, LINES)
    deletes = changes.get_line_deletes(
        read_table(spark, data_dir, CHANGE_LOG), warehouse.current().read(LINES)
    )
    return _apply_sales_changes(warehouse, deletes)


def _apply_sales_changes(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    return join_orders_with_lines(
        upkeep.apply_changes(warehouse, batch, ["order", "line"]).shop()
    ).drop("customer_id")


def merge_product_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge product changes, and return each product with the sequence number of its latest change."""
    return _merge_entity_changes(spark, data_dir, output_dir, "product")


def merge_customer_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge customer changes, and return each customer with the sequence number of their latest change."""
    return _merge_entity_changes(spark, data_dir, output_dir, "customer")


def _merge_entity_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None, entity: str
) -> DataFrame:
    table = ENTITIES[entity]
    warehouse = Warehouse(spark, output_dir).adopt(data_dir, table)
    snapshot = upkeep.apply_changes(
        warehouse, read_table(spark, data_dir, CHANGE_LOG), [entity]
    )
    last_changes = changes.get_last_seq_per_key(snapshot.read(RECEIVED_CHANGES), entity)
    return snapshot.read(table).join(last_changes, list(table.key), "left")


def compact_change_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the change log to one net action per key with its latest values, store it, and return the actions."""
    with Warehouse(spark, output_dir).next_version() as draft:
        compacted_df = draft.replace(
            COMPACTED_CHANGES,
            changes.compact_changes(read_table(spark, data_dir, CHANGE_LOG)),
        )
    return compacted_df.select(
        "entity",
        "order_id",
        "product_id",
        "customer_id",
        "net_action",
        "last_seq",
        "change_count",
    )


def refresh_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the buyer report, apply changes to the tables only, and then fully refresh the report."""
    warehouse = Warehouse(spark, output_dir).adopt(data_dir, *ENTITIES.values())
    reporting.ensure_report(warehouse, REPORT)
    snapshot = upkeep.apply_changes(
        warehouse, read_table(spark, data_dir, CHANGE_LOG), with_reports=False
    )
    return reporting.refresh_reports(
        warehouse, *filter(snapshot.has, reporting.REPORT_BUILDERS)
    ).read(REPORT)


def stale_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buyer report rows that the change log makes stale, with counts of names added and removed."""
    shop = open_shop(spark, data_dir)
    return find_stale_rows(
        shop, changes.build_preview_patches(read_table(spark, data_dir, CHANGE_LOG))
    )


def _apply_changes_with_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    report: Table,
    *entities: str,
    op: str | None = None
) -> Snapshot:
    warehouse = Warehouse(spark, output_dir).adopt(data_dir, *ENTITIES.values())
    reporting.ensure_report(warehouse, report)
    batch = read_table(spark, data_dir, CHANGE_LOG)
    return upkeep.apply_changes(
        warehouse, batch.filter(F.col("op") == op) if op else batch, entities
    )


def report_after_line_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the stored buyer report after applying line inserts, updates, key changes and deletes."""
    return _apply_changes_with_report(spark, data_dir, output_dir, REPORT, "line").read(
        REPORT
    )


def report_after_line_inserts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the stored buyer report after applying only line inserts."""
    return _apply_changes_with_report(
        spark, data_dir, output_dir, REPORT, "line", op="I"
    ).read(REPORT)


def report_after_line_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the stored buyer report after applying only line updates. Key changes affect both old and new products."""
    return _apply_changes_with_report(
        spark, data_dir, output_dir, REPORT, "line", op="U"
    ).read(REPORT)


def report_after_line_deletes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the stored buyer report after applying only line deletes. Products left with no buyers keep their rows."""
    return _apply_changes_with_report(
        spark, data_dir, output_dir, REPORT, "line", op="D"
    ).read(REPORT)


def report_after_product_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the stored buyer report after applying product inserts, renames, key changes and deletes."""
    return _apply_changes_with_report(
        spark, data_dir, output_dir, REPORT, "product"
    ).read(REPORT)


def report_after_customer_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the stored buyer report after applying customer inserts, renames and deletes."""
    return _apply_changes_with_report(
        spark, data_dir, output_dir, REPORT, "customer"
    ).read(REPORT)


def report_after_order_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the stored buyer report after applying order inserts, deletes and customer reassignments."""
    return _apply_changes_with_report(
        spark, data_dir, output_dir, REPORT, "order"
    ).read(REPORT)


def buyer_tokens_after_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the stored word index for all changes, and return the entries whose counts changed."""
    return _apply_changes_with_report(
        spark, data_dir, output_dir, WORD_INDEX, *ENTITIES
    ).read(WORD_INDEX_CHANGES)
