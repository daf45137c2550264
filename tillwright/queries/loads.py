"""Ingest the CSV feeds in ``data_dir``. Each load quarantines rejected lines and returns the loaded rows."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillwright.operators import integrity, loading
from tillwright.plans import build, reporting
from tillwright.plans.outputs import (
    LOADED_CUSTOMERS,
    QUARANTINES,
    REPORT,
    WORD_INDEX,
    ZIP_PLACES,
)
from tillwright.schemas import LINES, ORDERS, PRODUCTS
from tillwright.sources.feeds import (
    CUSTOMER_FEED,
    FEEDS,
    ORDER_FEED,
    PRODUCT_FEED,
    UNIT_FEED,
    Feed,
    read_feed,
)
from tillwright.sources.json_lines import read_documents
from tillwright.sources.warehouse import Snapshot, Warehouse


def _load_feeds(warehouse: Warehouse, data_dir: str, *feeds: Feed) -> Snapshot:
    with warehouse.next_version() as draft:
        build.load_feeds(draft, data_dir, feeds)
    return warehouse.current()


def load_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the product feed into a table with unique keys and decimal prices."""
    return _load_feeds(Warehouse(spark, output_dir), data_dir, PRODUCT_FEED).read(
        PRODUCTS
    )


def load_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the customer feed with unique keys, numeric zips and parsed birth dates, retaining city and state."""
    return _load_feeds(Warehouse(spark, output_dir), data_dir, CUSTOMER_FEED).read(
        LOADED_CUSTOMERS
    )


def load_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load orders whose customer ID is null or matches a loaded customer, deduplicated by order ID."""
    snapshot = _load_feeds(
        Warehouse(spark, output_dir), data_dir, CUSTOMER_FEED, ORDER_FEED
    )
    return snapshot.read(ORDERS).select("order_id", "customer_id")


def load_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per well-formed line of the unit feed, without deduplication or foreign key checks."""
    parsed = loading.parse_lines(read_feed(spark, data_dir, UNIT_FEED), UNIT_FEED)
    return parsed.filter("reason IS NULL").select(UNIT_FEED.fields.columns)


def load_order_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate units sold into one order line per loaded order and product."""
    snapshot = _load_feeds(Warehouse(spark, output_dir), data_dir, *FEEDS)
    return snapshot.read(LINES).select("order_id", "product_id", "quantity")


def normalize_zips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalize customer city and state into a zip table, and return each zip's locations with conflicts flagged."""
    with Warehouse(spark, output_dir).next_version() as draft:
        build.load_feeds(draft, data_dir, [CUSTOMER_FEED])
        build.normalize_zips(draft, data_dir)
    return draft.read(ZIP_PLACES)


def quarantine_feed_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all four feeds and return the quarantined lines with their rejection reasons."""
    snapshot = _load_feeds(Warehouse(spark, output_dir), data_dir, *FEEDS)
    return reduce(DataFrame.union, map(snapshot.read, QUARANTINES.values()))


def check_feed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unparseable prices and birth dates, and loaded values that exceed their column limits."""
    product_violations, customer_violations = (
        loading.find_invalid_values(
            loading.parse_lines(read_feed(spark, data_dir, feed), feed), feed
        )
        for feed in (PRODUCT_FEED, CUSTOMER_FEED)
    )
    return product_violations.union(customer_violations)


def load_database(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    quoted: bool = False,
) -> DataFrame:
    """Load all feeds into five validated tables and return row and problem counts for each."""
    return build.summarize_load(
        build.load_database(Warehouse(spark, output_dir), data_dir, quoted)
    )


def feeds_to_stored_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the feeds, materialize the buyer report and its word index, and return the report."""
    warehouse = Warehouse(spark, output_dir)
    with warehouse.next_version(empty=True) as draft:
        build.load_tables(draft, data_dir)
    return reporting.refresh_reports(warehouse, REPORT, WORD_INDEX).read(REPORT)


def run_full_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    quoted: bool = False,
) -> DataFrame:
    """Build tables, totals, report and index from the feeds, and return the exported customer documents."""
    snapshot = build.full_build(Warehouse(spark, output_dir), data_dir, quoted)
    return read_documents(spark, snapshot.marks[build.DOCUMENTS_MARK])


def audit_built_database(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    quoted: bool = False,
) -> DataFrame:
    """Build the priced tables from the feeds, reload them, and audit primary keys, foreign keys and column limits."""
    warehouse = Warehouse(spark, output_dir)
    build.build_tables(warehouse, data_dir, quoted)
    return integrity.audit_tables(warehouse.current().shop())
