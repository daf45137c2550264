"""Build the warehouse from four CSV feeds: tables, totals, the searchable buyer report and the JSON export."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.operators import loading
from tillwright.operators.documents import customer_documents
from tillwright.operators.integrity import find_primary_key_violations, find_orphans
from tillwright.operators.totals import price_new_lines, reset_order_totals
from tillwright.plans.outputs import (
    LOADED_CUSTOMERS,
    QUARANTINES,
    REPORT,
    WORD_INDEX,
    ZIP_CONFLICTS,
    ZIP_PLACES,
)
from tillwright.plans.reporting import rebuild
from tillwright.plans.upkeep import supersede_changes
from tillwright.schemas import (
    CUSTOMERS,
    FOREIGN_KEYS,
    LINES,
    ORDERS,
    PRICE_LOG,
    PRODUCTS,
    ZIPS,
    Table,
)
from tillwright.session import map_concurrently, run_concurrently
from tillwright.shop import Shop
from tillwright.sources.feeds import (
    CUSTOMER_FEED,
    FEEDS,
    ORDER_FEED,
    PRODUCT_FEED,
    UNIT_FEED,
    Feed,
    fingerprint,
    read_feed,
)
from tillwright.sources.json_lines import write_documents
from tillwright.sources.warehouse import Transaction, Snapshot, Warehouse

# Each feed's target table, and the parent tables that its foreign keys reference.
_TARGETS = {
    PRODUCT_FEED: PRODUCTS,
    CUSTOMER_FEED: LOADED_CUSTOMERS,
    ORDER_FEED: ORDERS,
    UNIT_FEED: LINES,
}
_PARENTS = {
    PRODUCT_FEED: {},
    CUSTOMER_FEED: {},
    ORDER_FEED: {"customer_id": LOADED_CUSTOMERS},
    UNIT_FEED: {"order_id": ORDERS, "product_id": PRODUCTS},
}

_LOADED_TABLES = (ZIPS, CUSTOMERS, PRODUCTS, ORDERS, LINES)

# Metadata keys in ``marks`` for a build's input fingerprint and its document output directory.
INPUT_MARK = "built_from"
DOCUMENTS_MARK = "documents"


class IntegrityError(ValueError):
    """Raised when tables about to be published violate a primary or foreign key constraint."""


def load_feeds(
    draft: Transaction,
    input_dir: str,
    feeds: Sequence[Feed] = FEEDS,
    quoted: bool = False,
    priced: bool = False,
) -> None:
    """Write each feed's target and quarantine tables. ``feeds`` must include every parent feed they reference.

    With ``priced``, lines get their list price as they are written, which avoids a second write.
    """
    _invalidate_dependent_state(draft, [_TARGETS[feed] for feed in feeds], input_dir)

    def parse_feed(feed: Feed) -> DataFrame:
        return loading.parse_lines(
            read_feed(draft.spark, input_dir, feed), feed, quoted
        )

    _load_in_dependency_order(
        draft,
        dict(zip(feeds, map_concurrently(draft.spark, parse_feed, feeds))),
        priced,
    )


def _invalidate_dependent_state(
    draft: Transaction, tables: Sequence[Table], input_dir: str
) -> None:
    """Invalidate all state derived from the previous contents of ``tables``."""
    for table in tables:
        draft.start_over(table, input_dir)
    supersede_changes(draft, tables)
    for metadata_key in (INPUT_MARK, DOCUMENTS_MARK):
        draft.marks.pop(metadata_key, None)


def _load_in_dependency_order(
    draft: Transaction, parsed: dict[Feed, DataFrame], priced: bool
) -> None:
    """Load the feeds with no pending dependencies, then the rest. Quarantine writes never block table writes."""
    pending_tables = {_TARGETS[feed] for feed in parsed}
    blocked_feeds = {
        feed: df
        for feed, df in parsed.items()
        if pending_tables & set(_PARENTS[feed].values())
    }
    ready_feeds = [feed for feed in parsed if feed not in blocked_feeds]

    def write_tables() -> None:
        map_concurrently(
            draft.spark,
            lambda feed: _write_table(draft, feed, parsed[feed], priced),
            ready_feeds,
        )
        if blocked_feeds:
            _load_in_dependency_order(draft, blocked_feeds, priced)

    run_concurrently(
        draft.spark,
        write_tables,
        *(
            partial(_write_quarantine, draft, feed, parsed[feed])
            for feed in ready_feeds
        ),
    )


def _write_table(
    draft: Transaction, feed: Feed, parsed: DataFrame, priced: bool
) -> None:
    if feed == UNIT_FEED:
        # Aggregate units first, so the joins handle one row per order line.
        lines_df = loading.aggregate_unit_quantities(parsed).join(
            draft.read(ORDERS).select("order_id"), "order_id"
        )
        products_df = draft.read(PRODUCTS)
        output_df = (
            price_new_lines(lines_df, products_df)
            if priced
            else lines_df.join(products_df, "product_id")
        )
    else:
        output_df = loading.deduplicate_by_key(_flag_orphans(draft, feed, parsed), feed)
    draft.replace(_TARGETS[feed], output_df)


def _write_quarantine(draft: Transaction, feed: Feed, parsed: DataFrame) -> None:
    flagged_df = _flag_orphans(draft, feed, parsed)
    if feed != UNIT_FEED:
        flagged_df = loading.flag_duplicates(flagged_df, feed)
    draft.replace(QUARANTINES[feed], loading.get_rejected_lines(flagged_df, feed))


def _flag_orphans(draft: Transaction, feed: Feed, parsed: DataFrame) -> DataFrame:
    return loading.flag_orphans(
        parsed, {column: draft.read(table) for column, table in _PARENTS[feed].items()}
    )


def normalize_zips(draft: Transaction, input_dir: str) -> None:
    """Split the loaded customers into a zip table and customers without city and state. Quarantine zip conflicts."""
    _invalidate_dependent_state(draft, [ZIPS, CUSTOMERS], input_dir)
    customers_df = draft.read(LOADED_CUSTOMERS)
    locations_df = draft.replace(ZIP_PLACES, loading.zip_places(customers_df))
    run_concurrently(
        draft.spark,
        lambda: draft.replace(ZIPS, loading.build_zip_table(locations_df)),
        lambda: draft.replace(ZIP_CONFLICTS, locations_df.filter("is_conflict")),
        lambda: draft.replace(CUSTOMERS, customers_df),
    )
    draft.forget(LOADED_CUSTOMERS)


def validate_keys(shop: Shop) -> None:
    """Raise ``IntegrityError`` if any of the five loaded tables violates a primary or foreign key constraint."""
    violation_dfs = [
        find_orphans(
            shop, [rule for rule in FOREIGN_KEYS if rule.child in _LOADED_TABLES]
        ).select("rule_name")
    ]
    violation_dfs += [
        find_primary_key_violations(shop[table], table.key).select(
            F.lit(f"{table.name}_key")
        )
        for table in _LOADED_TABLES
    ]
    violation_counts = dict(
        reduce(DataFrame.union, violation_dfs).groupBy("rule_name").count().collect()
    )
    if violation_counts:
        raise IntegrityError(f"Offending rows by rule: {violation_counts}")


def load_tables(
    draft: Transaction, input_dir: str, quoted: bool = False, priced: bool = False
) -> None:
    """Load the five tables from the feeds and reset the price history. With ``priced``, include prices and totals."""
    load_feeds(draft, input_dir, quoted=quoted, priced=priced)
    draft.start_over(PRICE_LOG, input_dir)
    steps = [
        partial(normalize_zips, draft, input_dir),
        partial(draft.replace, PRICE_LOG, draft.spark.range(0)),
    ]
    if priced:
        steps.append(
            partial(
                draft.replace,
                ORDERS,
                reset_order_totals(draft.read(ORDERS), draft.read(LINES)),
            )
        )
    run_concurrently(draft.spark, *steps)


def load_database(
    warehouse: Warehouse, input_dir: str, quoted: bool = False
) -> Snapshot:
    """Overwrite the entire warehouse with the five tables, validating their keys before committing."""
    with warehouse.next_version(empty=True) as draft:
        load_tables(draft, input_dir, quoted)
        validate_keys(draft.shop())
    return warehouse.current()


def build_tables(warehouse: Warehouse, input_dir: str, quoted: bool = False) -> None:
    """Overwrite the entire warehouse with the priced tables, unless it was already built from the same input."""
    input_signature = {
        "files": fingerprint(warehouse.spark, input_dir),
        "quoted": quoted,
    }
    if warehouse.current().marks.get(INPUT_MARK) != input_signature:
        with warehouse.next_version(empty=True) as draft:
            load_tables(draft, input_dir, quoted, priced=True)
            draft.marks[INPUT_MARK] = input_signature


def full_build(warehouse: Warehouse, input_dir: str, quoted: bool = False) -> Snapshot:
    """Overwrite the entire warehouse with the five priced tables, then add the buyer report, index and documents.

    The two phases are committed separately, so a rerun on the same files skips any completed phase. The document
    output directory is recorded in the returned snapshot's ``marks[DOCUMENTS_MARK]``.
    """
    build_tables(warehouse, input_dir, quoted)
    if DOCUMENTS_MARK not in warehouse.current().marks:
        with warehouse.next_version() as draft:
            documents_dir = draft.marks[DOCUMENTS_MARK] = draft.new_folder("documents")
            run_concurrently(
                draft.spark,
                lambda: rebuild(draft, REPORT),
                lambda: rebuild(draft, WORD_INDEX),
                lambda: write_documents(
                    customer_documents(draft.shop()), documents_dir
                ),
            )
    return warehouse.current()


def summarize_load(snapshot: Snapshot) -> DataFrame:
    """Return the row count and problem count (rejected feed lines or conflicting zips) for each loaded table."""
    conflicting_zips_df = (
        snapshot.read(ZIP_PLACES).filter("is_conflict").select("zip").distinct()
    )
    summary_inputs = {
        "products": (PRODUCTS, snapshot.read(QUARANTINES[PRODUCT_FEED])),
        "customers": (CUSTOMERS, snapshot.read(QUARANTINES[CUSTOMER_FEED])),
        "orders": (ORDERS, snapshot.read(QUARANTINES[ORDER_FEED])),
        "order_lines": (LINES, snapshot.read(QUARANTINES[UNIT_FEED])),
        "zips": (ZIPS, conflicting_zips_df),
    }
    count_dfs = []
    for name, (table, problems_df) in summary_inputs.items():
        table_name_sql = f"'{name}' AS table_name"
        count_dfs.append(
            snapshot.read(table).selectExpr(
                table_name_sql, "count(*) AS rows", "0L AS problems"
            )
        )
        count_dfs.append(
            problems_df.selectExpr(table_name_sql, "0L AS rows", "count(*) AS problems")
        )
    return (
        reduce(DataFrame.union, count_dfs)
        .groupBy("table_name")
        .agg(F.sum("rows").alias("row_count"), F.sum("problems").alias("problem_count"))
    )
