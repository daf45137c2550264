"""Apply change data capture (CDC) batches to a warehouse's tables, totals, price history and stored reports.

Changes may arrive in any number of batches, out of order and more than once. The final state is always the same as
if every received change had been applied exactly once, in ``seq`` order.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.functions.money import total
from tillwright.operators.change_rules import validate_changes
from tillwright.operators.changes import (
    build_change_batch,
    is_applicable,
    build_line_patch,
    order_patch,
    build_row_patch,
)
from tillwright.operators.prices import build_price_log_rows, filter_price_changes
from tillwright.operators.skew import join_summary
from tillwright.plans.outputs import (
    CHANGE_VERDICTS,
    OPENING_PRODUCTS,
    PARKED_TOTALS,
    RECEIVED_CHANGES,
    REFUSED_CHANGES,
    REPORT,
    SKIPPED_CHANGES,
)
from tillwright.plans.reporting import patch_reports
from tillwright.schemas import ENTITIES, LINES, ORDERS, PRICE_LOG, PRODUCTS, Table
from tillwright.session import run_concurrently
from tillwright.shop import Shop
from tillwright.sources.scratch import materialize
from tillwright.sources.warehouse import Transaction, Snapshot, Warehouse

# Metadata keys for whether line changes were ever applied, and for the last id in the price history.
_LINES_MARK = "has_line_changes"
_HISTORY_MARK = "last_history_id"


def run_change_batch(
    warehouse: Warehouse, changes: DataFrame, now: datetime | None = None
) -> Snapshot:
    """Run ``process_change_batch`` for one batch, and publish the result as one version."""
    with warehouse.next_version() as draft:
        process_change_batch(draft, changes, now)
    return warehouse.current()


def process_change_batch(
    draft: Transaction, changes: DataFrame, now: datetime | None = None
) -> None:
    """Update tables, totals, stored reports and price history. Changes without a timestamp default to ``now``."""
    run_concurrently(
        draft.spark,
        lambda: merge_changes(draft, changes),
        lambda: log_price_changes(draft, filter_price_changes(changes, now)),
    )


def apply_valid_changes(
    warehouse: Warehouse, changes: DataFrame, now: datetime | None = None
) -> Snapshot:
    """Process the changes that satisfy the key constraints and quarantine the rest, in one version.

    Each change is validated once, against the table state after earlier batches and earlier changes in its own batch.
    """
    with warehouse.next_version() as draft:
        if draft.has(CHANGE_VERDICTS):
            changes = materialize(
                filter_new_rows(draft.read(CHANGE_VERDICTS), changes, "seq")
            )
        if draft.has(RECEIVED_CHANGES):
            min_seq = changes.agg(F.min("seq")).first()[0]
            if (
                not draft.read(RECEIVED_CHANGES)
                .filter(F.col("seq") >= F.lit(min_seq))
                .isEmpty()
            ):
                raise ValueError(
                    f"Change {min_seq} can't be judged any more: it or later ones are already applied."
                )
        validated_df = materialize(
            validate_changes(
                draft.shop().replace({PRICE_LOG: draft.read_or_empty(PRICE_LOG)}),
                changes,
            )
        )
        run_concurrently(
            draft.spark,
            lambda: process_change_batch(
                draft, validated_df.filter("status = 'admitted'"), now
            ),
            lambda: draft.append(
                REFUSED_CHANGES, validated_df.filter("status <> 'admitted'")
            ),
            lambda: draft.append(CHANGE_VERDICTS, validated_df),
        )
    return warehouse.current()


def build_product_overview(snapshot: Snapshot) -> DataFrame:
    """Return each product with its stored report entry, line count, sum of line totals and price history row count."""
    lines_by_product = snapshot.read(LINES).groupBy("product_id")
    sales = lines_by_product.agg(
        F.count("*").alias("line_count"), total("total_price").alias("lines_total")
    )
    history_counts = (
        snapshot.read_or_empty(PRICE_LOG)
        .groupBy("product_id")
        .agg(F.count("*").alias("history_count"))
    )
    return (
        snapshot.read(PRODUCTS)
        .join(snapshot.read(REPORT).drop("app"), "product_id", "left")
        .join(sales, "product_id", "left")
        .join(history_counts, "product_id", "left")
        .fillna(0, ["line_count", "history_count"])
    )


def apply_changes(
    warehouse: Warehouse,
    changes: DataFrame,
    entities: Sequence[str] = tuple(ENTITIES),
    with_reports: bool = True,
) -> Snapshot:
    """Run ``merge_changes`` and publish the result, without updating the price history."""
    with warehouse.next_version() as draft:
        merge_changes(draft, changes, entities, with_reports)
    return warehouse.current()


def merge_changes(
    draft: Transaction,
    changes: DataFrame,
    entities: Sequence[str] = tuple(ENTITIES),
    with_reports: bool = True,
) -> None:
    """Merge changes into the ``entities`` tables, order totals and stored reports. Record invalid changes as skipped.

    Changes to other tables are ignored, and can still be applied later. If a batch affects most products,
    it is cheaper to disable ``with_reports`` and fully refresh the reports afterwards.
    """
    before = draft.shop()
    if draft.has(PRODUCTS) and not draft.has(OPENING_PRODUCTS):
        draft.keep_as(PRODUCTS, OPENING_PRODUCTS)
    batch = _record_new_changes(
        draft,
        changes.filter(
            ~F.col("entity").isin([name for name in ENTITIES if name not in entities])
        ),
    )
    if "line" in entities:
        draft.marks[_LINES_MARK] = True
    elif "product" in entities and _LINES_MARK in draft.marks:
        # A late-arriving price may have been in effect for lines that an earlier job already applied.
        entities = [*entities, "line"]

    *entity_patches, _ = run_concurrently(
        draft.spark,
        *(partial(_build_entity_patch, draft, batch, entity) for entity in entities),
        lambda: draft.append(
            SKIPPED_CHANGES, batch.filter(F.col("fresh") & ~is_applicable()).distinct()
        ),
    )
    patches = {
        ENTITIES[entity]: patch for entity, patch in zip(entities, entity_patches)
    }

    write_tasks = [
        partial(draft.patch, table, patch)
        for table, patch in patches.items()
        if table != ORDERS
    ]
    if ORDERS in patches or LINES in patches:
        write_tasks.append(partial(_patch_orders, draft, batch, before, patches))
    run_concurrently(draft.spark, *write_tasks)
    if with_reports:
        patch_reports(draft, before, patches)


def supersede_changes(draft: Transaction, tables: Sequence[Table]) -> None:
    """Mark received changes to the reloaded ``tables`` as superseded. They are retained so they aren't reapplied."""
    entities = [entity for entity, table in ENTITIES.items() if table in tables]
    if entities and draft.has(RECEIVED_CHANGES):
        op = F.when(F.col("entity").isin(entities), "superseded").otherwise(F.col("op"))
        draft.replace(
            RECEIVED_CHANGES, draft.read(RECEIVED_CHANGES).withColumn("op", op)
        )


def _record_new_changes(draft: Transaction, changes: DataFrame) -> DataFrame:
    """Append unseen changes to ``RECEIVED_CHANGES`` and return them as a batch. ``changes`` isn't read again."""
    if not draft.has(RECEIVED_CHANGES):
        return build_change_batch(draft.append(RECEIVED_CHANGES, changes))
    received_df = draft.read(RECEIVED_CHANGES)
    return build_change_batch(
        draft.append(RECEIVED_CHANGES, filter_new_rows(received_df, changes, "seq")),
        received_df,
    )


def _build_entity_patch(draft: Transaction, batch: DataFrame, entity: str) -> DataFrame:
    """Build and materialize the patch for one entity. The order patch does not include totals yet."""
    if entity == "line":
        return materialize(
            build_line_patch(batch, draft.read_or_empty(OPENING_PRODUCTS))
        )
    return materialize(build_row_patch(batch, entity))


def _patch_orders(
    draft: Transaction, batch: DataFrame, before: Shop, patches: dict[Table, DataFrame]
) -> None:
    patch = materialize(
        order_patch(batch, before, patches, draft.read_or_empty(PARKED_TOTALS))
    )
    deleted_orders = patch.filter("removed")
    run_concurrently(
        draft.spark,
        lambda: draft.patch(ORDERS, patch),
        lambda: draft.upsert(PARKED_TOTALS, deleted_orders),
    )


def log_price_changes(draft: Transaction, price_changes: DataFrame) -> None:
    """Append ``price_changes`` to the price history, skipping any that are already logged."""

    def get_max_history_id(df: DataFrame, default: int) -> int:
        return df.agg(F.coalesce(F.max("history_id"), F.lit(default))).first()[0]

    price_log = draft.read_or_empty(PRICE_LOG)
    last_id = (
        draft.marks[_HISTORY_MARK]
        if _HISTORY_MARK in draft.marks
        else get_max_history_id(price_log, 0)
    )
    appended_df = draft.append(
        PRICE_LOG,
        build_price_log_rows(filter_new_rows(price_log, price_changes, "seq"), last_id),
    )
    draft.marks[_HISTORY_MARK] = get_max_history_id(appended_df, last_id)


def filter_new_rows(log_df: DataFrame, batch: DataFrame, id_column: str) -> DataFrame:
    """Return the rows of ``batch`` whose id isn't in the append-only ``log_df``.

    Ids are mostly increasing, so pushing down the batch's id range lets Parquet skip all but the tail of the log.
    """
    min_id, max_id = batch.agg(F.min(id_column), F.max(id_column)).first()
    existing_ids = (
        log_df.filter(F.col(id_column).between(F.lit(min_id), F.lit(max_id)))
        .select(id_column)
        .distinct()
    )
    return join_summary(batch, existing_ids, [id_column], "left_anti")
