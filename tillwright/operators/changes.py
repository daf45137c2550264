"""Compute the net effect of a batch of CDC records by aggregation instead of sequential replay.

Changes apply in ``seq`` order. An insert (``I``) or update (``U``) upserts its row by key, with an update first
deleting its old key; a delete (``D``) deletes its key. Changes never cascade and are never rejected. The latest
change to a key therefore determines its final state, and duplicate delivery is idempotent.

The result for each table is a *patch*: one row per changed key, with ``removed`` set for deleted keys.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.functions.keys import entity_key, key_part
from tillwright.functions.money import line_amount
from tillwright.operators.skew import OrderedGroups, join_summary, last_preceding_value
from tillwright.schemas import (
    BOOLEAN,
    CHANGE_LOG,
    ENTITIES,
    LINES,
    LONG,
    MONEY,
    ORDERS,
    Table,
    declare_table,
)
from tillwright.session import map_concurrently
from tillwright.shop import Shop
from tillwright.sources.scratch import materialize
from tillwright.sources.sieve import KeySet
from tillwright.sources.tables import conform_to_schema, apply_changes

# Common schema for order data from order changes, line changes and the stored tables.
_ORDER_FACTS = declare_table(
    "order_facts",
    [],
    order_id=LONG,
    removed=BOOLEAN,
    new_customer=LONG,
    is_named=BOOLEAN,
    is_stored=BOOLEAN,
    customer_id=LONG,
    total_price=MONEY,
    parked_total=MONEY,
    has_lines=BOOLEAN,
    line_total=MONEY,
)


def is_applicable() -> Column:
    """Return whether a change has a known entity and operation and a complete key."""
    key_conditions = (
        " AND ".join(
            [f"entity = '{entity}'", *(f"{column} IS NOT NULL" for column in table.key)]
        )
        for entity, table in ENTITIES.items()
    )
    return F.expr(f"op IN ('I', 'U', 'D') AND ({' OR '.join(key_conditions)})")


def get_payload_columns(table: Table) -> list[str]:
    """Return the non-key columns of ``table`` that are present in the change log."""
    return [
        column
        for column in table.columns
        if column in CHANGE_LOG.columns and column not in table.key
    ]


def to_key_events(changes: DataFrame) -> DataFrame:
    """Return one row per applicable change and affected ``key``: an upsert, or a delete if ``removed`` is set.

    An update that changes the key produces two rows. ``old_key`` is null unless an update has a complete old key.
    """
    keyed = changes.filter(is_applicable()).withColumns(
        {
            "key": entity_key(),
            "old_key": F.when(F.col("op") == "U", entity_key(prefix="old_")),
        }
    )
    return (
        keyed.withColumn(
            "vacated",
            F.expr("explode(IF(old_key <> key, array(false, true), array(false)))"),
        )
        .withColumns(
            {
                "key": F.expr("IF(vacated, old_key, key)"),
                "removed": F.expr("vacated OR op = 'D'"),
            }
        )
        .drop("vacated")
    )


def build_change_batch(
    new_changes: DataFrame, applied: DataFrame | None = None
) -> DataFrame:
    """Flag ``new_changes`` as ``fresh`` and union them with the ``applied`` changes needed to handle late arrivals.

    A change can arrive after others with a higher ``seq`` were applied. It must not overwrite those on the same key,
    and if it sets a price, the lines written after it must be repriced. Including the applied changes handles both
    cases, while rows unaffected by any new change are excluded from the patches.
    """
    batch = new_changes.withColumn("fresh", F.lit(True))
    if applied is None:
        return batch
    min_seq = new_changes.agg(F.min("seq")).first()[0]
    # Earlier product changes are needed to determine the effective price at each of the other changes.
    relevant = applied.filter(
        (F.col("seq") > F.lit(min_seq)) | (F.col("entity") == "product")
    )
    return batch.unionByName(relevant.withColumn("fresh", F.lit(False)))


def _get_latest_events(batch: DataFrame, entity: str) -> DataFrame:
    table = ENTITIES[entity]
    latest = F.max_by(
        F.struct(*get_payload_columns(table), "removed", "seq", "fresh"), "seq"
    ).alias("last")
    events = to_key_events(batch.filter(F.col("entity") == entity))
    return (
        events.groupBy(*map(key_part, table.key))
        .agg(latest)
        .select(*table.key, "last.*")
    )


def build_row_patch(batch: DataFrame, entity: str) -> DataFrame:
    """Build the patch for a table whose changes contain full row images, such as products and customers."""
    return _get_latest_events(batch, entity).filter("fresh").drop("fresh")


def build_preview_patches(changes: DataFrame) -> dict[Table, DataFrame]:
    """Build patches for all four tables without computing prices or totals, to preview the resulting purchases."""
    batch = build_change_batch(changes)
    patches = map_concurrently(
        changes.sparkSession,
        lambda entity: materialize(build_row_patch(batch, entity)),
        ENTITIES,
    )
    return dict(zip(ENTITIES.values(), patches))


def build_line_patch(batch: DataFrame, initial_products: DataFrame) -> DataFrame:
    """Build the order line patch, using the list price as of each line's last write, not the point-of-sale price.

    This is an as-of join: lines and price changes are sorted into one timeline per product, starting from the price
    in ``initial_products``, the catalog before any change. Timelines are built only for products referenced by the
    lines. Deleted lines need no price, so they skip the join.
    """
    initial_prices = initial_products.selectExpr(
        "product_id", "struct(price, false AS fresh) AS quote"
    )
    price_changes = to_key_events(batch.filter("entity = 'product'")).selectExpr(
        "key.id AS product_id",
        "seq",
        "struct(IF(removed, NULL, price) AS price, fresh) AS quote",
    )
    referenced_products = (
        batch.filter("entity = 'line' AND op <> 'D'").select("product_id").distinct()
    )
    prices = price_changes.unionByName(initial_prices, allowMissingColumns=True)
    lines = _get_latest_events(batch, "line")
    timeline = lines.filter("NOT removed").unionByName(
        join_summary(prices, referenced_products, ["product_id"], "left_semi"),
        allowMissingColumns=True,
    )
    groups = OrderedGroups.of(
        batch.filter("product_id IS NOT NULL"), ["product_id"], ["seq"]
    )
    return (
        groups.scan(timeline, in_force=last_preceding_value(F.col("quote")))
        .filter("order_id IS NOT NULL AND (fresh OR in_force.fresh)")
        .withColumns(
            {
                "unit_price": F.col("in_force.price"),
                "total_price": line_amount("in_force.price"),
            }
        )
        .select(*LINES.columns, "removed")
        .unionByName(
            lines.filter("removed AND fresh").select(*LINES.key, "removed"),
            allowMissingColumns=True,
        )
    )


def order_patch(
    batch: DataFrame,
    snapshot: Shop,
    patches: Mapping[Table, DataFrame],
    parked_totals: DataFrame,
) -> DataFrame:
    """Build the order patch, with totals, from the results of ``build_row_patch`` for orders and ``build_line_patch``.

    An order referenced by a line change gets the sum of its lines, or 0.00 if it has none. Other orders keep their
    stored total. Totals are retained for absent orders, since an order may be reinserted or arrive after its lines:
    deleted rows keep theirs, and ``parked_totals`` supplies those from earlier batches.

    All data for the affected orders is unioned and aggregated, which takes one shuffle instead of five with joins.
    The key prefilter's few false positives are dropped afterwards, which avoids an exact join against the tables.
    """
    change_dfs = []
    if ORDERS in patches:
        change_dfs.append(
            patches[ORDERS].selectExpr(
                "order_id", "removed", "customer_id AS new_customer"
            )
        )
    if LINES in patches:
        line_changes = batch.filter(
            F.expr("fresh AND entity = 'line'") & is_applicable()
        )
        order_ids = line_changes.selectExpr(
            "explode(array(order_id, IF(op = 'U', old_order_id, NULL))) AS order_id"
        )
        change_dfs.append(
            order_ids.dropna()
            .union(patches[LINES].select("order_id"))
            .selectExpr("*", "true AS is_named")
        )
    affected_keys = KeySet(
        reduce(DataFrame.union, (df.select("order_id") for df in change_dfs)).distinct()
    )

    state_dfs = [
        affected_keys.narrow(snapshot.orders).selectExpr("*", "true AS is_stored"),
        affected_keys.narrow(parked_totals).selectExpr(
            "order_id", "total_price AS parked_total"
        ),
    ]
    if LINES in patches:
        lines = apply_changes(
            affected_keys.narrow(snapshot.lines),
            patches[LINES],
            LINES,
            is_narrowed=True,
        )
        state_dfs.append(
            lines.selectExpr(
                "order_id", "true AS has_lines", "total_price AS line_total"
            )
        )
    order_facts = reduce(
        DataFrame.union,
        (conform_to_schema(df, _ORDER_FACTS) for df in change_dfs + state_dfs),
    )
    total_price = """
        CASE WHEN bool_or(is_named) THEN IF(bool_or(has_lines), sum(line_total), 0)
             WHEN bool_or(is_stored) THEN max(total_price)
             ELSE max(parked_total) END
    """
    orders = order_facts.groupBy("order_id").agg(
        F.expr("IF(count(removed) > 0, max(new_customer), max(customer_id))").alias(
            "customer_id"
        ),
        F.expr(total_price).cast(MONEY).alias("total_price"),
        F.expr("coalesce(bool_or(removed), count(is_stored) = 0)").alias("removed"),
        F.expr("count(removed) + count(is_named) > 0").alias("is_touched"),
    )
    return orders.filter("is_touched").drop("is_touched")


def apply_patches(shop: Shop, patches: Mapping[Table, DataFrame]) -> Shop:
    """Return the shop with ``patches`` applied to its tables."""
    return shop.replace(
        {
            table: apply_changes(shop[table], patch, table)
            for table, patch in patches.items()
        }
    )


def get_last_seq_per_key(changes: DataFrame, entity: str) -> DataFrame:
    """Return the highest sequence number, as ``last_seq``, for each changed key of ``entity``."""
    events = to_key_events(changes.filter(F.col("entity") == entity))
    return events.groupBy(*map(key_part, ENTITIES[entity].key)).agg(
        F.max("seq").alias("last_seq")
    )


def compact_changes(changes: DataFrame) -> DataFrame:
    """Compact a change feed to one row per key, with its ``net_action`` and, for a ``put``, its latest values.

    The id columns hold only the key, so an order's customer is returned in ``buyer_id``.
    """
    payload = {
        column: F.col(column)
        for table in ENTITIES.values()
        for column in get_payload_columns(table)
    }
    payload["buyer_id"] = F.when(F.col("entity") == "order", payload.pop("customer_id"))
    after_image = F.when(
        ~F.col("removed"),
        F.struct(*(value.alias(name) for name, value in payload.items())),
    )
    return (
        to_key_events(changes)
        .select("entity", "key", "seq", after_image.alias("image"))
        .distinct()
        .groupBy("entity", "key")
        .agg(
            F.max_by("image", "seq").alias("image"),
            F.max("seq").alias("last_seq"),
            F.count("*").alias("change_count"),
        )
        .select(
            "entity",
            *map(key_part, ["order_id", "product_id", "customer_id"]),
            F.expr("IF(image IS NULL, 'remove', 'put')").alias("net_action"),
            "last_seq",
            "change_count",
            "image.*",
        )
    )


def get_line_inserts(changes: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the line inserts in a change feed, plus the first insert of each order not yet in ``orders``."""
    inserts = changes.filter("op = 'I'")
    new_orders = (
        inserts.filter("entity = 'order' AND order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(F.min_by(F.struct(*changes.columns), "seq").alias("first"))
        .join(orders, "order_id", "left_anti")
    )
    return inserts.filter("entity = 'line'").unionByName(new_orders.select("first.*"))


def get_line_updates(changes: DataFrame) -> DataFrame:
    """Return the line updates in a change feed, including key changes."""
    return changes.filter("entity = 'line' AND op = 'U'")


def get_line_deletes(changes: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the line deletes that match a row in ``lines`` and therefore reduce an order's total."""
    deletes = changes.filter("entity = 'line' AND op = 'D'")
    key = list(LINES.key)
    matched = lines.join(deletes.select(key).distinct(), key, "left_semi")
    return join_summary(deletes, matched, key, "left_semi")


def count_changes_by_hour(
    changes: DataFrame, late_after_minutes: int = 10
) -> DataFrame:
    """Count total and late-arriving changes per hour, entity and operation. The input must be deduplicated."""
    event_time = "coalesce(change_time, arrived_at)"
    # Build from the date and hour, because date_trunc would convert through the session time zone.
    hour_start = F.expr(
        f"CAST(CAST({event_time} AS DATE) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour({event_time}))"
    )
    is_late = F.expr(
        f"arrived_at > {event_time} + INTERVAL {int(late_after_minutes)} MINUTES"
    )
    return changes.groupBy(hour_start.alias("hour_start"), "entity", "op").agg(
        F.count("*").alias("change_count"), F.count_if(is_late).alias("late_count")
    )
