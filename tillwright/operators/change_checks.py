"""Integrity checks of each row change against the state produced by all earlier changes."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.functions.keys import key_part, table_key
from tillwright.operators.changes import to_key_events
from tillwright.operators.integrity import filter_by_keys
from tillwright.operators.skew import (
    OrderedGroups,
    join_summary,
    last_preceding_value,
    sum_preceding,
)
from tillwright.schemas import CUSTOMERS, ENTITIES, FOREIGN_KEYS, LONG, ORDERS, PRODUCTS
from tillwright.shop import Shop
from tillwright.sources.scratch import materialize


def _events_with_state_before(
    shop: Shop, changes: DataFrame, entities: list[str]
) -> DataFrame:
    """Return deduplicated key events with the row's state ``before`` and ``after`` each one.

    A state is null if the row doesn't exist, and otherwise a struct that holds ``customer_id`` for orders.
    """
    events = to_key_events(changes.filter(F.col("entity").isin(entities))).selectExpr(
        "seq",
        "entity",
        "op",
        "key",
        "old_key",
        "IF(removed, NULL, struct(IF(entity = 'order', customer_id, NULL) AS customer_id)) AS after",
    )
    states = (
        filter_by_keys(shop[table], table, events).select(
            table_key(table).alias("key"),
            F.struct(
                "customer_id"
                if table == ORDERS
                else F.lit(None).cast(LONG).alias("customer_id")
            ).alias("stored"),
        )
        for table in (ENTITIES[entity] for entity in entities)
    )
    stored = reduce(DataFrame.union, states)
    groups = OrderedGroups.of(events, ["key"], ["seq"])
    scanned = groups.scan(
        events.distinct(), previous=last_preceding_value(F.struct("after"))
    )
    before = F.expr("IF(previous IS NULL, stored, previous.after)")
    return (
        join_summary(scanned, stored, ["key"])
        .withColumn("before", before)
        .drop("previous", "stored")
    )


def find_change_conflicts(shop: Shop, changes: DataFrame) -> DataFrame:
    """Find changes that update or delete a nonexistent row (``missing_row``) or duplicate a key (``duplicate_key``).

    A conflicting change is still applied, so later changes are checked against its result.
    """
    # An event expects either an existing row or an unused key.
    expects_row = "(after IS NULL OR key <=> old_key)"
    return (
        _events_with_state_before(shop, changes, list(ENTITIES))
        .withColumn(
            "misses",
            F.expr(
                f"({expects_row} AND before IS NULL) OR (op = 'U' AND old_key IS NULL)"
            ),
        )
        .filter(f"misses OR (NOT {expects_row} AND before IS NOT NULL)")
        .groupBy("seq", "entity", "op")
        .agg(
            F.expr("IF(bool_or(misses), 'missing_row', 'duplicate_key')").alias(
                "problem"
            )
        )
    )


def find_restrict_violations(shop: Shop, changes: DataFrame) -> DataFrame:
    """Find deletes and key updates of customers, orders and products that were still referenced at the time.

    Each parent has a running reference count: its stored child count, then +1 or -1 whenever a change adds or removes
    a reference to it. ``child_count`` is that count just before the parent's key is removed.
    """
    removals = (
        to_key_events(changes.filter("entity <> 'line'"))
        .filter("removed")
        .selectExpr("key AS parent", "seq", "entity", "op")
        .distinct()
    )
    parents = removals.select("parent").distinct()

    stored_children = reduce(
        DataFrame.union,
        (
            shop[fk.child]
            .groupBy(fk.column)
            .count()
            .select(table_key(fk.parent).alias("parent"), "count")
            for fk in FOREIGN_KEYS
            if fk.parent in ENTITIES.values()
        ),
    ).withColumnRenamed("count", "delta")
    deltas = _compute_child_count_deltas(shop, changes).unionByName(
        stored_children, allowMissingColumns=True
    )
    parent_events = materialize(
        join_summary(deltas, parents, ["parent"], "left_semi").unionByName(
            removals, allowMissingColumns=True
        )
    )
    return (
        OrderedGroups.of(parent_events, ["parent"], ["seq"])
        .scan(parent_events, child_count=sum_preceding(F.col("delta")))
        .filter("op IS NOT NULL AND child_count > 0")
        .selectExpr("seq", "entity", "op", "parent.id AS parent_id", "child_count")
    )


def _compute_child_count_deltas(shop: Shop, changes: DataFrame) -> DataFrame:
    """Return (parent, seq, delta): -1 for each parent of a row before a change, and +1 for each parent after it."""
    row_images = (
        _events_with_state_before(shop, changes, ["order", "line"])
        .filter("before IS DISTINCT FROM after")
        .selectExpr("*", "stack(2, before, -1L, after, 1L) AS (state, delta)")
        .filter("state IS NOT NULL")
        .select(
            "entity",
            "seq",
            "delta",
            "state.customer_id",
            key_part("order_id"),
            key_part("product_id"),
        )
    )
    parents = F.when(
        F.col("entity") == "order", F.array(table_key(CUSTOMERS))
    ).otherwise(F.array(table_key(ORDERS), table_key(PRODUCTS)))
    return row_images.select(F.explode(parents).alias("parent"), "seq", "delta")
