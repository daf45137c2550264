"""Primary and foreign key validation for a batch of row changes, as if they were applied sequentially.

A change has an *effect* on each key it touches, with the role in the ``part`` column: the row it expects, the key it
inserts, and the parents it adds or removes a reference to. Given provisional verdicts on which changes are admitted,
one window per key computes the state that each change would see, which yields revised verdicts. Initially, all changes
are assumed to be admitted.

A change depends only on earlier ones, so the verdicts converge to a unique fixed point. That takes one iteration per
step in the longest chain of cascading rejections. Only the first iteration covers the whole batch: later ones recompute
just the keys of changes whose verdict was revised. The stored tables are read only once.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.functions.keys import entity_key, table_key
from tillwright.operators.changes import is_applicable
from tillwright.operators.integrity import filter_by_keys
from tillwright.operators.prices import is_effective_price_change
from tillwright.operators.skew import OrderedGroups, last_preceding_value, sum_preceding
from tillwright.schemas import (
    CUSTOMERS,
    ENTITIES,
    FOREIGN_KEYS,
    LONG,
    ORDERS,
    PRODUCTS,
    ZIPS,
)
from tillwright.shop import Shop
from tillwright.sources.scratch import materialize
from tillwright.sources.sieve import KeySet, Sieve

# Rejection reasons for well-formed changes, each with its failure condition. The first match is reported.
_OBJECTIONS = {
    "missing_row": "part = 'expects' AND NOT found",
    "duplicate_key": "part = 'claims' AND found",
    "missing_parent": "part = 'names' AND NOT found",
    "restricted": "part = 'expects' AND gives_up AND children + int(logs_price) > 0",
}
# Verdict columns: the index of the first rejection reason and the order's previous customer. Usually both are null.
_GUESSED = ("objection", "former_customer_id")
_MOST_KEYS_PER_CHANGE = 6


def validate_changes(shop: Shop, changes: DataFrame) -> DataFrame:
    """Return the deduplicated changes with a ``status``: ``admitted``, ``malformed`` or a rejection reason.

    A delete or key update is ``restricted`` while any row references the key, including the price history that the
    change itself would add. A rejected change has no effect on later ones.
    """
    is_well_formed = is_applicable() & F.col("seq").isNotNull()
    affected_keys = materialize(_extract_affected_keys(changes.filter(is_well_formed)))
    stored = materialize(_load_stored_state(shop, affected_keys))
    effects = _build_key_effects(affected_keys)
    groups = OrderedGroups.of(effects, ["key"], ["seq"])
    check_results = materialize(_findings(effects, stored, groups))
    verdicts = materialize(_update_verdicts(check_results, check_results.limit(0)))
    while revised_count := verdicts.filter("is_revised").count():
        # False positives in the filter are harmless: those keys are just recomputed.
        key_filter = Sieve.of(
            _find_revised_keys(affected_keys, verdicts),
            revised_count * _MOST_KEYS_PER_CHANGE,
        )
        recomputed = _findings(
            _mask_rejected_effects(verdicts, effects, key_filter),
            key_filter.caught(stored),
            groups,
        )
        check_results = materialize(key_filter.missed(check_results).union(recomputed))
        verdicts = materialize(_update_verdicts(check_results, verdicts))
    rejection_reason = F.get(F.lit(list(_OBJECTIONS)), "objection")
    status = F.when(
        is_well_formed, F.coalesce(rejection_reason, F.lit("admitted"))
    ).otherwise("malformed")
    deduplicated = changes.repartition("seq").distinct()
    return deduplicated.join(verdicts, "seq", "left").select(
        *changes.columns, status.alias("status")
    )


def _extract_affected_keys(changes: DataFrame) -> DataFrame:
    """Return the keys that each well-formed change affects, based on the change record alone."""
    op = F.col("op")
    key = entity_key()
    old_key = entity_key(prefix="old_")
    is_key_update = (op == "U") & ~old_key.eqNullSafe(key)
    line_fks, old_line_fks = (
        F.array(table_key(ORDERS, prefix), table_key(PRODUCTS, prefix))
        for prefix in ("", "old_")
    )
    parents = (
        F.when(F.col("entity") == "line", line_fks)
        .when(F.col("entity") == "order", F.array(table_key(CUSTOMERS)))
        .when(F.col("entity") == "customer", F.array(table_key(ZIPS)))
    )
    id_columns = [
        prefix + column
        for prefix in ("", "old_")
        for column in ("order_id", "product_id", "customer_id")
    ]
    logs_price = F.coalesce(is_effective_price_change(), F.lit(False)).alias(
        "logs_price"
    )
    deduplicated = changes.select(
        "seq", "entity", "op", *id_columns, "zip", logs_price
    ).distinct()
    return deduplicated.select(
        "seq",
        "op",
        F.when(op == "U", old_key).when(op == "D", key).alias("expected"),
        F.when((op == "I") | is_key_update, key).alias("claimed"),
        F.when(op != "D", parents).alias("named"),
        F.when(
            F.col("entity") == "line",
            F.when(op == "U", old_line_fks).when(op == "D", line_fks),
        ).alias("left"),
        F.when(F.col("entity") == "order", F.struct("customer_id")).alias("new_buyer"),
        ((op == "D") | is_key_update).alias("gives_up"),
        "logs_price",
    )


def _build_key_effects(affected_keys: DataFrame) -> DataFrame:
    """Return one row per change, key and role, describing the effect on that key if the change is admitted.

    An effect can set whether the row ``exists``, set an order's ``buyer``, and add ``child_step`` to the key's
    reference count.
    """

    def build_effect(
        role: str,
        key: Column,
        exists: Column | None = None,
        child_step: Column | int = 0,
    ) -> Column:
        fields = dict(
            part=F.lit(role),
            key=key,
            exists=F.lit(exists).cast("boolean"),
            child_step=F.lit(child_step),
        )
        return F.struct(*(value.alias(field) for field, value in fields.items()))

    effects = F.array(
        build_effect(
            "expects",
            F.col("expected"),
            ~F.col("gives_up"),
            F.col("logs_price").cast("int"),
        ),
        build_effect("claims", F.col("claimed"), F.lit(True)),
        *(build_effect("names", F.get("named", n), child_step=1) for n in range(2)),
        *(build_effect("leaves", F.get("left", n), child_step=-1) for n in range(2)),
    )
    return (
        affected_keys.select(
            "seq", "op", "new_buyer", "gives_up", "logs_price", F.inline(effects)
        )
        .filter("key IS NOT NULL OR (part = 'expects' AND op = 'U')")
        .withColumn("buyer", F.when(F.col("exists"), F.col("new_buyer")))
        .drop("op", "new_buyer")
    )


def _mask_rejected_effects(
    verdicts: DataFrame, parts: DataFrame, key_filter: Sieve
) -> DataFrame:
    """Return the effects in ``parts`` that match ``key_filter``, nulling out those of rejected changes."""
    is_admitted = F.col("objection").isNull()
    masked_columns = {
        name: F.when(is_admitted, F.col(name))
        for name in ("exists", "child_step", "buyer")
    }
    effects = key_filter.caught(parts).join(
        verdicts.filter(~is_admitted).select("seq", "objection"), "seq", "left"
    )
    # An order's previous customer is known only from the state before the change.
    previous_customers = verdicts.filter(is_admitted).select(
        "seq", table_key(CUSTOMERS, "former_").alias("key")
    )
    decrements = key_filter.caught(previous_customers).selectExpr(
        "*", "'leaves' AS part", "-1 AS child_step"
    )
    return (
        effects.withColumns(masked_columns)
        .drop("objection")
        .unionByName(decrements, allowMissingColumns=True)
    )


def _find_revised_keys(affected_keys: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the keys affected by changes with a revised verdict, under either the current or the previous verdict."""
    revised = verdicts.filter("is_revised")
    direct_keys = _build_key_effects(
        KeySet(revised.select("seq"), is_stored=True).keep(affected_keys)
    ).select("key")
    customer_keys = F.array(
        table_key(CUSTOMERS, "former_"), table_key(CUSTOMERS, "earlier_former_")
    )
    return direct_keys.union(revised.select(F.explode(customer_keys))).dropna()


def _load_stored_state(shop: Shop, affected_keys: DataFrame) -> DataFrame:
    """Load the stored state of the affected keys as effect rows without a ``seq``, so they sort first."""
    lookup_keys = affected_keys.select(
        F.explode(
            F.array("expected", "claimed", F.get("named", 0), F.get("named", 1))
        ).alias("key")
    )
    removed_keys = affected_keys.filter("gives_up").selectExpr("expected AS key")
    states = []
    for table in (ZIPS, *ENTITIES.values()):
        buyer = [F.struct("customer_id").alias("buyer")] if table == ORDERS else []
        rows = filter_by_keys(shop[table], table, lookup_keys)
        states.append(
            rows.select(
                table_key(table).alias("key"), F.lit(True).alias("exists"), *buyer
            )
        )
    for fk in (fk for fk in FOREIGN_KEYS if fk.parent != ZIPS):
        child_counts = (
            filter_by_keys(shop[fk.child], fk.parent, removed_keys)
            .groupBy(fk.column)
            .count()
        )
        states.append(
            child_counts.select(
                table_key(fk.parent).alias("key"), F.col("count").alias("child_step")
            )
        )
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), states)


def _findings(parts: DataFrame, stored: DataFrame, groups: OrderedGroups) -> DataFrame:
    """Return check results for the effects that violate a constraint or resolve an order's previous customer.

    For any given key, ``parts`` must contain either all of its effects or none.
    """
    with_prior_state = groups.scan(
        parts.unionByName(stored, allowMissingColumns=True),
        found=last_preceding_value(F.col("exists")),
        former=last_preceding_value(F.col("buyer")),
        children=sum_preceding(F.col("child_step").cast(LONG)),
    )
    when_clauses = " ".join(
        f"WHEN {condition} THEN {index}"
        for index, condition in enumerate(_OBJECTIONS.values())
    )
    return (
        with_prior_state.filter("seq IS NOT NULL")
        .fillna(False, "found")
        .selectExpr(
            "seq",
            "key",
            f"CASE {when_clauses} END AS objection",
            "IF(part = 'expects', former.customer_id, NULL) AS former_customer_id",
        )
        .dropna("all", subset=_GUESSED)
    )


def _update_verdicts(check_results: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Aggregate ``check_results`` into one verdict per change, keeping the previous verdict in ``earlier_`` columns.

    A change with no check results is admitted.
    """
    previous = verdicts.selectExpr(
        "seq", *(f"{name} AS earlier_{name}" for name in _GUESSED)
    )
    combined = check_results.drop("key").unionByName(previous, allowMissingColumns=True)
    is_revised = F.expr(
        " OR ".join(f"{name} IS DISTINCT FROM earlier_{name}" for name in _GUESSED)
    )
    per_change = combined.groupBy("seq").agg(
        *(F.min(name).alias(name) for name in combined.columns if name != "seq")
    )
    return per_change.withColumn("is_revised", is_revised)
