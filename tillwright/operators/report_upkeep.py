"""Incremental maintenance of the buyer report: find the rows affected by table changes and compute their updates."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.functions.text import full_name
from tillwright.operators import reports
from tillwright.operators.changes import apply_patches
from tillwright.operators.reports import (
    NAME,
    compute_name_boundaries,
    filter_by_products,
    product_ids,
)
from tillwright.operators.search import name_words, diff_token_counts
from tillwright.schemas import CUSTOMERS, LINES, ORDERS, PRODUCTS, Table
from tillwright.shop import Shop
from tillwright.sources.scratch import materialize
from tillwright.sources.sieve import KeySet, Sieve
from tillwright.sources.tables import apply_changes

# The columns of each table that appear in the report or determine its contents.
_REPORTED = {PRODUCTS: ["app"], CUSTOMERS: NAME, ORDERS: ["customer_id"]}


def find_affected_products(
    before: Shop, patches: Mapping[Table, DataFrame], insert_only: bool = False
) -> DataFrame:
    """Return the ``product_ids`` whose report rows may change when ``patches`` are applied.

    Changes to a price, quantity, address or total affect no rows. Foreign keys are followed in the old tables only:
    a reference that exists only in the new tables is itself part of a patch, and is found through that patch.

    Set ``insert_only`` if every patch only inserts rows with new keys, to skip looking them up in the tables.
    """

    def prune_to_patch(table: Table) -> DataFrame:
        return KeySet(patches[table].select(*table.key), is_stored=True).narrow(
            before[table]
        )

    def get_changed_keys(table: Table) -> DataFrame:
        if insert_only:
            return patches[table].select(*table.key)
        report_fields = F.struct(*table.key, *_REPORTED[table]).alias("shown")
        upserts = patches[table].filter("NOT removed").select(report_fields)
        unchanged = (
            prune_to_patch(table)
            .select(*table.key, report_fields)
            .join(upserts, "shown", "left_semi")
        )
        return (
            patches[table]
            .select(*table.key)
            .join(unchanged, list(table.key), "left_anti")
        )

    orders = [get_changed_keys(ORDERS)] if ORDERS in patches else []
    if CUSTOMERS in patches:
        orders.append(
            KeySet(get_changed_keys(CUSTOMERS)).keep(before.orders).select("order_id")
        )

    products = [get_changed_keys(PRODUCTS)] if PRODUCTS in patches else []
    if LINES in patches and insert_only:
        products.append(patches[LINES].select("product_id"))
    elif LINES in patches:
        key = list(LINES.key)
        stored = prune_to_patch(LINES).select(*key, F.lit(True).alias("stored"))
        inserted_or_deleted = (
            patches[LINES]
            .join(stored, key, "left")
            .filter("removed = (stored IS NOT NULL)")
        )
        products.append(inserted_or_deleted.select("product_id"))
    if orders:
        affected_lines = KeySet(reduce(DataFrame.union, orders)).keep(before.lines)
        products.append(affected_lines.select("product_id"))
    return product_ids(reduce(DataFrame.union, products))


def _build_before_and_after(
    shop: Shop, patches: Mapping[Table, DataFrame], affected: DataFrame
) -> tuple[Shop, Shop]:
    """Return the shop before and after ``patches``, filtered to the ``affected`` products ahead of any other join."""
    before = filter_by_products(shop, affected)
    filtered_patches = dict(patches)
    for table in patches.keys() & {PRODUCTS, LINES}:
        filtered_patches[table] = materialize(
            patches[table].join(affected, "product_id", "left_semi")
        )
    return before, apply_patches(before, filtered_patches)


def build_report_patch(after: Shop, affected: DataFrame) -> DataFrame:
    """Recompute the report rows for the ``affected`` products.

    Lists are rebuilt in full, because a removed buyer's name must remain if another buyer has the same name.
    """
    return reports.product_customers(filter_by_products(after, affected))


def compute_index_changes(
    index: DataFrame,
    shop: Shop,
    patches: Mapping[Table, DataFrame],
    affected: DataFrame,
) -> DataFrame:
    """Return the entries of the ``shop``'s stored inverted ``index`` whose counts change, with old and new counts."""
    token_deltas = materialize(
        name_words(
            _compute_name_deltas(shop, patches, affected).filter("move <> 0"),
            F.col("move"),
        )
    )
    old = KeySet(token_deltas.select("token", "product_id"), is_stored=True).narrow(
        index
    )
    return diff_token_counts(old, old.unionByName(token_deltas))


def _compare_catalogs(
    shop: Shop, patches: Mapping[Table, DataFrame], affected: DataFrame
) -> DataFrame:
    """Return the ``affected`` products with ``old`` and ``new`` app structs, null where the product is absent."""
    after = (
        apply_changes(shop.products, patches[PRODUCTS], PRODUCTS)
        if PRODUCTS in patches
        else shop.products
    )
    old = shop.products.selectExpr("product_id", "struct(app) AS old")
    joined = old.join(
        after.selectExpr("product_id", "struct(app) AS new"), "product_id", "full"
    )
    return joined.join(affected, "product_id", "left_semi")


def _compute_purchase_deltas(
    shop: Shop, patches: Mapping[Table, DataFrame]
) -> DataFrame:
    """Return named purchases with a ``step`` of 0 for existing rows, and 1 or -1 for rows ``patches`` add or remove.

    Each table is unioned with its own deltas first, so the joins run once for both the old and the new state.
    """

    def with_deltas(table: Table, *columns: Column | str) -> DataFrame:
        parts = {0: shop[table]}
        if table in patches:
            replaced = KeySet(patches[table].select(*table.key), is_stored=True).keep(
                shop[table]
            )
            parts |= {-1: replaced, 1: patches[table].filter("NOT removed")}
        return reduce(
            DataFrame.union,
            (
                df.select(F.lit(sign).alias("step"), *columns)
                for sign, df in parts.items()
            ),
        )

    def join_deltas(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
        joined = left.join(right.withColumnRenamed("step", "other"), key)
        return joined.withColumn(
            "step", F.expr("IF(step * other = 0, step + other, step * other)")
        ).drop("other")

    names = with_deltas(
        CUSTOMERS,
        "customer_id",
        full_name().alias("printed"),
        F.length("last_name").alias("split"),
    )
    orders = join_deltas(
        with_deltas(ORDERS, "order_id", "customer_id"),
        names.filter("printed IS NOT NULL"),
        "customer_id",
    )
    return join_deltas(with_deltas(LINES, *LINES.key), orders, "order_id")


def _compute_name_deltas(
    shop: Shop, patches: Mapping[Table, DataFrame], affected: DataFrame
) -> DataFrame:
    """Return buyer list changes as (product_id, printed, move).

    ``move`` is 1 for an added name, -1 for a removed name, and 0 for a name whose sort position may have changed.
    """
    filtered_shop = filter_by_products(shop, affected)
    deltas = _compute_purchase_deltas(filtered_shop, patches)
    boundaries = compute_name_boundaries(filtered_shop, ["printed"])
    partitioned = (
        boundaries.deal(deltas) if boundaries else deltas.withColumn("_slice", F.lit(0))
    )
    names = partitioned.groupBy("_slice", "product_id", "printed").agg(
        F.expr("count_if(step = 0) > 0 AS was_buyer"),
        F.expr("count_if(step = 0) + sum(step) > 0 AS is_buyer"),
        # Different first/last name splits can share a display name. They form one entry, whose position may change.
        F.expr("min(split) < max(split) AS is_ambiguous"),
    )
    state_exprs = [
        "product_id",
        "old IS NOT NULL AS was_known",
        "new IS NOT NULL AS is_known",
    ]
    catalog_state = materialize(
        _compare_catalogs(shop, patches, affected).selectExpr(*state_exprs).distinct()
    )
    inserted_or_deleted = catalog_state.filter("was_known <> is_known").select(
        "product_id"
    )
    return (
        Sieve.of(inserted_or_deleted, inserted_or_deleted.count())
        .mark(names)
        .filter("_caught OR was_buyer <> is_buyer OR is_ambiguous")
        .join(catalog_state, "product_id")
        .withColumn(
            "move", F.expr("int(is_buyer AND is_known) - int(was_buyer AND was_known)")
        )
        .filter("move <> 0 OR (is_ambiguous AND is_buyer AND is_known)")
        .select("product_id", "printed", "move")
    )


def build_buyer_names_patch(
    names: DataFrame,
    shop: Shop,
    patches: Mapping[Table, DataFrame],
    affected: DataFrame,
) -> DataFrame:
    """Build the patch for the stored rows of ``product_buyer_names``."""
    _, after = _build_before_and_after(shop, patches, affected)
    key = ["product_id", *NAME]
    counts = "struct(customer_count, order_count)"
    old = names.join(affected, "product_id", "left_semi").selectExpr(
        *key, f"{counts} AS old"
    )
    joined = reports.product_buyer_names(after).join(old, key, "full")
    return (
        joined.filter(f"old IS DISTINCT FROM {counts}")
        .selectExpr("*", "order_count IS NULL AS removed")
        .drop("old")
    )


def find_stale_rows(shop: Shop, patches: Mapping[Table, DataFrame]) -> DataFrame:
    """Find the report rows that ``patches`` leave ``missing``, ``obsolete`` or ``outdated``.

    The affected products are compared name by name, and each row includes the number of names added and removed.
    Lists of different string length must differ, so full lists are only built for the few products whose names
    changed while that length stayed the same.
    """
    affected = find_affected_products(shop, patches)
    name_changes = materialize(
        _name_drift(_compute_name_deltas(shop, patches, affected))
    )
    same_length_ids = product_ids(name_changes.filter("growth = 0"))
    old_lists, new_lists = map(
        reports.product_customers,
        _build_before_and_after(shop, patches, same_length_ids),
    )
    unchanged_lists = old_lists.join(
        new_lists, ["product_id", "customers"], "left_semi"
    )
    status = """
        CASE WHEN old IS NULL THEN 'missing'
             WHEN new IS NULL THEN 'obsolete'
             WHEN old <> new OR (growth IS NOT NULL AND same_text IS NULL) THEN 'outdated' END
    """
    return (
        _compare_catalogs(shop, patches, affected)
        .join(name_changes, "product_id", "left")
        .join(
            unchanged_lists.selectExpr("product_id", "true AS same_text"),
            "product_id",
            "left",
        )
        .selectExpr("product_id", f"{status} AS status", "names_added", "names_removed")
        .filter("status IS NOT NULL")
        .fillna(0, ["names_added", "names_removed"])
    )


def _name_drift(moves: DataFrame) -> DataFrame:
    """Aggregate name deltas per product: the number of names added and removed, and the change in string length."""
    return moves.groupBy("product_id").agg(
        F.expr("count_if(move > 0) AS names_added"),
        F.expr("count_if(move < 0) AS names_removed"),
        F.expr("sum(move * (length(printed) + 1)) AS growth"),
    )
