"""Primary key, not-null, foreign key and value limit checks. Each returns its violations; no rows means valid."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.functions.keys import entity_key, key_part, table_key
from tillwright.operators.skew import join_summary
from tillwright.schemas import (
    CUSTOMERS,
    ENTITIES,
    FOREIGN_KEYS,
    LINES,
    LONG,
    NUMBER_LIMITS,
    ORDERS,
    PRICE_LOG,
    PRODUCTS,
    SALE_ENTITIES,
    SHOP_TABLES,
    TEXT_WIDTHS,
    ZIPS,
    ForeignKey,
    Table,
)
from tillwright.shop import Shop
from tillwright.sources.sieve import KeySet

_AUDITED_TABLES = {
    "products": PRODUCTS,
    "customers": CUSTOMERS,
    "orders": ORDERS,
    "order_lines": LINES,
    "zips": ZIPS,
    "price_history": PRICE_LOG,
}


def explode_failed_checks(
    checks: Iterable[tuple[Column, Mapping[str, Column]]],
) -> Column:
    """Generate one row for each check that a row fails. Each check is a (failure condition, output columns) pair."""
    failures = [
        F.when(failed, F.struct(*(v.alias(name) for name, v in columns.items())))
        for failed, columns in checks
    ]
    return F.inline(F.array_compact(F.array(*failures)))


def find_stored_keys(
    shop: Shop, tables: Iterable[Table], lookup_keys: DataFrame
) -> DataFrame:
    """Return (key, stored) for the ``key`` values in ``lookup_keys`` that exist in the shop's ``tables``.

    Each table is filtered on its id columns using only its own subset of the keys. A small subset can therefore be
    broadcast and its table scanned without a shuffle, regardless of the size of the other subsets.
    """
    stored_keys = (
        filter_by_keys(shop[table], table, lookup_keys).select(
            table_key(table).alias("key")
        )
        for table in tables
    )
    return reduce(DataFrame.union, stored_keys).withColumn("stored", F.lit(True))


def filter_by_keys(df: DataFrame, table: Table, lookup_keys: DataFrame) -> DataFrame:
    """Filter ``df`` to rows whose id columns match a ``key`` for ``table`` in ``lookup_keys``."""
    id_columns = [
        F.col("key")[part].alias(column)
        for part, column in zip(("id", "second_id"), table.key)
    ]
    table_keys = (
        lookup_keys.filter(F.col("key.table_name") == table.name)
        .select(id_columns)
        .distinct()
    )
    return KeySet(table_keys).keep(df)


def find_primary_key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return keys that are duplicated or contain a null, with their ``count``."""
    return (
        df.groupBy(*key)
        .count()
        .filter(" OR ".join(["count > 1", *(f"{column} IS NULL" for column in key)]))
    )


def find_submitted_key_conflicts(shop: Shop, entries: DataFrame) -> DataFrame:
    """Return keys that would be duplicated if all submitted entries were appended without validation."""
    keyed = entries.withColumn("key", entity_key(SALE_ENTITIES)).filter(
        "key IS NOT NULL"
    )
    return (
        keyed.groupBy("entity", "key")
        .agg(
            F.count("*").alias("submitted_count"),
            F.min("entry_id").alias("first_entry_id"),
        )
        .join(
            find_stored_keys(
                shop, [ENTITIES[entity] for entity in SALE_ENTITIES], keyed
            ),
            "key",
            "left",
        )
        .select(
            "entity",
            *map(key_part, ["customer_id", "order_id", "product_id"]),
            F.expr("IF(stored, 1L, 0L)").alias("stored_count"),
            "submitted_count",
            "first_entry_id",
        )
        .filter("stored_count + submitted_count > 1")
    )


def find_missing_required_values(df: DataFrame, source: Table) -> DataFrame:
    """Return one row per null key column in each submitted entry or change, based on its entity's key."""
    checks = [
        (
            F.expr(f"entity = '{entity}' AND {column} IS NULL"),
            dict(column_name=F.lit(column)),
        )
        for entity, table in ENTITIES.items()
        for column in table.key
    ]
    row_id = F.col(source.columns[0]).alias("row_id")
    return df.select(
        F.lit(source.name).alias("source_table"),
        row_id,
        "entity",
        explode_failed_checks(checks),
    ).distinct()


def find_orphans(
    shop: Shop, foreign_keys: Iterable[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Return one row per foreign key and child row that references a missing parent. Null references are ignored."""

    def find_violations(fk: ForeignKey) -> DataFrame:
        children = shop[fk.child].filter(F.col(fk.column).isNotNull())
        return children.join(shop[fk.parent], fk.column, "left_anti").select(
            F.lit(fk.name).alias("rule_name"),
            *_row_key_columns(fk.child),
            F.col(fk.column).alias("missing_id"),
        )

    return reduce(DataFrame.union, map(find_violations, foreign_keys))


def exceeds_limit(column: str) -> Column:
    """Return whether a value exceeds its column's declared limit, or false if the column has no limit."""
    if column in TEXT_WIDTHS:
        return F.length(column) > TEXT_WIDTHS[column]
    if column in NUMBER_LIMITS:
        return F.expr(
            f"{column} > {NUMBER_LIMITS[column]} OR {column} < -{NUMBER_LIMITS[column]}"
        )
    return F.lit(False)


def find_limit_violations(
    shop: Shop, tables: Iterable[Table] = SHOP_TABLES
) -> DataFrame:
    """Return one row per stored value that exceeds its limit. ``measured`` is the string length or numeric value."""

    def measure(column: str) -> Column:
        return (F.length(column) if column in TEXT_WIDTHS else F.col(column)).cast(
            "decimal(38,2)"
        )

    def find_violations(table: Table) -> DataFrame:
        conditions = {
            name: exceeds_limit(name)
            for name in table.columns
            if name in TEXT_WIDTHS | NUMBER_LIMITS
        }
        checks = [
            (failed, dict(column_name=F.lit(name), measured=measure(name)))
            for name, failed in conditions.items()
        ]
        violations = shop[table].filter(reduce(lambda a, b: a | b, conditions.values()))
        return violations.select(
            F.lit(table.name).alias("table_name"),
            *_row_key_columns(table),
            explode_failed_checks(checks),
        )

    return reduce(DataFrame.union, map(find_violations, tables))


def audit_tables(shop: Shop) -> DataFrame:
    """Return each table's counts of rows, invalid-key rows, orphans and over-limit values, and its total amount."""

    def audit_table(label: str, table: Table) -> DataFrame:
        df, is_orphan = shop[table], F.lit(False)
        for fk in (fk for fk in FOREIGN_KEYS if fk.child == table):
            parents = (
                shop[fk.parent].select(fk.column, F.lit(True).alias(fk.name)).distinct()
            )
            df = join_summary(df, parents, [fk.column])
            is_orphan |= F.col(fk.column).isNotNull() & F.col(fk.name).isNull()
        total_amount = (
            F.coalesce(F.sum("total_price"), F.lit(0))
            if "total_price" in table.columns
            else F.lit(None)
        )
        bad_keys = find_primary_key_violations(shop[table], table.key).agg(
            F.coalesce(F.sum("count"), F.lit(0))
        )
        metrics = df.agg(
            F.count("*").alias("row_count"),
            F.count_if(is_orphan).alias("orphan_count"),
            sum(F.count_if(exceeds_limit(column)) for column in table.columns).alias(
                "over_limit_count"
            ),
            total_amount.cast("decimal(38,2)").alias("total_amount"),
        )
        table_name = F.lit(label).alias("table_name")
        return metrics.select(
            table_name,
            "row_count",
            bad_keys.scalar().alias("bad_key_count"),
            *metrics.columns[1:],
        )

    return reduce(
        DataFrame.union, map(audit_table, _AUDITED_TABLES, _AUDITED_TABLES.values())
    )


def _row_key_columns(table: Table) -> list[Column]:
    product_id = F.col("product_id") if table == LINES else F.lit(None).cast(LONG)
    return [F.col(table.key[0]).alias("row_id"), product_id.alias("line_product_id")]
