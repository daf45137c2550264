"""A common primary key type for all tables, so a mixed-entity batch can be validated in one pass.

A key is a struct of the table name, the row ID and, for order lines, the product ID.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwright.schemas import ENTITIES, Table


def table_key(table: Table, prefix: str = "") -> Column:
    """Build the key struct for ``table`` from the row's ID columns; null if any key column is null."""
    return F.expr(_build_key_sql(table, prefix))


def entity_key(entities: tuple[str, ...] = tuple(ENTITIES), prefix: str = "") -> Column:
    """Build the key struct for the row's ``entity``; null if it is not in ``entities`` or any key column is null."""
    cases = " ".join(
        f"WHEN '{entity}' THEN {_build_key_sql(ENTITIES[entity], prefix)}"
        for entity in entities
    )
    return F.expr(f"CASE entity {cases} END")


def key_part(column: str) -> Column:
    """Extract the ID named ``column`` from the ``key`` struct; null if it is not part of that table's key."""
    cases = " ".join(
        f"WHEN '{table.name}' THEN key.{('id', 'second_id')[table.key.index(column)]}"
        for table in ENTITIES.values()
        if column in table.key
    )
    return F.expr(f"CASE key.table_name {cases} END").alias(column)


def _build_key_sql(table: Table, prefix: str) -> str:
    key_columns = [prefix + column for column in table.key]
    all_not_null = " AND ".join(
        f"{key_column} IS NOT NULL" for key_column in key_columns
    )
    first_id, second_id = [*key_columns, "CAST(NULL AS BIGINT)"][:2]
    return f"IF({all_not_null}, named_struct('table_name', '{table.name}', 'id', {first_id}, 'second_id', {second_id}), NULL)"
