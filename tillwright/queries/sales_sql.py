"""DuckDB SQL equivalent of row-level sales validation.

Transactions can form dependency chains of any length, so transaction-level validation is tested against a simple loop.
"""


def _entry_statuses_sql(
    entity: str, key_columns: list[str], has_parents_sql: str
) -> str:
    partition_key = ", ".join(key_columns)
    key_match_sql = " AND ".join(f"s.{column} = c.{column}" for column in key_columns)
    return f"""
        SELECT *, CASE WHEN {" OR ".join(f"{column} IS NULL" for column in key_columns)} THEN 'null_key'
                       WHEN is_stored OR entry_id > min(entry_id) FILTER (has_parents) OVER (PARTITION BY {partition_key})
                            THEN 'duplicate_key'
                       WHEN NOT has_parents THEN 'missing_parent' ELSE 'admitted' END AS status
        FROM (SELECT *, EXISTS (FROM shop_{entity}s s WHERE {key_match_sql}) AS is_stored, {has_parents_sql} AS has_parents
              FROM checkout_rows c WHERE entity = '{entity}')
    """


def _is_stored(table: str, column: str) -> str:
    return (
        f"(c.{column} IS NULL OR EXISTS (FROM {table} p WHERE p.{column} = c.{column}))"
    )


def _parent_exists_sql(entity: str) -> str:
    return f"""
        ({_is_stored(f"shop_{entity}s", f"{entity}_id")}
         OR EXISTS (FROM decided_{entity}s p
                    WHERE p.{entity}_id = c.{entity}_id AND p.status = 'admitted' AND p.entry_id < c.entry_id))
    """


_LINE_PARENTS_EXIST = (
    f"{_parent_exists_sql('order')} AND {_is_stored('shop_products', 'product_id')}"
)

ADMIT_SALES_BY_ROW_SQL = f"""
    WITH decided_customers AS ({_entry_statuses_sql("customer", ["customer_id"], _is_stored("shop_zips", "zip"))}),
         decided_orders AS ({_entry_statuses_sql("order", ["order_id"], _parent_exists_sql("customer"))}),
         decided_lines AS ({_entry_statuses_sql("line", ["order_id", "product_id"], _LINE_PARENTS_EXIST)})
    SELECT entry_id, txn_id, entity, status
    FROM (FROM decided_customers UNION ALL FROM decided_orders UNION ALL FROM decided_lines)
    UNION ALL
    SELECT entry_id, txn_id, entity, 'bad_entity' FROM checkout_rows WHERE entity NOT IN ('customer', 'order', 'line')
"""
