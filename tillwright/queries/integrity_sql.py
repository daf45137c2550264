"""DuckDB SQL equivalents of the ``integrity`` queries."""

from tillwright.queries.changes_sql import changed_tables_sql

CHECK_PRIMARY_KEYS_SQL = """
    SELECT entity, customer_id, order_id, product_id, count(*) - count(entry_id) AS stored_count,
           count(entry_id) AS submitted_count, min(entry_id) AS first_entry_id
    FROM (
        SELECT entity, entry_id, customer_id FROM checkout_rows WHERE entity = 'customer' AND customer_id IS NOT NULL
        UNION ALL BY NAME
        SELECT entity, entry_id, order_id FROM checkout_rows WHERE entity = 'order' AND order_id IS NOT NULL
        UNION ALL BY NAME
        SELECT entity, entry_id, order_id, product_id FROM checkout_rows
        WHERE entity = 'line' AND order_id IS NOT NULL AND product_id IS NOT NULL
        UNION ALL BY NAME SELECT 'customer' AS entity, customer_id FROM shop_customers
        UNION ALL BY NAME SELECT 'order' AS entity, order_id FROM shop_orders
        UNION ALL BY NAME SELECT 'line' AS entity, order_id, product_id FROM shop_lines
    )
    GROUP BY ALL HAVING count(*) > 1
"""

CHECK_REQUIRED_VALUES_SQL = """
    SELECT DISTINCT source_table, row_id, entity, column_name
    FROM (SELECT 'checkout_rows' AS source_table, entry_id AS row_id, entity, order_id, product_id, customer_id
          FROM checkout_rows
          UNION ALL SELECT 'change_log', seq, entity, order_id, product_id, customer_id FROM change_log)
    JOIN (VALUES ('customer', 'customer_id'), ('product', 'product_id'), ('order', 'order_id'),
                 ('line', 'order_id'), ('line', 'product_id')) required(entity, column_name) USING (entity)
    WHERE CASE column_name WHEN 'order_id' THEN order_id WHEN 'product_id' THEN product_id ELSE customer_id END IS NULL
"""

CHECK_FOREIGN_KEYS_SQL = """
    SELECT * FROM (
        SELECT 'customer_zip' AS rule_name, customer_id AS row_id, NULL::BIGINT AS line_product_id, zip AS missing_id
        FROM shop_customers ANTI JOIN shop_zips USING (zip)
        UNION ALL
        SELECT 'order_customer', order_id, NULL, customer_id
        FROM shop_orders ANTI JOIN shop_customers USING (customer_id)
        UNION ALL
        SELECT 'line_order', order_id, product_id, order_id FROM shop_lines ANTI JOIN shop_orders USING (order_id)
        UNION ALL
        SELECT 'line_product', order_id, product_id, product_id
        FROM shop_lines ANTI JOIN shop_products USING (product_id)
        UNION ALL
        SELECT 'history_product', history_id, NULL, product_id FROM price_log ANTI JOIN shop_products USING (product_id)
    ) WHERE missing_id IS NOT NULL
"""

# (table, row_id and line_product_id expressions, column, SQL function to apply if any, limit)
_COLUMN_LIMITS = [
    ("shop_zips", "zip, NULL", "city", "length", 100),
    ("shop_zips", "zip, NULL", "state", "length", 100),
    ("shop_customers", "customer_id, NULL", "first_name", "length", 200),
    ("shop_customers", "customer_id, NULL", "last_name", "length", 200),
    ("shop_customers", "customer_id, NULL", "email", "length", 100),
    ("shop_customers", "customer_id, NULL", "address", "length", 1000),
    ("shop_products", "product_id, NULL", "app", "length", 200),
    ("shop_products", "product_id, NULL", "price", "", 99.99),
    ("shop_orders", "order_id, NULL", "total_price", "", 9999.99),
    ("shop_lines", "order_id, product_id", "quantity", "", 999),
    ("shop_lines", "order_id, product_id", "unit_price", "", 99.99),
    ("shop_lines", "order_id, product_id", "total_price", "", 9999.99),
    ("price_log", "history_id, NULL", "old_price", "", 999.99),
    ("price_log", "history_id, NULL", "new_price", "", 999.99),
]
_LIMIT_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{table}', {id_columns}, '{column}', {sql_function}({column})::DECIMAL(38,2) FROM {table}"
    f" WHERE abs({sql_function}({column})) > {limit}"
    for table, id_columns, column, sql_function, limit in _COLUMN_LIMITS
)
CHECK_DOMAINS_SQL = f"SELECT * FROM ({_LIMIT_VIOLATIONS_SQL}) t(table_name, row_id, line_product_id, column_name, measured)"

# True if row version ``v`` is active immediately before change ``c``.
_ACTIVE_VERSION_PREDICATE = (
    "coalesce(v.born < c.seq, true) AND coalesce(v.died >= c.seq, true)"
)


def _restrict_violations_sql(
    entity: str, child_entity: str, extra_child_count_sql: str = "0"
) -> str:
    return f"""
        SELECT seq, entity, op, parent_id,
               (SELECT count(*) FROM {child_entity}_versions v WHERE v.{entity}_id = c.parent_id AND {_ACTIVE_VERSION_PREDICATE})
               + {extra_child_count_sql} AS child_count
        FROM (SELECT seq, entity, op, IF(op = 'D', {entity}_id, old_{entity}_id) AS parent_id FROM {entity}_changes
              WHERE op = 'D' OR (op = 'U' AND old_{entity}_id <> {entity}_id)) c
    """


CHECK_RESTRICTED_CHANGES_SQL = f"""
    {changed_tables_sql()}
    SELECT * FROM (
        {_restrict_violations_sql("customer", "order")}
        UNION ALL {_restrict_violations_sql("order", "line")}
        UNION ALL {_restrict_violations_sql("product", "line", "(SELECT count(*) FROM price_log WHERE product_id = c.parent_id)")}
    ) WHERE child_count > 0
"""


def _conflicts_sql(entity: str, *key_columns: str) -> str:
    def key_exists_sql(prefix: str) -> str:
        join_condition = " AND ".join(
            f"v.{column} = c.{prefix}{column}" for column in key_columns
        )
        return f"EXISTS (FROM {entity}_versions v WHERE {join_condition} AND {_ACTIVE_VERSION_PREDICATE})"

    key_changed = " OR ".join(f"old_{column} <> {column}" for column in key_columns)
    return f"""
        SELECT seq, entity, op,
               CASE WHEN (op = 'D' AND NOT has_key) OR (op = 'U' AND NOT has_old_key) THEN 'missing_row'
                    WHEN has_key AND (op = 'I' OR (op = 'U' AND ({key_changed}))) THEN 'duplicate_key' END AS problem
        FROM (SELECT *, {key_exists_sql("")} AS has_key, {key_exists_sql("old_")} AS has_old_key FROM {entity}_changes c)
    """


CHECK_CHANGE_CONFLICTS_SQL = f"""
    {changed_tables_sql()}
    SELECT * FROM (
        {_conflicts_sql("product", "product_id")} UNION ALL {_conflicts_sql("customer", "customer_id")}
        UNION ALL {_conflicts_sql("order", "order_id")} UNION ALL {_conflicts_sql("line", "order_id", "product_id")}
    ) WHERE problem IS NOT NULL
"""
