"""DuckDB SQL equivalents of the ``changes`` queries.

Each table is modeled as row versions. ``born`` is the seq of the change that wrote the version (null for existing
rows), and ``died`` is the seq of the next change to its key (null if the version is still current).
"""

from tillwright.queries.prices_sql import APPEND_PRICE_HISTORY_SQL
from tillwright.queries.reports_sql import (
    VIEW_CONTENTS,
    buyer_names_sql,
    buyer_report_sql,
    word_index_sql,
)


def _versions(entity: str, key_columns: list[str], value_columns_sql: str) -> str:
    key = ", ".join(key_columns)
    old_key = ", ".join(f"old_{column}" for column in key_columns)
    join_condition = " AND ".join(f"t.{column} = v.{column}" for column in key_columns)
    return f"""
        {entity}_changes AS (
            FROM chosen WHERE entity = '{entity}' AND {" AND ".join(f"{column} IS NOT NULL" for column in key_columns)}
        ),
        {entity}_versions AS (
            SELECT v.*, min(t.seq) AS died
            FROM (SELECT {key}, {value_columns_sql}, NULL::BIGINT AS born FROM shop_{entity}s
                  UNION ALL SELECT {key}, {value_columns_sql}, seq FROM {entity}_changes WHERE op <> 'D') v
            LEFT JOIN (SELECT {key}, seq FROM {entity}_changes
                       UNION ALL SELECT {old_key}, seq FROM {entity}_changes WHERE op = 'U') t
                   ON {join_condition} AND t.seq > coalesce(v.born, -9223372036854775807)
            GROUP BY ALL
        )
    """


def changed_tables_sql(change_filter: str = "true") -> str:
    """Build a ``WITH`` clause defining the ``final_*`` tables after applying changes matching ``change_filter``."""
    return f"""
        WITH chosen AS (SELECT DISTINCT * FROM change_log c WHERE op IN ('I', 'U', 'D') AND ({change_filter})),
        {_versions("product", ["product_id"], "app, price")},
        {_versions("customer", ["customer_id"], "first_name, last_name, email, address, birth_date, zip")},
        {_versions("order", ["order_id"], "customer_id")},
        {_versions("line", ["order_id", "product_id"], "quantity")},
        final_products AS (SELECT * EXCLUDE (born, died), born AS last_seq FROM product_versions WHERE died IS NULL),
        final_customers AS (SELECT * EXCLUDE (born, died), born AS last_seq FROM customer_versions WHERE died IS NULL),
        final_lines AS (
            SELECT v.order_id, v.product_id, v.quantity, IF(v.born IS NULL, s.unit_price, p.price) AS unit_price,
                   IF(v.born IS NULL, s.total_price, p.price * v.quantity)::DECIMAL(18,2) AS line_total
            FROM line_versions v LEFT JOIN shop_lines s USING (order_id, product_id)
            LEFT JOIN product_versions p ON p.product_id = v.product_id
                 AND v.born BETWEEN coalesce(p.born, -9223372036854775807) AND coalesce(p.died, 9223372036854775807)
            WHERE v.died IS NULL
        ),
        new_totals AS (
            SELECT order_id, IF(count(product_id) = 0, 0, sum(line_total)) AS total
            FROM (SELECT order_id FROM line_changes UNION SELECT old_order_id FROM line_changes WHERE op = 'U')
            LEFT JOIN final_lines USING (order_id) GROUP BY ALL
        ),
        final_orders AS (
            SELECT order_id, v.customer_id, IF(n.order_id IS NULL, s.total_price, n.total)::DECIMAL(18,2) AS order_total
            FROM order_versions v LEFT JOIN shop_orders s USING (order_id) LEFT JOIN new_totals n USING (order_id)
            WHERE died IS NULL
        )
    """


_ALL_CHANGES = changed_tables_sql()
_ORDERS_WITH_LINES = """
    SELECT order_id, product_id, quantity, unit_price, line_total, order_total
    FROM final_lines FULL JOIN final_orders USING (order_id)
"""

RUN_CHANGE_BATCH_SQL = f"""
    {_ALL_CHANGES}
    SELECT product_id, p.app, price, customers,
           (SELECT count(*) FROM final_lines l WHERE l.product_id = p.product_id) AS line_count,
           (SELECT sum(line_total) FROM final_lines l WHERE l.product_id = p.product_id)::DECIMAL(18,2) AS lines_total,
           (SELECT count(*) FROM ({APPEND_PRICE_HISTORY_SQL}) h WHERE h.product_id = p.product_id) AS history_count
    FROM final_products p JOIN ({buyer_report_sql("final_")}) USING (product_id)
"""

LIVE_REPORT_VIEWS_SQL = f"""
    {_ALL_CHANGES}
    SELECT 'before' AS stage, * FROM ({VIEW_CONTENTS})
    UNION ALL
    SELECT 'after', * FROM (
        WITH shop_products AS (FROM final_products), shop_customers AS (FROM final_customers),
             shop_orders AS (SELECT * RENAME (order_total AS total_price) FROM final_orders),
             shop_lines AS (SELECT * RENAME (line_total AS total_price) FROM final_lines)
        {VIEW_CONTENTS}
    )
"""

APPLY_CHANGES_SQL = f"""
    {_ALL_CHANGES}
    SELECT order_id, product_id, customer_id, quantity, unit_price, line_total, order_total
    FROM final_lines FULL JOIN final_orders USING (order_id)
"""

APPLY_LINE_INSERTS_SQL = (
    changed_tables_sql("op = 'I' AND entity IN ('order', 'line')") + _ORDERS_WITH_LINES
)

APPLY_LINE_UPDATES_SQL = (
    changed_tables_sql("op = 'U' AND entity = 'line'") + _ORDERS_WITH_LINES
)

_MATCHING_DELETES = """
    op = 'D' AND entity = 'line'
    AND EXISTS (FROM shop_lines l WHERE l.order_id = c.order_id AND l.product_id = c.product_id)
"""
APPLY_LINE_DELETES_SQL = changed_tables_sql(_MATCHING_DELETES) + _ORDERS_WITH_LINES

MERGE_PRODUCT_CHANGES_SQL = f"{_ALL_CHANGES} SELECT * FROM final_products"

MERGE_CUSTOMER_CHANGES_SQL = f"{_ALL_CHANGES} SELECT * FROM final_customers"

COMPACT_CHANGE_LOG_SQL = f"""
    {_ALL_CHANGES}, keyed AS (
        SELECT entity, seq, op, [NULL, product_id, NULL] AS key, [NULL, old_product_id, NULL] AS old_key,
               old_product_id <> product_id AS moves
        FROM product_changes
        UNION ALL
        SELECT entity, seq, op, [NULL, NULL, customer_id], [NULL, NULL, old_customer_id], old_customer_id <> customer_id
        FROM customer_changes
        UNION ALL
        SELECT entity, seq, op, [order_id, NULL, NULL], [old_order_id, NULL, NULL], old_order_id <> order_id
        FROM order_changes
        UNION ALL
        SELECT entity, seq, op, [order_id, product_id, NULL], [old_order_id, old_product_id, NULL],
               (old_order_id <> order_id)::INT + (old_product_id <> product_id)::INT > 0
        FROM line_changes
    )
    SELECT entity, key[1] AS order_id, key[2] AS product_id, key[3] AS customer_id,
           arg_max(action, seq) AS net_action, max(seq) AS last_seq, count(*) AS change_count
    FROM (SELECT entity, key, seq, IF(op = 'D', 'remove', 'put') AS action FROM keyed
          UNION ALL SELECT entity, old_key, seq, 'remove' FROM keyed WHERE op = 'U' AND moves)
    GROUP BY ALL
"""

REFRESH_REPORT_SQL = _ALL_CHANGES + buyer_report_sql("final_")

STALE_REPORT_ROWS_SQL = f"""
    {_ALL_CHANGES}, moved AS (
        SELECT product_id, count(*) FILTER (was.name IS NULL) AS added, count(*) FILTER (now.name IS NULL) AS lost
        FROM ({buyer_names_sql("shop_")}) was FULL JOIN ({buyer_names_sql("final_")}) now USING (product_id, name)
        GROUP BY ALL
    )
    SELECT product_id,
           CASE WHEN was.product_id IS NULL THEN 'missing' WHEN now.product_id IS NULL THEN 'obsolete'
                ELSE 'outdated' END AS status,
           coalesce(added, 0) AS names_added, coalesce(lost, 0) AS names_removed
    FROM ({buyer_report_sql("shop_")}) was FULL JOIN ({buyer_report_sql("final_")}) now USING (product_id)
         LEFT JOIN moved USING (product_id)
    WHERE status <> 'outdated' OR (was.app IS DISTINCT FROM now.app) OR (was.customers IS DISTINCT FROM now.customers)
"""

REPORT_AFTER_LINE_CHANGES_SQL = changed_tables_sql(
    "entity = 'line'"
) + buyer_report_sql("final_")

REPORT_AFTER_LINE_INSERTS_SQL = changed_tables_sql(
    "entity = 'line' AND op = 'I'"
) + buyer_report_sql("final_")

REPORT_AFTER_LINE_UPDATES_SQL = changed_tables_sql(
    "entity = 'line' AND op = 'U'"
) + buyer_report_sql("final_")

REPORT_AFTER_LINE_DELETES_SQL = changed_tables_sql(
    "entity = 'line' AND op = 'D'"
) + buyer_report_sql("final_")

REPORT_AFTER_PRODUCT_CHANGES_SQL = changed_tables_sql(
    "entity = 'product'"
) + buyer_report_sql("final_")

REPORT_AFTER_CUSTOMER_CHANGES_SQL = changed_tables_sql(
    "entity = 'customer'"
) + buyer_report_sql("final_")

REPORT_AFTER_ORDER_CHANGES_SQL = changed_tables_sql(
    "entity = 'order'"
) + buyer_report_sql("final_")

BUYER_TOKENS_AFTER_CHANGES_SQL = f"""
    {_ALL_CHANGES}
    SELECT token, product_id,
           coalesce(was.occurrences, 0) AS old_occurrences, coalesce(now.occurrences, 0) AS new_occurrences
    FROM ({word_index_sql("shop_")}) was FULL JOIN ({word_index_sql("final_")}) now USING (token, product_id)
    WHERE old_occurrences <> new_occurrences
"""
