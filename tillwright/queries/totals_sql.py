"""DuckDB SQL equivalents of the queries in ``totals``."""


def _totals_run_sql(line_total_expr: str, empty_order_total_expr: str) -> str:
    return f"""
        WITH priced AS (
            SELECT order_id, product_id, quantity, coalesce(l.unit_price, price) AS unit_price,
                   ({line_total_expr})::DECIMAL(18,2) AS line_total
            FROM shop_lines l LEFT JOIN shop_products USING (product_id)
        )
        SELECT order_id, product_id, quantity, unit_price, line_total,
               CASE WHEN o.order_id IS NULL THEN NULL WHEN product_id IS NULL THEN {empty_order_total_expr}
                    ELSE sum(line_total) OVER (PARTITION BY order_id) END::DECIMAL(18,2) AS order_total
        FROM priced FULL JOIN shop_orders o USING (order_id)
    """


CALCULATE_TOTALS_SQL = _totals_run_sql(
    "coalesce(l.unit_price, price) * quantity", "o.total_price"
)

FILL_MISSING_TOTALS_SQL = _totals_run_sql(
    "coalesce(total_price, price * quantity)", "NULL"
)

BACKFILL_UNIT_PRICES_SQL = """
    SELECT order_id, product_id, quantity, coalesce(unit_price, price) AS unit_price, total_price
    FROM shop_lines LEFT JOIN shop_products USING (product_id)
"""

RECOMPUTE_LINE_TOTALS_SQL = "SELECT * REPLACE ((unit_price * quantity)::DECIMAL(18,2) AS total_price) FROM shop_lines"

SUM_ORDER_LINES_SQL = "SELECT order_id, sum(total_price)::DECIMAL(18,2) AS total FROM shop_lines GROUP BY ALL"

UPDATE_ORDER_TOTALS_SQL = f"""
    SELECT order_id, customer_id, IF(s.order_id IS NULL, total_price, total) AS total_price
    FROM shop_orders LEFT JOIN ({SUM_ORDER_LINES_SQL}) s USING (order_id)
"""

LINES_WITH_LIST_PRICE_SQL = """
    SELECT order_id, product_id, quantity, price AS list_price, (price * quantity)::DECIMAL(18,2) AS list_amount,
           unit_price IS NULL OR total_price IS NULL AS needs_pricing
    FROM shop_lines JOIN shop_products USING (product_id)
"""

AUDIT_STORED_TOTALS_SQL = """
    SELECT order_id, o.total_price AS stored_total, sum(l.total_price)::DECIMAL(18,2) AS lines_total,
           count(product_id) AS line_count,
           count(*) FILTER (l.total_price IS DISTINCT FROM unit_price * quantity) AS bad_line_count,
           (o.total_price IS NOT DISTINCT FROM lines_total)
               OR (line_count = 0 AND (o.total_price IS NOT DISTINCT FROM 0)) AS total_ok
    FROM shop_orders o LEFT JOIN shop_lines l USING (order_id)
    GROUP BY order_id, o.total_price
    HAVING NOT total_ok OR bad_line_count > 0
"""

COMPARE_TOTALS_PROCEDURES_SQL = f"""
    SELECT order_id, recomputed_total, filled_total, (recomputed_total - filled_total)::DECIMAL(18,2) AS difference
    FROM (SELECT DISTINCT order_id, order_total AS recomputed_total FROM ({CALCULATE_TOTALS_SQL}))
    JOIN (SELECT DISTINCT order_id, order_total AS filled_total FROM ({FILL_MISSING_TOTALS_SQL})) USING (order_id)
    WHERE recomputed_total IS DISTINCT FROM filled_total
"""

REPRICING_IMPACT_SQL = """
    SELECT product_id, price AS list_price, count(*) AS line_count,
           sum(unit_price * quantity)::DECIMAL(18,2) AS booked_amount,
           sum(price * quantity)::DECIMAL(18,2) AS repriced_amount,
           sum((price - unit_price) * quantity)::DECIMAL(18,2) AS difference
    FROM shop_lines JOIN shop_products USING (product_id)
    WHERE quantity IS NOT NULL AND unit_price <> price
    GROUP BY ALL
"""
