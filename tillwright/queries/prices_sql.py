"""DuckDB SQL equivalents of the ``prices`` queries."""

EFFECTIVE_PRICE_CHANGES_SQL = """
    SELECT DISTINCT seq, old_product_id AS product_id, coalesce(change_time, TIMESTAMP '2025-02-01') AS change_time,
           old_price, price AS new_price
    FROM change_log WHERE entity = 'product' AND op = 'U' AND old_product_id IS NOT NULL AND old_price <> price
"""

APPEND_PRICE_HISTORY_SQL = f"""
    SELECT history_id, product_id, change_time, old_price, new_price FROM price_log
    UNION ALL
    SELECT (SELECT coalesce(max(history_id), 0) FROM price_log) + row_number() OVER (ORDER BY seq), * EXCLUDE (seq)
    FROM ({EFFECTIVE_PRICE_CHANGES_SQL})
"""

PRICE_HISTORY_WITHOUT_OLD_PRICES_SQL = """
    SELECT seq, product_id, change_time,
           lag(IF(op = 'D', NULL, c.price), 1, p.price) OVER (PARTITION BY product_id ORDER BY seq) AS old_price,
           c.price AS new_price
    FROM (SELECT DISTINCT seq, product_id, change_time, op, price FROM change_log
          WHERE entity = 'product' AND op IN ('I', 'U', 'D') AND product_id IS NOT NULL) c
    LEFT JOIN shop_products p USING (product_id)
    QUALIFY op = 'U' AND old_price <> new_price
"""

_PRICE_LOG_WINDOW = "OVER (PARTITION BY product_id ORDER BY change_time, history_id)"

PRICE_PERIODS_SQL = f"""
    SELECT product_id, row_number() {_PRICE_LOG_WINDOW} AS period_no, new_price AS price, change_time AS valid_from,
           lead(change_time) {_PRICE_LOG_WINDOW} AS valid_to
    FROM price_log
    UNION ALL
    SELECT product_id, 0, old_price, NULL, change_time FROM price_log QUALIFY row_number() {_PRICE_LOG_WINDOW} = 1
"""

PRICES_AS_OF_SQL = f"""
    SELECT p.product_id, p.price AS current_price, IF(period_no IS NULL, p.price, t.price) AS price_then,
           CASE WHEN period_no IS NULL THEN 'no_change' WHEN period_no = 0 THEN 'later_change'
                ELSE 'earlier_change' END AS basis
    FROM shop_products p
    LEFT JOIN (FROM ({PRICE_PERIODS_SQL})
               WHERE coalesce(valid_from <= TIMESTAMP '2024-07-01', true)
                 AND coalesce(valid_to > TIMESTAMP '2024-07-01', true)) t USING (product_id)
"""

PRICE_LOG_BREAKS_SQL = f"""
    SELECT history_id, product_id, new_price, lead(history_id) {_PRICE_LOG_WINDOW} AS next_history_id,
           lead(old_price, 1, price) {_PRICE_LOG_WINDOW} AS next_price
    FROM price_log LEFT JOIN shop_products USING (product_id)
    QUALIFY new_price IS DISTINCT FROM next_price
"""

MONTHLY_PRICE_MOVES_SQL = """
    SELECT date_trunc('month', change_time)::DATE AS month_start, count(*) AS change_count,
           count(DISTINCT product_id) AS product_count, count(*) FILTER (new_price > old_price) AS rise_count,
           count(*) FILTER (new_price < old_price) AS cut_count,
           avg(new_price::DOUBLE / old_price::DOUBLE) FILTER (old_price > 0) AS mean_ratio
    FROM price_log GROUP BY ALL
"""
