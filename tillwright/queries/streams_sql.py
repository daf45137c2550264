"""DuckDB SQL for the expected final state of each job in ``streams``."""

from tillwright.queries.changes_sql import (
    REFRESH_REPORT_SQL,
    RUN_CHANGE_BATCH_SQL,
    changed_tables_sql,
)
from tillwright.queries.loads_sql import LOAD_ORDER_ITEMS_SQL
from tillwright.queries.prices_sql import EFFECTIVE_PRICE_CHANGES_SQL

STREAM_DATABASE_UPKEEP_SQL = RUN_CHANGE_BATCH_SQL

STREAM_ORDER_TOTALS_SQL = f"""
    {changed_tables_sql()}
    SELECT order_id, customer_id, count(product_id) AS line_count, order_total AS total_price
    FROM final_orders LEFT JOIN final_lines USING (order_id) GROUP BY ALL
"""

STREAM_PRODUCT_CUSTOMERS_SQL = REFRESH_REPORT_SQL

# IDs are assigned in seq order within each micro-batch, so this assumes all changes arrive before the job starts.
STREAM_PRICE_HISTORY_SQL = f"""
    SELECT seq, (SELECT coalesce(max(history_id), 0) FROM price_log) + row_number() OVER (ORDER BY seq) AS history_id,
           * EXCLUDE (seq)
    FROM ({EFFECTIVE_PRICE_CHANGES_SQL})
"""

STREAM_LOAD_ORDER_LINES_SQL = (
    f"SELECT *, count(*) AS quantity FROM ({LOAD_ORDER_ITEMS_SQL}) GROUP BY ALL"
)

STREAM_HOURLY_CHANGES_SQL = """
    SELECT date_trunc('hour', made_at) AS hour_start, entity, op, count(DISTINCT seq) AS change_count,
           count(DISTINCT seq) FILTER (arrived_at > made_at + INTERVAL 10 MINUTE) AS late_count
    FROM (SELECT *, coalesce(change_time, arrived_at) AS made_at FROM change_log) GROUP BY ALL
"""
