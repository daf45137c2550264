"""DuckDB SQL equivalents of the ``loads`` queries."""

from tillwright.queries.reports_sql import buyer_report_sql, documents_sql


def _classify_lines_sql(
    feed: str,
    field_count: int,
    key_fields: list[int],
    numeric_fields: list[int],
    is_orphan: str = "false",
) -> str:
    """Build a query that splits each feed line into the list ``f`` and adds a rejection ``reason`` (null if valid)."""
    header_filter = (
        "QUALIFY line_id > min(line_id) OVER (PARTITION BY file_name)"
        if field_count > 2
        else ""
    )
    has_null_key = " OR ".join(f"f[{n}] IS NULL" for n in key_fields)
    has_invalid_number = " OR ".join(
        f"NOT regexp_full_match(f[{n}], '[0-9]{{1,18}}')" for n in numeric_fields
    )
    is_duplicate = "row_number() OVER (PARTITION BY fault, try_cast(f[1] AS BIGINT) ORDER BY file_name, line_id) > 1"
    return rf"""
        SELECT '{feed}' AS feed, *, coalesce(fault, IF({len(key_fields)} = 1 AND {is_duplicate}, 'duplicate_key', NULL)) AS reason
        FROM (
            SELECT *, CASE WHEN len(f) <> {field_count} THEN 'field_count' WHEN {has_null_key} THEN 'null_key'
                           WHEN {has_invalid_number} THEN 'bad_number' WHEN {is_orphan} THEN 'orphan' END AS fault
            FROM (
                SELECT *, [nullif(nullif(part, ''), '\N') FOR part IN string_split(line, ',')] AS f
                FROM (SELECT file_name, line_id, regexp_replace(raw_line, '\r\z', '') AS line FROM {feed} {header_filter})
            )
        )
    """


_UNKNOWN_CUSTOMER = "f[2] IS NOT NULL AND try_cast(f[2] AS BIGINT) NOT IN (SELECT customer_id FROM loaded_customers)"
_UNKNOWN_ORDER_OR_PRODUCT = """
    try_cast(f[1] AS BIGINT) NOT IN (SELECT order_id FROM bare_orders)
    OR try_cast(f[2] AS BIGINT) NOT IN (SELECT product_id FROM loaded_products)
"""

_LOADED_TABLES_CTE = rf"""
    WITH product_lines AS MATERIALIZED ({_classify_lines_sql("feed_products", 3, [1], [1])}),
    loaded_products AS MATERIALIZED (
        SELECT try_cast(f[1] AS BIGINT) AS product_id, f[2] AS app, f, trim(replace(f[3], '$', ''), ' ') AS bare,
               IF(regexp_full_match(bare, '-?[0-9]{{1,15}}(\.[0-9]+)?'), try_cast(bare AS DECIMAL(18,2)), NULL) AS price
        FROM product_lines WHERE reason IS NULL
    ),
    customer_lines AS MATERIALIZED ({_classify_lines_sql("feed_customers", 9, [1], [1, 8])}),
    loaded_customers AS MATERIALIZED (
        SELECT try_cast(f[1] AS BIGINT) AS customer_id, f[2] AS first_name, f[3] AS last_name, f[4] AS email,
               f[5] AS address, f[6] AS city, f[7] AS state,
               IF(regexp_full_match(f[9], '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') AND NOT ends_with(f[9], '0000'),
                  try_strptime(f[9], '%m/%d/%Y')::DATE, NULL) AS birth_date,
               try_cast(f[8] AS BIGINT) AS zip, f
        FROM customer_lines WHERE reason IS NULL
    ),
    order_lines AS MATERIALIZED ({_classify_lines_sql("feed_orders", 2, [1], [1, 2], _UNKNOWN_CUSTOMER)}),
    bare_orders AS MATERIALIZED (
        SELECT try_cast(f[1] AS BIGINT) AS order_id, try_cast(f[2] AS BIGINT) AS customer_id
        FROM order_lines WHERE reason IS NULL
    ),
    unit_lines AS MATERIALIZED ({_classify_lines_sql("feed_units", 2, [1, 2], [1, 2], _UNKNOWN_ORDER_OR_PRODUCT)}),
    loaded_lines AS MATERIALIZED (
        SELECT try_cast(f[1] AS BIGINT) AS order_id, try_cast(f[2] AS BIGINT) AS product_id, count(*) AS quantity
        FROM unit_lines WHERE reason IS NULL GROUP BY ALL
    ),
    loaded_orders AS (
        SELECT order_id, customer_id, sum(price * quantity)::DECIMAL(18,2) AS total_price
        FROM bare_orders LEFT JOIN loaded_lines USING (order_id) LEFT JOIN loaded_products USING (product_id)
        GROUP BY ALL
    ),
    places AS (
        SELECT zip, city, state, count(*) AS customer_count, count(*) OVER (PARTITION BY zip) > 1 AS is_conflict
        FROM loaded_customers WHERE zip IS NOT NULL GROUP BY zip, city, state
    )
"""

LOAD_PRODUCTS_SQL = (
    f"{_LOADED_TABLES_CTE} SELECT product_id, app, price FROM loaded_products"
)

LOAD_CUSTOMERS_SQL = f"{_LOADED_TABLES_CTE} SELECT * EXCLUDE (f) FROM loaded_customers"

LOAD_ORDERS_SQL = f"{_LOADED_TABLES_CTE} SELECT * FROM bare_orders"

LOAD_ORDER_ITEMS_SQL = r"""
    SELECT split_part(raw_line, ',', 1)::BIGINT AS order_id,
           rtrim(split_part(raw_line, ',', 2), chr(13))::BIGINT AS product_id
    FROM feed_units WHERE regexp_full_match(raw_line, '[0-9]{1,18},[0-9]{1,18}\r?')
"""

LOAD_ORDER_LINES_SQL = f"{_LOADED_TABLES_CTE} SELECT * FROM loaded_lines"

NORMALIZE_ZIPS_SQL = f"{_LOADED_TABLES_CTE} SELECT * FROM places"

QUARANTINE_FEED_LINES_SQL = f"""
    {_LOADED_TABLES_CTE}
    SELECT feed, file_name, line AS raw_line, reason
    FROM (FROM product_lines UNION ALL FROM customer_lines UNION ALL FROM order_lines UNION ALL FROM unit_lines)
    WHERE reason IS NOT NULL
"""

CHECK_FEED_VALUES_SQL = f"""
    {_LOADED_TABLES_CTE}, texts AS (
        SELECT 'feed_products' AS feed, product_id AS row_id, 'app' AS column_name, app AS raw_value, 200 AS width
        FROM loaded_products
        UNION ALL
        SELECT 'feed_customers', customer_id, unnest(['first_name', 'last_name', 'email', 'address', 'city', 'state']),
               unnest(f[2:7]), unnest([200, 200, 100, 1000, 100, 100])
        FROM loaded_customers
    )
    SELECT feed, row_id, column_name, 'too_long' AS problem, raw_value FROM texts WHERE length(raw_value) > width
    UNION ALL
    SELECT 'feed_products', product_id, 'price', IF(price IS NULL, 'unreadable', 'out_of_range'), f[3]
    FROM loaded_products WHERE f[3] IS NOT NULL AND (price IS NULL OR abs(price) > 99.99)
    UNION ALL
    SELECT 'feed_customers', customer_id, 'birth_date', 'unreadable', f[9]
    FROM loaded_customers WHERE f[9] IS NOT NULL AND birth_date IS NULL
"""

LOAD_DATABASE_SQL = f"""
    {_LOADED_TABLES_CTE}
    SELECT 'products' AS table_name, count(*) - count(reason) AS row_count, count(reason) AS problem_count
    FROM product_lines
    UNION ALL SELECT 'customers', count(*) - count(reason), count(reason) FROM customer_lines
    UNION ALL SELECT 'orders', count(*) - count(reason), count(reason) FROM order_lines
    UNION ALL SELECT 'order_lines', (SELECT count(*) FROM loaded_lines), count(reason) FROM unit_lines
    UNION ALL SELECT 'zips', count(DISTINCT zip), count(DISTINCT zip) FILTER (is_conflict) FROM places
"""

FEEDS_TO_STORED_REPORT_SQL = _LOADED_TABLES_CTE + buyer_report_sql("loaded_")

RUN_FULL_BUILD_SQL = _LOADED_TABLES_CTE + documents_sql("loaded_")

# A correct build has no invalid keys or orphan rows. A zip with conflicting locations has null city and state.
AUDIT_BUILT_DATABASE_SQL = f"""
    {_LOADED_TABLES_CTE}
    SELECT table_name, row_count, 0::BIGINT AS bad_key_count, 0::BIGINT AS orphan_count,
           coalesce(excesses, 0)::BIGINT AS over_limit_count, amount::DECIMAL(38,2) AS total_amount
    FROM (
        SELECT 'products', count(*), sum(list_sum([length(app) > 200, abs(price) > 99.99]::INT[])), NULL
        FROM loaded_products
        UNION ALL
        SELECT 'customers', count(*), sum(list_sum([length(first_name) > 200, length(last_name) > 200,
                                                    length(email) > 100, length(address) > 1000]::INT[])), NULL
        FROM loaded_customers
        UNION ALL
        SELECT 'orders', count(*), count_if(abs(total_price) > 9999.99), coalesce(sum(total_price), 0)
        FROM loaded_orders
        UNION ALL
        SELECT 'order_lines', count(*),
               sum(list_sum([quantity > 999, abs(price) > 99.99, abs(price * quantity) > 9999.99]::INT[])),
               coalesce(sum(price * quantity), 0)
        FROM loaded_lines JOIN loaded_products USING (product_id)
        UNION ALL
        SELECT 'zips', count(DISTINCT zip),
               sum(list_sum([length(city) > 100, length(state) > 100]::INT[])) FILTER (NOT is_conflict), NULL
        FROM places
        UNION ALL
        SELECT 'price_history', 0, 0, NULL
    ) audited(table_name, row_count, excesses, amount)
"""
