"""DuckDB reference queries that compute exact results for ``analysis``."""

_AMOUNTS_CTE = """
    WITH amounts AS (
        SELECT order_id, product_id, quantity, quantity * coalesce(unit_price, price) AS amount
        FROM shop_lines LEFT JOIN shop_products USING (product_id)
    ), valued_orders AS (
        SELECT order_id, customer_id, state, city, z.zip, sum(amount) AS value
        FROM shop_orders LEFT JOIN amounts USING (order_id) LEFT JOIN shop_customers c USING (customer_id)
             LEFT JOIN shop_zips z ON z.zip = c.zip
        GROUP BY ALL
    )
"""

PRODUCT_SALES_SUMMARY_SQL = f"""
    {_AMOUNTS_CTE}
    SELECT product_id, app, count(order_id) AS order_count, count(DISTINCT customer_id) AS buyer_count,
           coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(amount), 0)::DECIMAL(18,2) AS revenue
    FROM shop_products LEFT JOIN amounts USING (product_id) LEFT JOIN shop_orders USING (order_id) GROUP BY ALL
"""

CUSTOMER_SPEND_SUMMARY_SQL = f"""
    {_AMOUNTS_CTE}
    SELECT customer_id, count(DISTINCT order_id) AS order_count, count(DISTINCT product_id) AS product_count,
           coalesce(sum(amount), 0)::DECIMAL(18,2) AS spend, max(value)::DECIMAL(18,2) AS largest_order
    FROM shop_customers LEFT JOIN valued_orders USING (customer_id) LEFT JOIN amounts USING (order_id) GROUP BY ALL
"""

REVENUE_BY_LOCATION_SQL = f"""
    {_AMOUNTS_CTE}
    SELECT CASE grouping(state, city, zip) WHEN 0 THEN 'zip' WHEN 1 THEN 'city' WHEN 3 THEN 'state'
                ELSE 'all' END AS grain,
           state, city, zip, count(*) AS order_count, coalesce(sum(value), 0)::DECIMAL(18,2) AS revenue
    FROM valued_orders GROUP BY ROLLUP (state, city, zip)
"""

# All order values per state, used to check the rank of each approximate quantile.
ORDER_VALUES_BY_STATE_SQL = f"{_AMOUNTS_CTE} SELECT state, list(value) FROM valued_orders WHERE value IS NOT NULL GROUP BY ALL"

TOP_PRODUCTS_BY_STATE_SQL = """
    SELECT state, row_number() OVER (PARTITION BY state ORDER BY sum(quantity) DESC, product_id) AS place,
           product_id, app, sum(quantity)::BIGINT AS units
    FROM shop_lines JOIN shop_products USING (product_id) JOIN shop_orders USING (order_id)
         JOIN shop_customers USING (customer_id) JOIN shop_zips USING (zip)
    WHERE quantity IS NOT NULL AND state IS NOT NULL
    GROUP BY state, product_id, app QUALIFY place <= 10
"""

APPROX_BEST_SELLERS_SQL = """
    SELECT product_id, count(*) AS line_estimate FROM shop_lines
    GROUP BY ALL HAVING 200 * count(*) >= (SELECT count(*) FROM shop_lines)
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
    WITH items AS (SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS baskets FROM shop_lines)
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_count,
           a.baskets AS count_a, b.baskets AS count_b,
           count(*) * (SELECT count(DISTINCT order_id) FROM shop_lines) / (a.baskets * b.baskets) AS lift
    FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY a.product_id, b.product_id, a.baskets, b.baskets HAVING count(*) >= 3
"""

FREQUENT_BASKETS_SQL = """
    WITH RECURSIVE needed AS (SELECT greatest(20, ceil(count(DISTINCT order_id) / 5000)) AS baskets FROM shop_lines),
    held AS (
        SELECT order_id, [product_id] AS ids FROM shop_lines
        QUALIFY count(*) OVER (PARTITION BY product_id) >= (FROM needed)
        UNION ALL
        SELECT order_id, list_append(ids, product_id) FROM held JOIN shop_lines USING (order_id)
        WHERE product_id > ids[-1]
        QUALIFY count(*) OVER (PARTITION BY ids, product_id) >= (FROM needed)
    )
    SELECT array_to_string(ids, ',') AS product_ids, len(ids) AS set_size, count(*) AS basket_count
    FROM held GROUP BY ids
"""

# DuckDB computes edit distance in bytes, so each pair of names is first re-encoded with one byte per distinct character.
MATCH_SIMILAR_CUSTOMERS_SQL = """
    WITH accounts AS (
        SELECT customer_id, zip, birth_date,
               string_split(lower(trim(first_name, ' ') || ' ' || trim(last_name, ' ')), '') AS letters
        FROM shop_customers WHERE first_name IS NOT NULL AND last_name IS NOT NULL
    ), pairs AS MATERIALIZED (
        SELECT a.customer_id AS customer_a, b.customer_id AS customer_b, a.letters AS one, b.letters AS other,
               list_distinct(a.letters || b.letters) AS alphabet
        FROM accounts a JOIN accounts b USING (zip, birth_date) WHERE a.customer_id < b.customer_id
    )
    SELECT customer_a, customer_b,
           levenshtein(array_to_string([chr(list_position(alphabet, c)) FOR c IN one], ''),
                       array_to_string([chr(list_position(alphabet, c)) FOR c IN other], '')) AS edits
    FROM pairs WHERE edits <= 2
"""

DUPLICATE_CUSTOMER_GROUPS_SQL = """
    WITH RECURSIVE accounts AS (
        SELECT customer_id, birth_date, zip, nullif(lower(trim(COLUMNS(['email', 'first_name', 'last_name']), ' ')), '')
        FROM shop_customers
    ), links AS (
        SELECT a.customer_id AS here, b.customer_id AS there FROM accounts a JOIN accounts b USING (email)
        UNION
        SELECT a.customer_id, b.customer_id
        FROM accounts a JOIN accounts b USING (first_name, last_name, birth_date, zip)
    ), reached AS (
        SELECT customer_id, customer_id AS here FROM accounts
        UNION SELECT customer_id, there FROM reached JOIN links USING (here)
    )
    SELECT customer_id, min(here) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
"""
