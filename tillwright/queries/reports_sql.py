"""DuckDB SQL equivalents of the queries in ``reports``.

The functions take a table name prefix, so they can also be run against loaded and changed tables.
"""


def buyer_names_sql(prefix: str) -> str:
    """Build SQL for (product_id, name, place): each product's distinct buyer display names and their sort keys."""
    return f"""
        SELECT product_id, first_name || ' ' || last_name AS name, min([last_name, first_name]) AS place
        FROM {prefix}lines JOIN {prefix}orders USING (order_id) JOIN {prefix}customers USING (customer_id)
             JOIN {prefix}products USING (product_id)
        WHERE first_name IS NOT NULL AND last_name IS NOT NULL
        GROUP BY ALL
    """


def buyer_report_sql(prefix: str) -> str:
    return f"""
        SELECT app, product_id, string_agg(name, ',' ORDER BY place) AS customers
        FROM {prefix}products LEFT JOIN ({buyer_names_sql(prefix)}) USING (product_id)
        GROUP BY ALL
    """


def word_index_sql(prefix: str) -> str:
    return rf"""
        SELECT token, product_id, count(*) AS occurrences
        FROM (SELECT product_id, unnest(regexp_extract_all(lower(name), '[\pL\pN_]+')) AS token
              FROM ({buyer_names_sql(prefix)}))
        GROUP BY ALL
    """


def documents_sql(prefix: str) -> str:
    return (
        f"SELECT customer_id, document FROM ({_document_parts_sql(prefix, part='1')})"
    )


def _document_parts_sql(prefix: str, part: str) -> str:
    def to_json_string(column: str) -> str:
        return f"coalesce(to_json({column})::VARCHAR, 'null')"

    def to_json_number(column: str) -> str:
        return f"coalesce({column}::VARCHAR, 'null')"

    items_sql = f"""
        SELECT order_id,
               string_agg('{{"Quantity":' || {to_json_number("quantity")} || ',"Application":' || {to_json_string("app")} || '}}',
                          ',' ORDER BY product_id) AS items
        FROM {prefix}lines JOIN {prefix}products USING (product_id) GROUP BY ALL
    """
    orders_sql = f"""
        SELECT customer_id, part,
               string_agg('{{"Order ID":' || order_id || ',"Order Total":' || {to_json_number("total_price")}
                          || ',"Items":' || coalesce('[' || items || ']', 'null') || '}}',
                          ',' ORDER BY order_id) AS placed
        FROM (SELECT *, {part} AS part FROM {prefix}orders) LEFT JOIN ({items_sql}) USING (order_id) GROUP BY ALL
    """
    return f"""
        SELECT customer_id, coalesce(part, 1) AS part,
               '{{"Customer ID":' || customer_id || ',"First Name":' || {to_json_string("first_name")}
               || ',"Last Name":' || {to_json_string("last_name")}
               || ',"Orders":' || coalesce('[' || placed || ']', 'null') || '}}' AS document
        FROM {prefix}customers LEFT JOIN ({orders_sql}) USING (customer_id)
    """


_CUSTOMERS_TO_PRODUCTS = """
    shop_customers LEFT JOIN shop_orders USING (customer_id) LEFT JOIN shop_lines USING (order_id)
    LEFT JOIN shop_products USING (product_id)
"""

PRODUCT_CUSTOMERS_SQL = buyer_report_sql("shop_")

PRODUCT_CUSTOMERS_FOR_CHOSEN_SQL = f"""
    SELECT * FROM ({PRODUCT_CUSTOMERS_SQL})
    WHERE product_id IN (SELECT product_id FROM change_log WHERE entity = 'product')
"""

PRODUCT_CUSTOMER_PAGES_SQL = f"""
    SELECT product_id, page, string_agg(name, ',' ORDER BY place) AS customers
    FROM (SELECT *, (row_number() OVER (PARTITION BY product_id ORDER BY place) + 999) // 1000 AS page
          FROM ({buyer_names_sql("shop_")}))
    GROUP BY ALL
"""

PRODUCT_BUYER_NAMES_SQL = """
    SELECT product_id, last_name, first_name,
           count(DISTINCT customer_id) AS customer_count, count(DISTINCT order_id) AS order_count
    FROM shop_lines JOIN shop_orders USING (order_id) JOIN shop_customers USING (customer_id)
         JOIN shop_products USING (product_id)
    WHERE first_name IS NOT NULL AND last_name IS NOT NULL
    GROUP BY ALL
"""

CUSTOMER_PRODUCTS_SQL = f"""
    SELECT last_name, first_name, string_agg(DISTINCT app, ',' ORDER BY app) AS apps
    FROM {_CUSTOMERS_TO_PRODUCTS}
    GROUP BY ALL
    ORDER BY last_name NULLS FIRST, first_name NULLS FIRST
"""

CUSTOMER_PRODUCTS_IGNORE_CASE_SQL = f"""
    WITH spellings AS (
        SELECT lower(last_name) AS last_key, lower(first_name) AS first_key, lower(app) AS app_key, min(app) AS shown
        FROM {_CUSTOMERS_TO_PRODUCTS} GROUP BY ALL
    ), lists AS (
        SELECT last_key, first_key, string_agg(shown, ',' ORDER BY app_key) AS apps FROM spellings GROUP BY ALL
    )
    SELECT min(last_name) AS last_name, min(first_name) AS first_name, count(*) AS customer_count, apps
    FROM shop_customers c
    JOIN lists ON lower(c.last_name) IS NOT DISTINCT FROM last_key
              AND lower(c.first_name) IS NOT DISTINCT FROM first_key
    GROUP BY last_key, first_key, apps
"""

CUSTOMER_DIRECTORY_SQL = """
    SELECT last_name, first_name, email, address, city, state, zip FROM shop_customers JOIN shop_zips USING (zip)
"""

ORDER_LINE_DETAIL_SQL = """
    SELECT customer_id, first_name, last_name, order_id, o.total_price, quantity, app
    FROM shop_lines JOIN shop_products USING (product_id) JOIN shop_orders o USING (order_id)
         JOIN shop_customers USING (customer_id)
"""

CUSTOMER_PURCHASE_LINKS_SQL = f"SELECT customer_id, order_id, product_id, quantity, app FROM {_CUSTOMERS_TO_PRODUCTS}"

PRODUCT_PURCHASE_LINKS_SQL = """
    SELECT product_id, app, order_id, c.customer_id, first_name, last_name
    FROM shop_products LEFT JOIN shop_lines USING (product_id) LEFT JOIN shop_orders o USING (order_id)
         LEFT JOIN shop_customers c ON c.customer_id = o.customer_id
"""

NAMESAKE_CUSTOMERS_SQL = """
    WITH bought AS (
        SELECT last_name, first_name, customer_id, product_id,
               count(DISTINCT customer_id) OVER (PARTITION BY last_name, first_name, product_id) AS buyers
        FROM shop_customers LEFT JOIN shop_orders USING (customer_id) LEFT JOIN shop_lines USING (order_id)
    )
    SELECT last_name, first_name, count(DISTINCT customer_id) AS customer_count, min(customer_id) AS first_customer_id,
           count(DISTINCT customer_id) FILTER (product_id IS NOT NULL) AS buyer_count,
           count(DISTINCT product_id) FILTER (buyers > 1) AS shared_product_count
    FROM bought GROUP BY ALL HAVING customer_count > 1
"""

VIEW_CONTENTS = " UNION ALL ".join(
    f"""SELECT '{view_name}' AS view_name, count(*) AS row_count, count({metric_expr}) AS filled_count,
               coalesce(sum({metric_expr}), 0)::DECIMAL(38,2) AS filled_sum FROM ({view_sql})"""
    for view_name, metric_expr, view_sql in [
        ("v_customers", "length(email)", CUSTOMER_DIRECTORY_SQL),
        ("v_customer_products", "length(apps)", CUSTOMER_PRODUCTS_SQL),
        ("v_product_customers", "length(customers)", PRODUCT_CUSTOMERS_SQL),
        ("v_order_line_detail", "total_price", ORDER_LINE_DETAIL_SQL),
        (
            "v_order_totals",
            "total",
            "SELECT sum(total_price) AS total FROM shop_lines GROUP BY order_id",
        ),
    ]
)

REGISTER_REPORT_VIEWS_SQL = f"SELECT * EXCLUDE (filled_sum) FROM ({VIEW_CONTENTS})"

EXPORT_CUSTOMER_DOCUMENTS_SQL = documents_sql("shop_")

CUSTOMER_DOCUMENT_PARTS_SQL = _document_parts_sql(
    "shop_",
    part="(row_number() OVER (PARTITION BY customer_id ORDER BY order_id) + 99) // 100",
)

BUYER_TOKENS_SQL = word_index_sql("shop_")

SEARCH_BUYERS_ANY_SQL = f"""
    SELECT product_id, app, count(*) AS matched_words, sum(occurrences)::BIGINT AS score
    FROM ({BUYER_TOKENS_SQL}) JOIN shop_products USING (product_id)
    WHERE token IN ('ilvena', 'dravock', 'ørvesk')
    GROUP BY ALL
"""

SEARCH_BUYERS_ALL_SQL = f"SELECT product_id, app, score FROM ({SEARCH_BUYERS_ANY_SQL}) WHERE matched_words = 3"

FIND_PRODUCTS_BY_NAME_SQL = "SELECT * FROM shop_products WHERE app = 'Velmora Notes'"

FIND_PRODUCTS_BY_PREFIX_SQL = (
    "SELECT * FROM shop_products WHERE starts_with(app, 'Velmora')"
)
