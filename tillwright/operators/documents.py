"""Build nested JSON documents per customer, with orders sorted by id and each order's items sorted by product id.

Null fields are included, and an empty list of orders or items is serialized as ``null``. Documents are built bottom-up
with one aggregation per level, and each app name is escaped once rather than once per order line.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.functions.json_text import (
    json_array,
    json_number,
    json_object,
    json_string,
)
from tillwright.operators.skew import OrderedGroups, sum_preceding
from tillwright.shop import Shop


def customer_documents(shop: Shop) -> DataFrame:
    """Return (customer_id, document) with one JSON document per customer."""
    orders = _group_orders_by_customer(shop).join_texts(
        _render_orders(shop), _get_json_field, "orders"
    )
    return shop.customers.join(orders, "customer_id", "left").select(
        "customer_id", _customer_document_json()
    )


def build_customer_document_parts(shop: Shop, orders_per_part: int = 100) -> DataFrame:
    """Return (customer_id, part, document), splitting each customer's orders across numbered documents.

    A single Spark value is limited to 2 GB. Splitting allows any number of orders per customer.
    """
    numbered = _group_orders_by_customer(shop).scan(
        _render_orders(shop), before=sum_preceding(F.lit(1))
    )
    chunked = numbered.withColumn(
        "part", F.expr(f"1 + before DIV {orders_per_part}")
    ).drop("before")
    orders = OrderedGroups(["customer_id", "part"], ["order_id"]).join_texts(
        chunked, _get_json_field, "orders"
    )
    documents = shop.customers.join(orders, "customer_id", "left").select(
        "customer_id", "part", _customer_document_json()
    )
    return documents.fillna(1, "part")


def _group_orders_by_customer(shop: Shop) -> OrderedGroups:
    return OrderedGroups.of(
        shop.orders.filter("customer_id IS NOT NULL"), ["customer_id"], ["order_id"]
    )


def _render_orders(shop: Shop) -> DataFrame:
    """Return (customer_id, order_id, json) for orders with a non-null customer id."""
    apps = shop.products.select("product_id", json_string("app").alias("app_json"))
    item_json = json_object(
        {"Quantity": json_number("quantity"), "Application": F.col("app_json")}
    )
    rendered_items = shop.lines.join(apps, "product_id").select(
        "order_id", "product_id", item_json.alias("json")
    )
    items = OrderedGroups.of(shop.lines, ["order_id"], ["product_id"]).join_texts(
        rendered_items, _get_json_field, "items"
    )

    order_json = json_object(
        {
            "Order ID": json_number("order_id"),
            "Order Total": json_number("total_price"),
            "Items": json_array("items"),
        }
    )
    customer_orders = shop.orders.filter("customer_id IS NOT NULL")
    return customer_orders.join(items, "order_id", "left").select(
        "customer_id", "order_id", order_json.alias("json")
    )


def _customer_document_json() -> Column:
    fields = {
        "Customer ID": json_number("customer_id"),
        "First Name": json_string("first_name"),
        "Last Name": json_string("last_name"),
        "Orders": json_array("orders"),
    }
    return json_object(fields).alias("document")


def _get_json_field(row: Column) -> Column:
    return row["json"]
