"""Compute line prices and order totals in bulk, and audit the stored values."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.functions.money import line_amount, total
from tillwright.schemas import LINES, MONEY, ORDERS
from tillwright.shop import Shop
from tillwright.sources.sieve import KeySet
from tillwright.sources.tables import conform_to_schema, apply_changes


def with_list_price(
    lines_df: DataFrame, products_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Add each line's ``list_price`` from the catalog."""
    return lines_df.join(
        products_df.select("product_id", F.col("price").alias("list_price")),
        "product_id",
        how,
    )


def effective_unit_price() -> Column:
    """Return the line's unit price, falling back to the list price if it is null."""
    return F.coalesce("unit_price", "list_price")


def _line_total_or_list_amount() -> Column:
    return F.coalesce("total_price", line_amount("list_price"))


def backfill_unit_prices(lines_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Fill null unit prices with the list price, adding the price columns if they are missing."""
    joined_df = with_list_price(conform_to_schema(lines_df, LINES), products_df)
    return joined_df.withColumn("unit_price", effective_unit_price()).select(
        LINES.columns
    )


def recompute_line_totals(lines_df: DataFrame) -> DataFrame:
    """Overwrite every line's total with its quantity times its unit price."""
    return lines_df.withColumn("total_price", line_amount("unit_price"))


def fill_missing_line_amounts(lines_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Fill null unit prices and line totals. A missing total uses the list price, not the line's unit price."""
    joined_df = with_list_price(conform_to_schema(lines_df, LINES), products_df)
    return joined_df.withColumns(
        {
            "unit_price": effective_unit_price(),
            "total_price": _line_total_or_list_amount(),
        }
    ).select(LINES.columns)


def price_new_lines(new_lines_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Price new (order_id, product_id, quantity) rows at the list price, dropping rows with an unknown product."""
    joined_df = with_list_price(new_lines_df, products_df, "inner")
    price_cols = {
        "unit_price": F.col("list_price"),
        "total_price": line_amount("list_price"),
    }
    return joined_df.withColumns(price_cols).select(LINES.columns)


def sum_lines_by_order(lines_df: DataFrame) -> DataFrame:
    """Return (order_id, total) for every order ID that has lines. The total is null if all line totals are null."""
    return lines_df.groupBy("order_id").agg(total("total_price").alias("total"))


def update_order_totals(orders_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Set each order's total to the sum of its lines. Orders without lines keep their existing total."""
    totals_df = sum_lines_by_order(lines_df).withColumn("has_lines", F.lit(True))
    updated_total = F.when(F.col("has_lines"), F.col("total")).otherwise(
        F.col("total_price")
    )
    joined_df = conform_to_schema(orders_df, ORDERS).join(totals_df, "order_id", "left")
    return joined_df.withColumn("total_price", updated_total).select(ORDERS.columns)


def reset_order_totals(orders_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Set each order's total to the sum of its lines. Orders without lines get a null total."""
    joined_df = orders_df.join(sum_lines_by_order(lines_df), "order_id", "left")
    return joined_df.selectExpr("order_id", "customer_id", "total AS total_price")


def build_sales_totals_patch(
    shop: Shop,
    order_patch_df: DataFrame,
    line_patch_df: DataFrame,
    order_state_df: DataFrame,
) -> DataFrame:
    """Build a patch with recomputed totals for orders where sales insert or delete the order or any of its lines.

    ``order_state_df`` and the result both track each order's net added lines (``gained_lines``) and its total before
    the first was added (``earlier_total``). An order with no added lines remaining reverts to that total.
    """
    affected_keys = KeySet(
        line_patch_df.select("order_id")
        .union(order_patch_df.select("order_id"))
        .distinct()
    )
    orders_df, lines_df, order_state_df = map(
        affected_keys.keep, (shop.orders, shop.lines, order_state_df)
    )
    input_dfs = [
        order_patch_df.selectExpr("order_id", "customer_id AS new_customer", "removed"),
        orders_df,
        order_state_df,
        line_patch_df.selectExpr("order_id", "IF(removed, -1, 1) AS step"),
        apply_changes(lines_df, line_patch_df, LINES, is_narrowed=True).selectExpr(
            "order_id", "total_price AS line_total"
        ),
    ]
    grouped_by_order = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), input_dfs
    ).groupBy("order_id")
    return grouped_by_order.agg(
        F.expr(
            "IF(count(removed) > 0, max(new_customer), max(customer_id)) AS customer_id"
        ),
        F.expr("coalesce(bool_or(removed), false) AS removed"),
        F.expr(
            "coalesce(max(gained_lines), 0) + coalesce(sum(step), 0) AS gained_lines"
        ),
        F.expr(
            "IF(count(gained_lines) > 0, max(earlier_total), max(total_price)) AS earlier_total"
        ),
        total("line_total").alias("total_price"),
    ).withColumn(
        "total_price", F.expr("IF(gained_lines = 0, earlier_total, total_price)")
    )


def join_orders_with_lines(shop: Shop) -> DataFrame:
    """Return line and order totals together: one row per line, including orphans, and one per order without lines.

    This is a full outer join, written as a left join plus an anti join because Spark can't split a skewed full join.
    """
    orders_df = shop.orders.withColumnRenamed("total_price", "order_total")
    lines_df = shop.lines.withColumnRenamed("total_price", "line_total")
    empty_orders_df = orders_df.join(
        lines_df.select("order_id").distinct(), "order_id", "left_anti"
    )
    return (
        lines_df.join(orders_df, "order_id", "left")
        .unionByName(empty_orders_df, allowMissingColumns=True)
        .select(
            "order_id",
            "product_id",
            "customer_id",
            "quantity",
            "unit_price",
            "line_total",
            "order_total",
        )
    )


def compute_line_list_amounts(shop: Shop) -> DataFrame:
    """Return each line of a known product with its amount at the current list price and a ``needs_pricing`` flag."""
    return with_list_price(shop.lines, shop.products, "inner").select(
        "order_id",
        "product_id",
        "quantity",
        "list_price",
        line_amount("list_price").alias("list_amount"),
        F.expr("unit_price IS NULL OR total_price IS NULL").alias("needs_pricing"),
    )


def audit_stored_totals(shop: Shop) -> DataFrame:
    """Return orders whose total isn't the sum of their lines, or with a line whose total isn't price * quantity."""
    line_stats_df = shop.lines.groupBy("order_id").agg(
        total("total_price").alias("lines_total"),
        F.count("*").alias("line_count"),
        F.expr("count_if(total_price IS DISTINCT FROM unit_price * quantity)").alias(
            "bad_line_count"
        ),
    )
    # A zero total is valid for an order whose last line was deleted.
    total_ok = F.expr(
        "stored_total <=> lines_total OR (line_count = 0 AND stored_total <=> 0)"
    )
    return (
        shop.orders.selectExpr("order_id", "total_price AS stored_total")
        .join(line_stats_df, "order_id", "left")
        .fillna(0, ["line_count", "bad_line_count"])
        .withColumn("total_ok", total_ok)
        .filter("NOT total_ok OR bad_line_count > 0")
    )


def compare_totals_methods(shop: Shop) -> DataFrame:
    """Return orders whose total differs between a full recompute and filling only the missing amounts."""
    totals_df = (
        with_list_price(shop.lines, shop.products)
        .groupBy("order_id")
        .agg(
            total(line_amount(effective_unit_price())).alias("recomputed"),
            total(_line_total_or_list_amount()).alias("filled_total"),
        )
        .withColumn("has_lines", F.lit(True))
    )
    return (
        shop.orders.join(totals_df, "order_id", "left")
        .selectExpr(
            "order_id",
            "IF(has_lines, recomputed, total_price) AS recomputed_total",
            "filled_total",
        )
        .filter("recomputed_total IS DISTINCT FROM filled_total")
        .withColumn("difference", F.expr("recomputed_total - filled_total").cast(MONEY))
    )


def compute_repricing_impact(shop: Shop) -> DataFrame:
    """Compute how each product's booked amount would change if its priced lines were repriced at the list price."""
    # Pre-aggregate by product and unit price, so the catalog join handles one row per price rather than per line.
    sales_by_price_df = (
        shop.lines.filter("quantity IS NOT NULL AND unit_price IS NOT NULL")
        .groupBy("product_id", "unit_price")
        .agg(F.count("*").alias("lines"), F.sum("quantity").alias("quantity"))
    )
    return (
        with_list_price(sales_by_price_df, shop.products, "inner")
        .filter("unit_price <> list_price")
        .groupBy("product_id", "list_price")
        .agg(
            F.sum("lines").alias("line_count"),
            total(line_amount("unit_price")).alias("booked_amount"),
            total(line_amount("list_price")).alias("repriced_amount"),
        )
        .withColumn("difference", F.expr("repriced_amount - booked_amount").cast(MONEY))
    )
