"""Exact and approximate sales aggregates by product, customer and location.

A line's amount is its quantity times its unit price, falling back to the list price for unpriced lines. Stored totals
are not used, so the results are correct whether or not a totals job has run.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwright.functions.money import line_amount, total, zero_money
from tillwright.operators.reports import get_purchases
from tillwright.operators.skew import join_summary, get_shuffle_partitions
from tillwright.operators.totals import effective_unit_price, with_list_price
from tillwright.schemas import MONEY
from tillwright.shop import Shop
from tillwright.sources.scratch import materialize


def compute_order_values(shop: Shop) -> DataFrame:
    """Return (order_id, customer_id, value) for every order. The value is null if no line has an amount."""
    order_values_df = (
        with_list_price(shop.lines, shop.products)
        .groupBy("order_id")
        .agg(total(line_amount(effective_unit_price())).alias("value"))
    )
    return shop.orders.select("order_id", "customer_id").join(
        order_values_df, "order_id", "left"
    )


def _get_customer_locations(shop: Shop) -> DataFrame:
    return shop.customers.join(shop.zips, "zip").select(
        "customer_id", "state", "city", "zip"
    )


def summarize_product_sales(shop: Shop) -> DataFrame:
    """Return the order count, distinct buyer count, units and revenue per product, with zeros for unsold products."""
    # Sum unpriced units separately, so the catalog is joined per product rather than per line.
    sales_df = shop.lines.groupBy("product_id").agg(
        F.count("*").alias("order_count"),
        F.sum("quantity").alias("units"),
        total(line_amount("unit_price")).alias("booked"),
        F.expr("sum(quantity) FILTER (WHERE unit_price IS NULL)").alias(
            "unpriced_units"
        ),
    )
    buyer_counts_df = (
        get_purchases(shop)
        .groupBy("product_id")
        .agg(F.count_distinct("customer_id").alias("buyer_count"))
    )
    revenue = F.coalesce("booked", zero_money()) + F.coalesce(
        F.col("price") * F.col("unpriced_units"), zero_money()
    )
    return (
        shop.products.join(sales_df, "product_id", "left")
        .join(buyer_counts_df, "product_id", "left")
        .select(
            "product_id",
            "app",
            "order_count",
            "buyer_count",
            "units",
            revenue.cast(MONEY).alias("revenue"),
        )
        .fillna(0, ["order_count", "buyer_count", "units"])
    )


def summarize_customer_spend(shop: Shop) -> DataFrame:
    """Return the order count, distinct product count, total spend and largest order value for every customer."""
    order_stats_df = (
        compute_order_values(shop)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("order_count"),
            total("value").alias("spend"),
            F.max("value").alias("largest_order"),
        )
    )
    product_counts_df = (
        get_purchases(shop)
        .groupBy("customer_id")
        .agg(F.count_distinct("product_id").alias("product_count"))
    )
    return (
        shop.customers.join(order_stats_df, "customer_id", "left")
        .join(product_counts_df, "customer_id", "left")
        .select("customer_id", "order_count", "product_count", "spend", "largest_order")
        .fillna(0, ["order_count", "product_count", "spend"])
    )


def rollup_revenue_by_location(shop: Shop) -> DataFrame:
    """Roll up orders and revenue at each ``grain``: zip, city, state and all. Unknown locations group under nulls."""
    customer_totals_df = (
        compute_order_values(shop)
        .groupBy("customer_id")
        .agg(F.count("*").alias("orders"), total("value").alias("value"))
    )
    rollup_df = (
        customer_totals_df.join(_get_customer_locations(shop), "customer_id", "left")
        .rollup("state", "city", "zip")
        .agg(
            F.expr(
                "elt(1 + bit_count(grouping_id()), 'zip', 'city', 'state', 'all')"
            ).alias("grain"),
            F.sum("orders").alias("orders"),
            total("value").alias("value"),
        )
    )
    # A rollup of empty input has no grand total row, so union in a zero row to guarantee one.
    zero_total_df = rollup_df.sparkSession.sql("SELECT 'all' AS grain, 0L AS orders")
    return (
        rollup_df.unionByName(zero_total_df, allowMissingColumns=True)
        .groupBy("grain", "state", "city", "zip")
        .agg(
            F.sum("orders").alias("order_count"),
            F.coalesce(total("value"), zero_money()).alias("revenue"),
        )
    )


def rank_top_products_by_state(shop: Shop, top_n: int = 10) -> DataFrame:
    """Return the top products by units sold in each state, breaking ties by lowest product ID.

    Spark limits each task's rows to the ``top_n`` per state before the last shuffle, so large states don't cause skew.
    """
    orders_df = shop.orders.join(
        _get_customer_locations(shop).filter("state IS NOT NULL"), "customer_id"
    )
    rank = F.row_number().over(
        Window.partitionBy("state").orderBy(F.desc("units"), "product_id")
    )
    return (
        shop.lines.filter("quantity IS NOT NULL")
        .join(orders_df.select("order_id", "state"), "order_id")
        .groupBy("state", "product_id")
        .agg(F.sum("quantity").alias("units"))
        .join(shop.products, "product_id")
        .withColumn("place", rank)
        .filter(F.col("place") <= top_n)
        .selectExpr("state", "bigint(place) AS place", "product_id", "app", "units")
    )


def approx_buyers_per_product(shop: Shop) -> DataFrame:
    """Count lines and estimate distinct buyers per product with a HyperLogLog sketch (up to 8 KB, about 1% error)."""
    sketch = F.hll_sketch_agg("customer_id", 13)
    sales_df = (
        shop.lines.join(shop.orders, "order_id", "left")
        .groupBy("product_id")
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_estimate(sketch).alias("buyer_estimate"),
        )
    )
    return (
        shop.products.select("product_id")
        .join(sales_df, "product_id", "left")
        .fillna(0)
    )


def approx_order_value_quantiles(shop: Shop, accuracy: int = 2000) -> DataFrame:
    """Estimate the p50, p90 and p99 order value per state, with a relative rank error of at most ``1 / accuracy``.

    The sketch uses doubles, which can't represent every amount, so estimates are joined back to exact order values.
    """
    orders_df = (
        compute_order_values(shop)
        .filter("value IS NOT NULL")
        .join(_get_customer_locations(shop), "customer_id", "left")
    )
    values_df = materialize(
        orders_df.selectExpr("state", "value", "double(value) AS rough")
    )
    quantiles_df = values_df.groupBy("state").agg(
        F.count("*").alias("order_count"),
        F.percentile_approx("rough", [0.5, 0.9, 0.99], accuracy).alias("at"),
    )
    estimates_df = quantiles_df.selectExpr(
        "state", "order_count", "posexplode(at) AS (nth, rough)"
    )
    quantile_cols = [
        F.min(F.when(F.col("nth") == i, F.col("value"))).alias(name)
        for i, name in enumerate(["p50", "p90", "p99"])
    ]
    return (
        join_summary(values_df, estimates_df, ["state", "rough"], "inner")
        .groupBy("state", "order_count")
        .agg(*quantile_cols)
    )


def find_best_sellers(lines_df: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find the products that appear on at least ``min_share`` of all lines, without grouping by every product.

    A fixed-size frequent-items sketch yields a few hundred candidates, including every product that qualifies. A second
    scan counts only those candidates, so ``line_estimate`` is in fact exact.
    """
    product_ids_df = lines_df.select("product_id")
    # Coalesce first, since fewer partitions mean fewer sketches to merge.
    frequent_items_df = product_ids_df.coalesce(
        get_shuffle_partitions(product_ids_df.sparkSession)
    ).freqItems(["product_id"], 0.8 * min_share)
    candidates_sql = (
        ", ".join(f"{product_id}L" for product_id in frequent_items_df.first()[0])
        or "NULL"
    )
    return (
        product_ids_df.filter(f"product_id IN ({candidates_sql})")
        .groupBy("product_id")
        .agg(F.count("*").alias("line_estimate"))
        .filter(f"line_estimate >= {min_share}BD * {product_ids_df.count()}")
    )
