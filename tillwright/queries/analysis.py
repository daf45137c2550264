"""Queries for sales metrics, market basket analysis and duplicate account detection."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from tillwright.operators import baskets, identity, summaries
from tillwright.sources.warehouse import open_shop


def product_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count, buyer count, units and revenue for each product."""
    return summaries.summarize_product_sales(open_shop(spark, data_dir))


def customer_spend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count, distinct product count, spend and largest order value for each customer."""
    return summaries.summarize_customer_spend(open_shop(spark, data_dir))


def revenue_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up order counts and revenue by zip, city and state, with a grand total."""
    return summaries.rollup_revenue_by_location(open_shop(spark, data_dir))


def top_products_by_state(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the top ``places`` products by units sold in each state."""
    return summaries.rank_top_products_by_state(open_shop(spark, data_dir), places)


def approx_buyers_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct buyer count per product, to detect buyer lists that are growing too large."""
    return summaries.approx_buyers_per_product(open_shop(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value in each state."""
    return summaries.approx_order_value_quantiles(open_shop(spark, data_dir))


def approx_best_sellers(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Find the heavy hitters: products estimated to account for at least ``share`` of all order lines."""
    return summaries.find_best_sellers(open_shop(spark, data_dir).lines, share)


def products_bought_together(
    spark: SparkSession, data_dir: str, min_baskets: int = 3
) -> DataFrame:
    """Return the product pairs that frequently co-occur in orders, with their lift."""
    return baskets.find_frequent_pairs(open_shop(spark, data_dir).lines, min_baskets)


def frequent_baskets(
    spark: SparkSession,
    data_dir: str,
    min_baskets: int = 20,
    min_share: Fraction = Fraction(1, 5000),
) -> DataFrame:
    """Find frequent itemsets of any size, as candidates for product bundles."""
    return baskets.find_frequent_itemsets(
        open_shop(spark, data_dir).lines, min_baskets, min_share
    )


def match_similar_customers(
    spark: SparkSession, data_dir: str, edits: int = 2
) -> DataFrame:
    """Find likely duplicate account pairs by fuzzy matching names, up to an edit distance of ``edits``."""
    return identity.find_similar_customers(open_shop(spark, data_dir).customers, edits)


def duplicate_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all accounts into connected components, linked by matching emails or personal details."""
    return identity.find_duplicate_groups(open_shop(spark, data_dir).customers)
