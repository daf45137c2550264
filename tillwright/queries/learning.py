"""Machine learning on sales data: product recommendations, customer segmentation and order anomaly detection."""

from pyspark.sql import DataFrame, SparkSession

from tillwright.plans import learning
from tillwright.plans.outputs import (
    CUSTOMER_SEGMENTS,
    ORDERS_TO_REVIEW,
    RECOMMENDATIONS,
    UNUSUAL_ORDERS,
)
from tillwright.schemas import ENTITIES, LINES, ORDERS, PRODUCTS, REVIEW_LINES
from tillwright.sources.tables import read_table
from tillwright.sources.warehouse import Warehouse


def recommend_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recommend ten products each customer hasn't bought. Also save the model and its hit rate."""
    warehouse = Warehouse(spark, output_dir).adopt(data_dir, *ENTITIES.values())
    return learning.recommend_products(warehouse).read(RECOMMENDATIONS)


def customer_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster customers with at least one order into five segments."""
    warehouse = Warehouse(spark, output_dir).adopt(data_dir, *ENTITIES.values())
    return learning.segment_customers(warehouse).read(CUSTOMER_SEGMENTS)


def flag_unusual_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return orders with anomalous quantities, prices, size or product mix, each with a score and reasons."""
    warehouse = Warehouse(spark, output_dir).adopt(data_dir, PRODUCTS, ORDERS, LINES)
    return learning.flag_unusual_orders(warehouse).read(UNUSUAL_ORDERS)


def review_new_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the anomalous orders among those pending review, using stored orders as the baseline."""
    warehouse = Warehouse(spark, output_dir).adopt(data_dir, PRODUCTS, LINES)
    return learning.review_new_orders(
        warehouse, read_table(spark, data_dir, REVIEW_LINES)
    ).read(ORDERS_TO_REVIEW)
