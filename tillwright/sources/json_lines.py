"""Read and write customer documents in JSON Lines format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.schemas import LONG


def write_documents(documents_df: DataFrame, export_dir: str) -> None:
    """Write the ``document`` column as one file per task. Fail if ``export_dir`` already exists."""
    documents_df.select("document").write.mode("errorifexists").text(export_dir)


def read_documents(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read an export as (customer_id, document). The ID is always the first field, so no JSON parsing is needed."""
    document = F.col("value")
    customer_id = F.substring_index(F.substring_index(document, ",", 1), ":", -1).cast(
        LONG
    )
    return spark.read.text(export_dir).select(
        customer_id.alias("customer_id"), document.alias("document")
    )
