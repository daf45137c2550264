"""Readers for the four CSV feeds, which are loaded as numbered lines of text.

Spark's CSV reader drops blank lines and doesn't expose line positions. The loaders must account for every line and keep
the first occurrence of a duplicate, so they read (file_name, line_id, raw_line) and parse the declared fields directly.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.schemas import DATE, LONG, MONEY, TEXT, Table, declare_table
from tillwright.session import apply_runtime_defaults
from tillwright.sources.files import SharedPath
from tillwright.sources.scratch import materialize
from tillwright.sources.tables import read_table, stream_files, stream_table, table_path


@dataclass(frozen=True)
class Feed:
    """A CSV feed definition: its fields in column order, and whether each file starts with a header."""

    fields: Table
    has_header: bool

    @property
    def name(self) -> str:
        return self.fields.name

    @property
    def lines(self) -> Table:
        """The table definition for the feed's raw lines. ``line_id`` increases within each file."""
        return declare_table(self.name, [], line_id=LONG, file_name=TEXT, raw_line=TEXT)


PRODUCT_FEED = Feed(
    declare_table(
        "feed_products", ["product_id"], product_id=LONG, app=TEXT, price=MONEY
    ),
    has_header=True,
)
CUSTOMER_FEED = Feed(
    declare_table(
        "feed_customers",
        ["customer_id"],
        customer_id=LONG,
        first_name=TEXT,
        last_name=TEXT,
        email=TEXT,
        address=TEXT,
        city=TEXT,
        state=TEXT,
        zip=LONG,
        birth_date=DATE,
    ),
    has_header=True,
)
ORDER_FEED = Feed(
    declare_table("feed_orders", ["order_id"], order_id=LONG, customer_id=LONG),
    has_header=False,
)
UNIT_FEED = Feed(
    declare_table(
        "feed_units", ["order_id", "product_id"], order_id=LONG, product_id=LONG
    ),
    has_header=False,
)
FEEDS = (PRODUCT_FEED, CUSTOMER_FEED, ORDER_FEED, UNIT_FEED)


def resolve_feed_path(spark: SparkSession, data_dir: str, feed: Feed) -> str:
    """Return a feed's path in ``data_dir``: ``<name>.parquet`` (raw lines), ``<name>.csv`` or directory ``<name>``."""
    for path in (
        table_path(data_dir, feed.lines),
        f"{data_dir}/{feed.name}.csv",
        f"{data_dir}/{feed.name}",
    ):
        if SharedPath(spark, path).exists():
            return path
    raise FileNotFoundError(f"{data_dir} holds no {feed.name}.")


def fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Hash the paths, sizes and modification times of all feed files in ``data_dir`` without reading their contents."""
    paths = [resolve_feed_path(spark, data_dir, feed) for feed in FEEDS]
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    file_count, digest = files_df.selectExpr(
        "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()
    return f"{file_count}:{digest}"


def read_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's raw lines from Parquet or CSV files in ``data_dir``."""
    path = resolve_feed_path(spark, data_dir, feed)
    return (
        read_table(spark, data_dir, feed.lines)
        if path.endswith(".parquet")
        else read_csv_lines(spark, path)
    )


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw lines from a CSV file or a directory of CSV files. Large files are split across tasks.

    Here ``line_id`` is a struct of the file split's offset and a counter. It depends on how Spark splits the files
    on each read, so the result is materialized to keep the IDs stable.
    """
    line_id = F.struct(
        F.col("_metadata.file_block_start").alias("offset"),
        F.monotonically_increasing_id().alias("row"),
    )
    lines_df = apply_runtime_defaults(spark).read.text(
        path, lineSep="\n", recursiveFileLookup=True
    )
    return materialize(lines_df.select(line_id.alias("line_id"), *_raw_line_columns()))


def stream_feed(
    spark: SparkSession, data_dir: str, feed: Feed, files_per_batch: int = 0
) -> DataFrame:
    """Stream (file_name, raw_line) from a feed's Parquet or CSV files as they arrive in ``data_dir``."""
    path = resolve_feed_path(spark, data_dir, feed)
    if path.endswith(".parquet"):
        return stream_table(spark, data_dir, feed.lines, files_per_batch).drop(
            "line_id"
        )
    return stream_files(
        spark, path, files_per_batch, format="text", lineSep="\n"
    ).select(*_raw_line_columns())


def _raw_line_columns() -> list[Column]:
    return [
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value").alias("raw_line"),
    ]
