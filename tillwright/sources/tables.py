"""Batch and streaming access to Parquet tables with declared schemas."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillwright.schemas import Table
from tillwright.session import apply_runtime_defaults
from tillwright.shop import Shop
from tillwright.sources.files import SharedPath
from tillwright.sources.sieve import KeySet


def table_path(data_dir: str, table: Table) -> str:
    return f"{data_dir}/{table.name}.parquet"


def read_parquet(spark: SparkSession, table: Table, *paths: str) -> DataFrame:
    """Read Parquet files or directories using the schema of ``table``. Columns missing from the files are null."""
    return apply_runtime_defaults(spark).read.schema(table.schema).parquet(*paths)


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read ``<data_dir>/<table name>.parquet``, which can be a single file or a directory."""
    return read_parquet(spark, table, table_path(data_dir, table))


def read_shop_tables(spark: SparkSession, data_dir: str) -> Shop:
    """Return a shop that lazily reads its tables from ``data_dir``."""
    return Shop(lambda table: read_table(spark, data_dir, table))


def stream_table(
    spark: SparkSession, data_dir: str, table: Table, files_per_batch: int = 0
) -> DataFrame:
    """Read ``<data_dir>/<table name>.parquet`` as a stream."""
    return stream_parquet(spark, table, table_path(data_dir, table), files_per_batch)


def stream_parquet(
    spark: SparkSession, table: Table, path: str, files_per_batch: int = 0
) -> DataFrame:
    """Stream Parquet files from a directory using the schema of ``table``."""
    return stream_files(
        spark, path, files_per_batch, format="parquet", schema=table.schema
    )


def stream_files(
    spark: SparkSession, path: str, files_per_batch: int = 0, **options
) -> DataFrame:
    """Stream a directory, up to ``files_per_batch`` files per batch (0 for no limit). A single file is one batch."""
    if files_per_batch:
        options["maxFilesPerTrigger"] = files_per_batch
    if SharedPath(spark, path).is_file():
        # The file source only accepts directories and globs, so use a glob that matches only this file.
        path = f"{path[:-1]}[{path[-1]}]"
    return apply_runtime_defaults(spark).readStream.load(path, **options)


def create_dataframe(
    spark: SparkSession, table: Table, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Create a small DataFrame with the schema of ``table`` from sequences or mappings. Omitted columns are null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(table.columns, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(table.schema)), table.schema
    )


def conform_to_schema(df: DataFrame, table: Table, *extra_columns: str) -> DataFrame:
    """Cast and reorder the columns of ``df`` to match the table's schema, then append ``extra_columns`` unchanged.

    Declared columns missing from ``df`` are added as nulls, and any other undeclared columns are dropped.
    """
    existing_columns = set(df.columns)
    cast_exprs = [
        f"CAST({field.name if field.name in existing_columns else 'NULL'} AS {field.dataType.simpleString()}) AS {field.name}"
        for field in table.schema
    ]
    return df.selectExpr(*cast_exprs, *extra_columns)


def partition_by_range(df: DataFrame, table: Table) -> DataFrame:
    """Range-partition and sort ``df`` by the table's sort order, so that lookups can skip unrelated files."""
    return df.repartitionByRange(*table.sort_order).sortWithinPartitions(
        *table.sort_order
    )


def apply_changes(
    df: DataFrame, patch_df: DataFrame, table: Table, is_narrowed: bool = False
) -> DataFrame:
    """Upsert ``patch_df`` into ``df`` by primary key, deleting the rows that it flags as ``removed``.

    Set ``is_narrowed`` if ``df`` is already prefiltered to rows relevant to the patch, to skip a redundant Bloom filter.
    """
    keys_df = patch_df.select(*table.key)
    unchanged_df = (
        df.join(keys_df, keys_df.columns, "left_anti")
        if is_narrowed
        else KeySet(keys_df, is_stored=True).drop(df)
    )
    return unchanged_df.select(table.columns).union(
        conform_to_schema(patch_df.where("NOT removed"), table)
    )
