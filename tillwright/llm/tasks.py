"""Helpers for running NumPy code on size-bounded batches inside Spark tasks."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwright.llm.arrays import slice_by_size
from tillwright.workers import ship_package_to_executors

Columns = Sequence[pa.Array | np.ndarray | list]


def whole_text(name: str = "text") -> Column:
    """Return a text column with nulls as empty strings and invalid UTF-8 bytes as replacement characters."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit(""))


def text_bytes(name: str = "text") -> Column:
    """Cast a text column to binary, treating null as empty."""
    return F.coalesce(F.col(name).cast("binary"), F.lit(b""))


def document_key() -> Column:
    """Build a join key that distinguishes documents even with duplicate or null ids. Duplicate rows share a key."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def join_deduplicated_texts(
    docs: DataFrame, key: Column, right_df: DataFrame, name: str, how: str = "inner"
) -> DataFrame:
    """Deduplicate ``docs`` by ``key`` and join to ``right_df``, which holds the key in column ``name``.

    The key is cast to that column's exact type first; an implicit cast in the join would shuffle the texts again.
    """
    return (
        docs.withColumn(name, key.cast(right_df.schema[name].dataType))
        .dropDuplicates([name])
        .join(right_df, name, how)
    )


def temp_column_name() -> str:
    """Generate a unique temporary column name."""
    return f"_{uuid.uuid4().hex}"


def with_computed_columns(
    df: DataFrame,
    compute: Callable[..., Columns],
    schema_ddl: str,
    *inputs: Column,
    portion_bytes: int = 2**20,
) -> DataFrame:
    """Add the columns declared in ``schema_ddl``, replacing existing columns with the same names.

    ``compute`` takes one Arrow array per input and returns one column per field. Each call receives about
    ``portion_bytes`` of text, or a single larger row. No other column of ``df`` is serialized to Python.
    """
    ship_package_to_executors(df.sparkSession)
    spark_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    @F.arrow_udf(spark_schema)
    def compute_udf(*arrays: pa.Array) -> pa.Array:
        row_sizes = sum(_value_sizes(array) for array in arrays)
        batches = [
            _to_record_batch(
                compute(*(array[row_slice] for array in arrays)), arrow_schema
            )
            for row_slice in slice_by_size(row_sizes, portion_bytes)
        ]
        return pa.concat_batches(batches).to_struct_array()

    result_col = temp_column_name()
    new_columns = {name: F.col(result_col)[name] for name in spark_schema.names}
    return (
        df.withColumn(result_col, compute_udf(*inputs))
        .withColumns(new_columns)
        .drop(result_col)
    )


def map_batches(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``transform`` to each partition's Arrow batches, producing rows with the schema ``schema_ddl``."""
    ship_package_to_executors(df.sparkSession)
    spark_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(spark_schema)
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in transform(batches)
        ),
        spark_schema,
    )


def map_groups(
    df: DataFrame,
    key_col: str,
    transform: Callable[[pa.RecordBatch], Columns],
    schema_ddl: str,
) -> DataFrame:
    """Group by ``key_col`` and apply ``transform`` to each group, producing rows with the schema ``schema_ddl``.

    Each group is loaded into memory, so its size must be bounded.
    """
    ship_package_to_executors(df.sparkSession)
    spark_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    def transform_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [
                _to_record_batch(
                    transform(pa.concat_batches(group.to_batches())), arrow_schema
                )
            ]
        )

    return df.groupBy(key_col).applyInArrow(transform_group, spark_schema)


def rebatch(
    batches: Iterable[pa.RecordBatch],
    get_row_sizes: Callable[[pa.RecordBatch], np.ndarray],
    max_size: int,
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches with a total size of up to ``max_size``, regardless of input batch boundaries."""
    carryover = []
    for batch in batches:
        combined = pa.concat_batches([*carryover, batch])
        output_batches = [
            combined[row_slice]
            for row_slice in slice_by_size(get_row_sizes(combined), max_size)
        ]
        yield from output_batches[:-1]
        carryover = output_batches[-1:]
    yield from carryover


def byte_lengths(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def _value_sizes(values: pa.Array) -> np.ndarray:
    is_text = values.type in (
        pa.string(),
        pa.binary(),
        pa.large_string(),
        pa.large_binary(),
    )
    return byte_lengths(values) + 1 if is_text else np.ones(len(values), np.int64)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    typed_columns = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(typed_columns, schema=schema)
