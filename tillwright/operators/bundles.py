"""Compact shuffles for large numbers of narrow rows.

Spark shuffles row by row, and even compressed, a row of two ids takes about ten bytes. To reduce shuffle size, each
task serializes its rows for a bucket (``_slice``) into a *bundle*, a single Parquet-encoded binary value. Spark groups
the bundles by bucket, and the receiving task deserializes them.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwright.operators.skew import build_hot_key_predicate, sample_for_hot_keys
from tillwright.schemas import INT, LONG
from tillwright.workers import ship_package_to_executors

# Bytes of input that a task buffers before serializing them into bundles.
_BYTES_AT_ONCE = 2**25
# With more buckets than this, a bundle has too few rows to amortize its Parquet metadata.
MOST_SLICES = 5000
# Ids that differ only in this many low bits share a bucket, since their small deltas encode compactly.
_NEIGHBOUR_BITS = 8


def hash_bucket(num_buckets: int, *columns: Column | str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(num_buckets)).cast(INT)


def bucket_and_index(num_buckets: int, key: str) -> tuple[Column, Column]:
    """Return an id's bucket and an index that is unique within that bucket.

    Each block of ``num_buckets`` consecutive ids is assigned round-robin from a hashed starting bucket, and the block
    number is the index. The deltas between ids in a bucket grow with the bucket count, but index deltas stay small.
    """
    block = F.expr(
        f"bigint({key}) DIV {num_buckets} - int(bigint({key}) % {num_buckets} < 0)"
    )
    offset = F.expr(f"nvl(bigint({key}) % {num_buckets}, 0)")
    return (
        F.pmod(hash_bucket(num_buckets, block) + offset, F.lit(num_buckets)).cast(INT),
        block,
    )


def bundled(rows: DataFrame, key: str) -> DataFrame:
    """Serialize ``rows`` by their ``_slice`` column into (_slice, bundle). ``key`` must name a non-null id column."""
    ship_package_to_executors(rows.sparkSession)

    def bundle_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= _BYTES_AT_ONCE:
                yield _serialize_bundles(pa.concat_batches(buffer), key)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield _serialize_bundles(pa.concat_batches(buffer), key)

    return rows.mapInArrow(bundle_partition, "_slice int, bundle binary")


def _serialize_bundles(rows: pa.RecordBatch, key: str) -> pa.RecordBatch:
    row_buckets = rows["_slice"].to_numpy()
    sorted_rows = pa.table(
        rows.drop_columns("_slice").take(
            np.lexsort((rows[key].to_numpy(), row_buckets))
        )
    )
    bucket_ids, counts = np.unique(row_buckets, return_counts=True)
    bundles = [
        _to_parquet_bytes(sorted_rows[end - count : end], key)
        for end, count in zip(counts.cumsum(), counts)
    ]
    return pa.record_batch(
        {
            "_slice": pa.array(bucket_ids, pa.int32()),
            "bundle": pa.array(bundles, pa.binary()),
        }
    )


def _to_parquet_bytes(rows: pa.Table, key: str) -> bytes:
    encodings = {
        field.name: "BYTE_STREAM_SPLIT"
        for field in rows.schema
        if field.type == pa.int64()
    }
    sink = pa.BufferOutputStream()
    pq.write_table(
        rows,
        sink,
        compression="zstd",
        column_encoding=encodings | {key: "DELTA_BINARY_PACKED"},
        use_dictionary=False,
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()


def deserialize_bundles(bundles: pa.Table) -> pa.Table:
    """Deserialize one or more bundles into a single Arrow table. Runs inside a task."""
    files = (
        pq.ParquetFile(pa.BufferReader(bundle.as_buffer()))
        for bundle in bundles["bundle"]
    )
    return pa.concat_tables(
        file.read(use_threads=False) for file in files
    ).combine_chunks()


def join_to_parents(
    rows: DataFrame, parents: DataFrame, key: str, num_buckets: int
) -> DataFrame:
    """Inner join ``rows`` to ``parents`` on the id column ``key``, then drop it. Both sides are shuffled as bundles.

    Rows with hot keys are salted across all buckets, and their parents are replicated to every bucket.
    """
    rows, parents = (
        side.withColumn(key, F.col(key).cast(LONG)).dropna(subset=key)
        for side in (rows, parents)
    )
    output_schema = StructType(
        [*rows.drop(key).schema, *parents.drop(key).schema]
    ).toNullable()
    arrow_schema = to_arrow_schema(output_schema)

    key_prefix = F.shiftright(key, _NEIGHBOUR_BITS)
    row_bucket = parent_bucket = base_bucket = hash_bucket(num_buckets, key_prefix)
    if (
        is_hot := build_hot_key_predicate(sample_for_hot_keys(rows), [key_prefix])
    ) is not None:
        row_bucket = F.when(is_hot, hash_bucket(num_buckets, *rows.columns)).otherwise(
            base_bucket
        )
        parent_bucket = F.explode(
            F.when(is_hot, F.sequence(F.lit(0), F.lit(num_buckets - 1))).otherwise(
                F.array(base_bucket)
            )
        )

    def join_bucket(row_bundles: pa.Table, parent_bundles: pa.Table) -> pa.Table:
        if not (row_bundles.num_rows and parent_bundles.num_rows):
            return arrow_schema.empty_table()
        return (
            deserialize_bundles(row_bundles)
            .join(
                deserialize_bundles(parent_bundles),
                key,
                join_type="inner",
                use_threads=False,
            )
            .select(arrow_schema.names)
        )

    left = bundled(rows.withColumn("_slice", row_bucket), key).groupBy("_slice")
    right = bundled(parents.withColumn("_slice", parent_bucket), key).groupBy("_slice")
    return left.cogroup(right).applyInArrow(join_bucket, output_schema)
