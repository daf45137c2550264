"""Intermediate results, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillwright.sources.files import TemporaryFolder

# Optional environment variable that sets the scratch directory in local mode.
LOCAL_SCRATCH = "TILLWRIGHT_LOCAL_SCRATCH"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty directory that is accessible to all executors and deleted when the application exits."""
    return TemporaryFolder(spark, _get_checkpoint_root(spark)).absolute()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialized in this context on exit, so that they don't accumulate in streaming jobs."""
    temp_dir = TemporaryFolder(spark, _get_checkpoint_root(spark))
    token = _scope_folder.set(temp_dir.absolute())
    try:
        yield
    finally:
        _scope_folder.reset(token)
        temp_dir.discard()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back, so that it is computed only once.

    This truncates lineage like ``checkpoint()``, but also gives the optimizer accurate size statistics. A small
    result is then broadcast, which avoids shuffling the large side of a join.
    """
    spark = rows.sparkSession
    path = f"{_scope_folder.get() or create_scratch_folder(spark)}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not (sc.master == "local" or sc.master.startswith("local[")):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return os.environ.get(LOCAL_SCRATCH) or spark.conf.get("spark.sql.warehouse.dir")
