"""Spark session configuration and helpers for running independent Spark actions concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Settings that the jobs are designed around and that can be changed on a running session.
RUNTIME_DEFAULTS = {
    # Split skewed join partitions even when the join is followed by an aggregation on the same key.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # ID tables compress so well that even a few megabytes justify several tasks.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Python workers use memory outside the JVM heap, so keep Arrow batches small regardless of row width.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression costs more than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A maintenance micro-batch generates more classes than the default limit of 100, forcing recompilation every batch.
    "spark.sql.codegen.cache.maxEntries": "4000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session configured for these jobs. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("tillwright").config(
        map={**STARTUP_DEFAULTS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return apply_runtime_defaults(builder.getOrCreate())


def apply_runtime_defaults(spark: SparkSession) -> SparkSession:
    """Apply ``RUNTIME_DEFAULTS`` to a session without overriding explicitly configured settings."""
    for key, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently, so that straggler tasks don't leave the cluster idle.

    Return the results in input order. If an action fails, its exception is raised after all actions have finished.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, func: Callable[[Any], Any], items: Iterable
) -> list[Any]:
    """Apply ``func`` to each item using ``run_concurrently``."""
    return run_concurrently(spark, *(partial(func, item) for item in items))
