"""Spark session creation and configuration."""

import os
from collections.abc import Callable
from contextvars import copy_context
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_JOB_DEFAULTS = {
    # Split skewed join partitions even if this introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Generated code for 70-column rows can exceed the JVM's method size limit for JIT compilation.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Use the standard timestamp encoding, which other engines also read as an instant.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Advert rows are mostly text, which zstd compresses much better than Snappy.
    "spark.sql.parquet.compression.codec": "zstd",
    # Write partitions concurrently, since sorting wide rows by partition spills to disk.
    "spark.sql.maxConcurrentOutputFileWriters": "64",
}

# Whole-stage codegen for wide rows is slightly faster once compiled, but local runs are usually
# too short to benefit.
_SHORT_RUN_DEFAULTS = {"spark.sql.codegen.maxFields": "50"}

_LOCAL_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Reduce per-stage startup overhead, which dominates local runs with many small stages.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.buffer.pageSize": "2m",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def prepare_session(spark: SparkSession) -> None:
    """Apply the default configuration that the jobs depend on."""
    apply_defaults(
        spark, _JOB_DEFAULTS | (_SHORT_RUN_DEFAULTS if is_local(spark) else {})
    )


def apply_defaults(spark: SparkSession, defaults: dict[str, str]) -> None:
    """Apply configuration defaults without overriding existing session settings."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def with_thread_context(spark: SparkSession, task: Callable) -> Callable:
    """Wrap ``task`` to run once in another thread with this thread's job group and context."""
    return inheritable_thread_target(spark)(partial(copy_context().run, task))


def get_application_session() -> SparkSession:
    """Return the active or spark-submit session, falling back to a local session."""
    if "PYSPARK_GATEWAY_PORT" in os.environ or SparkSession.getActiveSession():
        return SparkSession.builder.getOrCreate()
    return get_local_session(os.cpu_count(), {"spark.driver.memory": "4g"})


def get_local_session(
    cores: int, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for local mode."""
    defaults = _LOCAL_DEFAULTS | {"spark.sql.shuffle.partitions": str(cores)}
    builder = SparkSession.builder.master(f"local[{cores}]").appName("homeledger")
    return builder.config(map=defaults | (settings or {})).getOrCreate()
