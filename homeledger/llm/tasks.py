"""Helpers for Python code on executors: Arrow batch size limits and shared storage access."""

import os
import pickle
import re

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

from homeledger.session import apply_defaults, prepare_session
from homeledger.sources import files

# Spark sizes Arrow batches by row count, but task memory usage depends on their size in bytes.
_TEXT_SESSION_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": "12m"}


def configure_session_for_text(spark: SparkSession) -> None:
    """Apply the session defaults required for processing long texts."""
    prepare_session(spark)
    apply_defaults(spark, _TEXT_SESSION_DEFAULTS)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object along with its class. Each Python worker caches one copy across tasks."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI so that tasks resolve the same location as Spark."""
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a local, HDFS, S3 or GCS location."""
    if "://" not in uri or uri.startswith("file:"):
        return LocalFileSystem(use_mmap=True), os.path.abspath(
            re.sub("^file:/+", "/", uri)
        )
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
