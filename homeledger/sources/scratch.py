"""Scratch space on shared storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from homeledger.session import is_local
from homeledger.sources import files

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _get_local_temp_folder()


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="homeledger-")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/homeledger/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage as Parquet and read it back.

    This truncates lineage and survives executor loss. Unlike a checkpoint, the copy is columnar
    and has a known size, so downstream steps get column pruning and accurate join planning.
    """
    return _stored(df, _new_step_path(df.sparkSession))


def materialize_and_clean_up(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_fn``, then delete its intermediate scratch data."""
    path = _new_step_path(spark)
    with scratch_scope(spark):
        return _stored(build_fn(), path)


def release_shuffles(spark: SparkSession) -> None:
    """Trigger JVM garbage collection so Spark deletes unused shuffle files before a large step.

    Spark only cleans them up after a GC, which may otherwise not run for 30 minutes.
    """
    spark._jvm.System.gc()


def _new_step_path(spark: SparkSession) -> str:
    scope_path = _scope_folder.get()
    return (
        f"{scope_path}/{uuid4().hex}" if scope_path else new_scratch_path(spark, "step")
    )


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store data materialized inside the block in a temporary folder that is deleted on exit.

    Write out any results before the block exits. Data materialized outside a scope is left in the
    checkpoint folder, because the DataFrame a job returns may still read it.
    """
    scope_path = new_scratch_path(spark, "scope")
    fs, hadoop_path = files.resolve_hadoop_path(spark, scope_path)
    fs.mkdirs(hadoop_path)
    token = _scope_folder.set(scope_path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        fs.delete(hadoop_path, True)
