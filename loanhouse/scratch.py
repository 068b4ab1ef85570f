"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from loanhouse.sources.files import NO_SUCCESS_FILE, Location

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[list[Location] | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="loanhouse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the scratch root."""
    return (
        f"{get_scratch_root(spark).rstrip('/')}/loanhouse/{purpose}-{uuid.uuid4().hex}"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``, preserving its partitioning and row order."""
    checkpoint_dir = get_scratch_root(df.sparkSession)
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        # spark.checkpoint.dir was set on the session after the SparkContext had started.
        sc.setCheckpointDir(checkpoint_dir)
    return df.checkpoint()


def materialize(
    df: DataFrame, *, partition_by: str | None = None, into: SparkSession | None = None
) -> DataFrame:
    """Write ``df`` to a temporary Parquet table and read it back, using the ``into`` session if given.

    Unlike a checkpoint, the table gives the optimizer accurate size statistics and allows column
    pruning. It is deleted when the enclosing `scratch_scope` exits or, without one, on application exit.
    """
    spark = into or df.sparkSession
    location = Location(spark, new_scratch_path(spark, "step"))
    scope = _scope.get()
    if scope is not None:
        scope.append(location)
    df.write.options(**NO_SUCCESS_FILE).parquet(location.url, partitionBy=partition_by)
    if scope is None:
        location.file_system.deleteOnExit(location.path)
    return spark.read.schema(df.schema).parquet(location.url)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Track the tables that `materialize` creates within the block and delete them on exit."""
    locations: list[Location] = []
    token = _scope.set(locations)
    try:
        yield
    finally:
        _scope.reset(token)
        for location in locations:
            location.file_system.delete(location.path, True)


@contextmanager
def working_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new, empty directory under the scratch root and delete it on exit."""
    location = Location(spark, new_scratch_path(spark, purpose))
    location.make_folder()
    try:
        yield location.url
    finally:
        location.file_system.delete(location.path, True)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each query in the block instead of waiting for garbage collection.

    Useful for a sequence of large steps that each materialize their result.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
