"""Estimate DataFrame sizes without running a job, and tune shuffle partitions to match."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# `estimate_input_bytes` returns at least this value when Spark has no size estimate.
UNKNOWN_BYTES = 1 << 62

_BYTE_UNITS = {"": 1, "k": 1 << 10, "m": 1 << 20, "g": 1 << 30, "t": 1 << 40}

# When sorted for a join, narrow rows take about 20 times their Parquet size.
_BYTES_PER_TASK = 8 << 20
_MAX_TASKS = 20_000

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_ADVISORY_PARTITION_SIZE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total input size of ``rows``; at least `UNKNOWN_BYTES` if Spark has no estimate.

    Sums the plan's leaves, because Spark's estimate for the result multiplies the sizes of join sides.
    """
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def stored_bytes(rows: DataFrame) -> int:
    """Estimate input size excluding checkpoints and micro-batches, which only inherit their plan's estimate."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    stored_leaves = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() != "LogicalRDD"
    )
    return sum(int(leaf.stats().sizeInBytes()) for leaf in stored_leaves)


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the total input of ``rows`` is within the session's broadcast join threshold."""
    return estimate_input_bytes(rows) <= _get_conf_bytes(
        rows.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(
        spark.conf.get(_INITIAL_PARTITIONS_CONF, None)
        or spark.conf.get(_SHUFFLE_PARTITIONS_CONF)
    )


def estimate_shuffle_partitions(*inputs: DataFrame) -> int | None:
    """Estimate the partitions needed to shuffle ``inputs``; ``None`` if their size is small or unknown.

    The session's partition count does not scale with the input, and adaptive query execution
    coalesces partitions by their compressed size.
    """
    spark = inputs[0].sparkSession
    total_bytes = sum(map(stored_bytes, inputs))
    required_partitions = min(total_bytes // _BYTES_PER_TASK, _MAX_TASKS)
    configured_partitions = get_shuffle_partitions(spark)
    if total_bytes >= UNKNOWN_BYTES or required_partitions <= min(
        configured_partitions, spark.sparkContext.defaultParallelism
    ):
        return None
    return max(required_partitions, configured_partitions)


@contextmanager
def shuffles_sized_for(*inputs: DataFrame) -> Iterator[None]:
    """Apply `estimate_shuffle_partitions` to queries run in the block, coalescing only small partitions.

    Unlike a repartition, this allows map-side aggregation of a hot key before the shuffle.
    The settings are session-wide, so they also affect other threads until the block exits.
    """
    spark = inputs[0].sparkSession
    num_partitions = estimate_shuffle_partitions(*inputs)
    if num_partitions is None:
        yield
        return
    advisory_bytes = min(
        _get_conf_bytes(spark, _ADVISORY_PARTITION_SIZE_CONF), _BYTES_PER_TASK
    )
    conf_overrides = {
        _SHUFFLE_PARTITIONS_CONF: num_partitions,
        _INITIAL_PARTITIONS_CONF: num_partitions,
        _ADVISORY_PARTITION_SIZE_CONF: advisory_bytes,
    }
    original_conf = {key: spark.conf.get(key, None) for key in conf_overrides}
    try:
        for key, value in conf_overrides.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _get_conf_bytes(spark: SparkSession, key: str) -> int:
    number, unit = re.match(
        r"\s*(-?\d+)([kmgt]?)", spark.conf.get(key).lower()
    ).groups()
    return int(number) * _BYTE_UNITS[unit]
