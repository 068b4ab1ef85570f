"""Running totals and line numbers over data too large for a single task.

Spark processes each window partition in one task. These operators instead range-partition the
rows evenly, compute within each range, and add the carry-over from the preceding ranges.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanhouse.operators.sizes import estimate_input_bytes, get_shuffle_partitions
from loanhouse.scratch import checkpoint, materialize

_MIN_RANGES = 8
_MIN_BYTES_PER_RANGE = 256 << 10

# Number of low bits that monotonically_increasing_id() uses for the position within a partition.
_POSITION_BITS = 33


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running ``sums`` and ``maxima`` per key, up to and including the current row.

    ``order`` must be unique within each key. Nulls are ignored, and a sum of only nulls is 0.
    """
    sums, maxima = sums or {}, maxima or {}
    target_ranges = max(_MIN_RANGES, estimate_input_bytes(rows) // _MIN_BYTES_PER_RANGE)
    num_ranges = min(target_ranges, get_shuffle_partitions(rows.sparkSession))
    # Range bounds are sampled, so materialize to fix them before anything depends on them.
    range_partitioned = materialize(
        rows.repartitionByRange(num_ranges, *keys, *order).withColumns(
            {**sums, **maxima, "_range": F.spark_partition_id(), "_all": F.lit(True)}
        )
    )
    keys = list(keys) or ["_all"]
    aggregates = {
        **{name: F.sum(name) for name in sums},
        **{name: F.max(name) for name in maxima},
    }

    # Only the key that spans a range's lower bound has a carry-over into that range, so there are
    # fewer carry-over rows than ranges.
    preceding_ranges_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_overs = (
        range_partitioned.groupBy("_range", *keys)
        .agg(*(agg.alias(name) for name, agg in aggregates.items()))
        .select(
            "_range",
            F.struct(*keys).alias("_carry_key"),
            F.struct(
                *(
                    agg.over(preceding_ranges_window).alias(name)
                    for name, agg in aggregates.items()
                )
            ).alias("_carry"),
            F.count("*").over(preceding_ranges_window).alias("_ranges_before"),
        )
        .filter("_ranges_before > 0")
    )

    running_window = (
        Window.partitionBy("_range", *keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Hash partitioning on the range id would cause skew: several ranges in some tasks, none in others.
    by_range_id = range_partitioned.repartitionById(num_ranges, F.col("_range"))
    partial_aggregates = by_range_id.withColumns(
        {name: agg.over(running_window) for name, agg in aggregates.items()}
    )
    carry_over = F.when(F.col("_carry_key") == F.struct(*keys), F.col("_carry"))
    zero = F.lit(0)
    return partial_aggregates.join(F.broadcast(carry_overs), "_range", "left").select(
        *rows.columns,
        *(
            (F.coalesce(name, zero) + F.coalesce(carry_over[name], zero)).alias(name)
            for name in sums
        ),
        *(F.greatest(name, carry_over[name]).alias(name) for name in maxima),
    )


def with_line_numbers(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Sort ``df`` by ``order``, which must be unique, and number the rows from 1.

    The result is globally sorted across partitions, so it can be written without another sort.
    """
    sorted_df = checkpoint(
        df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_id", _POSITION_BITS)
    partition_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    partition_offsets = accumulate(
        (
            partition_counts.get(index, 0)
            for index in range(max(partition_counts, default=0))
        ),
        initial=1,
    )
    position = F.col("_id").bitwiseAND((1 << _POSITION_BITS) - 1)
    line_number = (
        F.get(F.lit(list(partition_offsets)), partition_id.cast("int")) + position
    )
    return sorted_df.select(line_number.alias(output_col), *df.columns)
