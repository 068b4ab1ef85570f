"""Range partitioning of a table by key, so that a merge can skip most partitions."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampType

from loanhouse.functions.text import quoted
from loanhouse.sources.files import NO_SUCCESS_FILE

RANGE_BYTES = 256 << 20

# A table too small for full-size ranges is still split into a few, so its merges use parallel tasks.
_SMALL_RANGE_COUNT = 8
_MIN_RANGE_BYTES = 1 << 20
_CELLS_PER_RANGE = 4
_RANGE_ID_COLUMN = "key_range_"


class KeyRange(NamedTuple):
    """The minimum and maximum `position` of the ``key`` column in one partition directory."""

    key: str
    low: int
    high: int


def position(df: DataFrame, key: str) -> Column:
    """Map the key to a long, preserving order for numbers, dates and timestamps and hashing other types."""
    key_col = F.col(quoted(key))
    match df.select(key_col).schema[0].dataType:
        case NumericType():
            return F.when(
                key_col.isNotNull(), F.coalesce(key_col.try_cast("long"), F.lit(0))
            )
        case DateType():
            return F.unix_date(key_col).cast("long")
        case TimestampType():
            return F.unix_micros(key_col)
    return F.xxhash64(key_col)


def compute_range_count(size_bytes: int, num_replaced: int = 0) -> int:
    """Return the number of ranges for ``size_bytes`` of data replacing ``num_replaced`` existing ranges."""
    return max(
        1,
        round(size_bytes / RANGE_BYTES),
        min(num_replaced or _SMALL_RANGE_COUNT, size_bytes // _MIN_RANGE_BYTES),
    )


def write_ranges(
    df: DataFrame, key: str, num_ranges: int, url: str
) -> dict[str, KeyRange]:
    """Write ``df`` to a new directory, in up to ``num_ranges`` partitions of one sorted file each."""
    key_pos = position(df, key)
    # Including the source partition id lets the rows of a hot key span several ranges.
    partitioned_df = df.withColumn(
        _RANGE_ID_COLUMN, F.spark_partition_id()
    ).repartitionByRange(num_ranges, key_pos, _RANGE_ID_COLUMN)
    sorted_df = partitioned_df.withColumn(
        _RANGE_ID_COLUMN, F.spark_partition_id()
    ).sortWithinPartitions(_RANGE_ID_COLUMN, key_pos)
    sorted_df.write.options(**NO_SUCCESS_FILE).parquet(
        url, partitionBy=_RANGE_ID_COLUMN
    )
    written_df = df.sparkSession.read.schema(sorted_df.schema).parquet(url)
    if num_ranges == 1:
        written_df = written_df.coalesce(1)
    bounds = (
        written_df.groupBy(_RANGE_ID_COLUMN)
        .agg(F.min(key_pos), F.max(key_pos))
        .collect()
    )
    return {
        f"{_RANGE_ID_COLUMN}={range_id}": KeyRange(key.lower(), low or 0, high or 0)
        for range_id, low, high in bounds
    }


def find_overlapping_ranges(
    batch_df: DataFrame, key: str, ranges: Mapping[str, KeyRange]
) -> list[str]:
    """Return the names of the ``ranges`` that may contain a key of ``batch_df``, scanning only the batch.

    Keys are bucketed into a few cells per range, and only each cell's min and max are collected.
    """
    if len(ranges) < 2:
        return list(ranges)
    low = min(key_range.low for key_range in ranges.values())
    high = max(key_range.high for key_range in ranges.values())
    key_pos = position(batch_df, key)
    cell_width = (high - low + 1) / (_CELLS_PER_RANGE * len(ranges))
    cells = batch_df.filter(key_pos.between(low, high)).groupBy(
        F.floor(key_pos / max(cell_width, 1.0))
    )
    cell_bounds = sorted(
        (max_pos, min_pos)
        for _, max_pos, min_pos in cells.agg(F.max(key_pos), F.min(key_pos)).collect()
    )

    def overlaps_batch(key_range: KeyRange) -> bool:
        index = bisect_left(cell_bounds, (key_range.low,))
        return index < len(cell_bounds) and cell_bounds[index][1] <= key_range.high

    return [name for name, key_range in ranges.items() if overlaps_batch(key_range)]
