"""Skew-tolerant joins.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. That
excludes the most common join in this library, where one side was just aggregated by the join key.
These joins therefore detect hot keys and salt them.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanhouse.functions.text import quoted
from loanhouse.operators.sizes import (
    estimate_input_bytes,
    is_broadcastable,
    estimate_shuffle_partitions,
    get_shuffle_partitions,
)

BROADCAST_THRESHOLD_BYTES = 4 << 20

# A key is hot if it has more than one salt bucket's share of the rows.
_SALT_BUCKETS_PER_PARTITION = 4
# Hot key detection samples about _SAMPLE_BYTES of input; a key must appear at least _MIN_SAMPLE_HITS times.
_SAMPLE_BYTES = 1 << 30
_MIN_SAMPLE_FRACTION = 0.001
_MIN_SAMPLE_HITS = 16

_FILTERING_JOINS = ("left_semi", "left_anti")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast ``df`` if its estimated input size is within the threshold; otherwise let Spark pick the strategy."""
    return (
        F.broadcast(df) if estimate_input_bytes(df) <= BROADCAST_THRESHOLD_BYTES else df
    )


@dataclass(frozen=True)
class KeyedFrame:
    """A DataFrame and its join keys, with key skew measured at most once across joins.

    ``slices`` returns the bucket count expression from `_salt_buckets_per_key`, and is called only
    if a join is too large to broadcast. A join result derives it from its two inputs, so no join
    is executed just to measure skew.
    """

    rows: DataFrame
    keys: list[str]
    slices: Callable[[], Column | None]

    @classmethod
    def by(cls, df: DataFrame, on: str | Sequence[str]) -> KeyedFrame:
        return cls.together([df], on)[0]

    @classmethod
    def together(
        cls, dfs: Sequence[DataFrame], on: str | Sequence[str]
    ) -> list[KeyedFrame]:
        """Wrap the inputs of one or more joins so that a single job measures skew for all of them."""
        keys = [on] if isinstance(on, str) else list(on)
        get_bucket_counts = cache(lambda: _salt_buckets_per_key(dfs, keys))
        return [
            cls(df, keys, lambda side=side: get_bucket_counts()[side])
            for side, df in enumerate(dfs)
        ]

    def standing_for(self, derived_df: DataFrame) -> KeyedFrame:
        """Reuse this frame's skew statistics for ``derived_df``, which is derived from it and has the same hot keys."""
        return replace(self, rows=derived_df)

    def lookup(self, lookup_df: DataFrame, how: str = "inner") -> KeyedFrame:
        """Join with ``lookup_df``, which should have few rows per key.

        ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. For semi and anti joins,
        ``lookup_df`` may contain any number of duplicate keys.
        """
        if is_broadcastable(lookup_df):
            return replace(self, rows=self.rows.join(lookup_df, self.keys, how))
        if how in _FILTERING_JOINS:
            lookup_df = lookup_df.select(self.keys).distinct()
        return replace(
            self, rows=_salted_join(self.rows, lookup_df, self.keys, how, self.slices())
        )

    def fan_out(self, other: DataFrame | KeyedFrame, how: str = "inner") -> KeyedFrame:
        """Perform an ``inner`` or ``left`` join with ``other``, which may also have hot keys."""
        keyed_other = (
            other
            if isinstance(other, KeyedFrame)
            else KeyedFrame.by(other.dropna(subset=self.keys), self.keys)
        )
        other = keyed_other.rows.dropna(subset=self.keys)
        right_buckets = keyed_other.slices()
        if right_buckets is None:
            return self.lookup(other, how)
        left_buckets = self.slices()
        joined_df = _salted_join(
            self.rows, other, self.keys, "inner", left_buckets, right_buckets
        )
        if how == "left":
            # A row replicated across salt buckets must not count as unmatched just because one bucket is empty.
            joined_df = joined_df.unionByName(
                self.lookup(other, "left_anti").rows, allowMissingColumns=True
            )
        return KeyedFrame(
            joined_df,
            self.keys,
            lambda: (
                right_buckets
                if left_buckets is None
                else F.greatest(left_buckets, right_buckets)
            ),
        )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may have hot keys, with a lookup table. See `KeyedFrame.lookup`."""
    return KeyedFrame.by(df, on).lookup(lookup_df, how).rows


def fan_out_join(
    left_df: DataFrame, right_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join two DataFrames, either of which may have hot keys. See `KeyedFrame.fan_out`."""
    return KeyedFrame.by(left_df, on).fan_out(right_df, how).rows


def range_join(
    df: DataFrame,
    value_col: str,
    ranges_df: DataFrame,
    lower_col: str,
    upper_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join each row to every range that contains its ``value_col``, with inclusive bounds.

    Each range is exploded into the power-of-two bins it overlaps (at most 65), which turns the
    range condition into an equi-join. A range with a null bound matches nothing.
    """

    def log2_bin(col_name: str) -> Column:
        return F.floor(
            F.least(F.log2(F.greatest(F.col(col_name), F.lit(1.0))), F.lit(64.0))
        )

    binned_df = ranges_df.filter(F.col(lower_col) <= F.col(upper_col)).withColumn(
        "_magnitude", F.explode(F.sequence(log2_bin(lower_col), log2_bin(upper_col)))
    )
    condition = (log2_bin(value_col) == F.col("_magnitude")) & F.col(value_col).between(
        F.col(lower_col), F.col(upper_col)
    )
    return df.join(broadcast_if_small(binned_df), condition, how).drop("_magnitude")


def not_in(
    df: DataFrame, exclude_df: DataFrame, key: str, within: str | None = None
) -> DataFrame:
    """Return the rows whose ``key`` is not in ``exclude_df``, following SQL ``NOT IN`` null semantics.

    If ``exclude_df`` is empty, all rows are returned, even those with a null key. If it contains a
    null key, the comparison is unknown and no rows are returned. With ``within``, a low-cardinality
    column, these rules apply per group. Spark's built-in ``NOT IN`` would broadcast ``exclude_df``
    regardless of its size.
    """
    keys = [key] if within is None else [within, key]
    unmatched_df = lookup_join(df, exclude_df, keys, "left_anti")
    null_key_agg = F.bool_or(F.col(key).isNull()).alias("_unknown")
    if within is None:
        unmatched_df = unmatched_df.withColumn(
            "_unknown", exclude_df.agg(null_key_agg).scalar()
        )
    else:
        unmatched_df = lookup_join(
            unmatched_df, exclude_df.groupBy(within).agg(null_key_agg), within, "left"
        )
    exclude_has_null = F.col("_unknown")
    exclude_is_empty = exclude_has_null.isNull()
    return unmatched_df.filter(
        exclude_is_empty | (~exclude_has_null & F.col(key).isNotNull())
    ).select(df.columns)


def _key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(quoted, keys))})"


def _salt_buckets_per_key(
    dfs: Sequence[DataFrame], keys: Sequence[str]
) -> list[Column | None]:
    """Return a per-key salt bucket count expression for each DataFrame, or ``None`` if it has no hot keys.

    A hot key has more than one bucket's share of the combined rows, so the total bucket count
    bounds the number of keys collected to the driver. Sampling affects only partitioning, not results.
    """
    hash_sql = _key_hash(keys)
    large_dfs = [
        df.selectExpr(f"{side} AS side", f"{hash_sql} AS key")
        for side, df in enumerate(dfs)
        if not is_broadcastable(df)
    ]
    if not large_dfs:
        return [None] * len(dfs)
    df = reduce(DataFrame.union, large_dfs)
    total_buckets = _SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(
        df.sparkSession
    )
    fraction = min(
        1.0, max(_MIN_SAMPLE_FRACTION, _SAMPLE_BYTES / (estimate_input_bytes(df) + 1))
    )
    counts_df = df.sample(fraction, 0).groupBy("side", "key").count()
    buckets_needed = (
        F.col("count") * total_buckets / counts_df.agg(F.sum("count")).scalar()
    )
    hot_keys_df = counts_df.filter(
        (F.col("count") >= _MIN_SAMPLE_HITS) & (buckets_needed > 1)
    )

    # Round bucket counts up to powers of two so each row needs only a few set lookups, however many keys are hot.
    hashes_by_side = [defaultdict(list) for _ in dfs]
    for side, key_hash, exponent in hot_keys_df.select(
        "side", "key", F.ceil(F.log2(buckets_needed))
    ).collect():
        hashes_by_side[side][2**exponent].append(f"{key_hash}L")
    when_clauses = (
        " ".join(
            f"WHEN {hash_sql} IN ({', '.join(hashes)}) THEN {num_buckets}"
            for num_buckets, hashes in side.items()
        )
        for side in hashes_by_side
    )
    return [
        F.expr(f"CASE {clauses} ELSE 1 END") if clauses else None
        for clauses in when_clauses
    ]


def _salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: list[str],
    how: str,
    left_buckets: Column | None,
    right_buckets: Column | None = None,
) -> DataFrame:
    salt_cols = []
    if left_buckets is not None:
        left_df, right_df = _salt_hot_keys(
            left_df, right_df, keys, left_buckets, "_left_slice"
        )
        salt_cols.append("_left_slice")
    if right_buckets is not None:
        right_df, left_df = _salt_hot_keys(
            right_df, left_df, keys, right_buckets, "_right_slice"
        )
        salt_cols.append("_right_slice")
    if how in _FILTERING_JOINS:
        right_df = _repartition_for_join(left_df, right_df, keys + salt_cols)
    return left_df.join(right_df, keys + salt_cols, how).drop(*salt_cols)


def _repartition_for_join(
    left_df: DataFrame, right_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Repartition ``right_df`` based on the input size of both sides. Spark shuffles ``left_df`` to match."""
    num_partitions = estimate_shuffle_partitions(left_df, right_df)
    return (
        right_df
        if num_partitions is None
        else right_df.repartition(num_partitions, *map(quoted, keys))
    )


def _salt_hot_keys(
    skewed_df: DataFrame,
    other_df: DataFrame,
    keys: list[str],
    num_buckets: Column,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot keys in ``skewed_df`` and replicate the matching rows of ``other_df`` to each bucket.

    The salt is a hash of the row's values and its source partition ID, which also spreads exact
    duplicates. Unlike a random salt, it is deterministic across task retries.
    """
    key_types = [
        [f.dataType for f in df.select(*map(quoted, keys)).schema]
        for df in (skewed_df, other_df)
    ]
    if key_types[0] != key_types[1]:
        raise TypeError(
            f"Both sides of a join on {keys} must have keys of the same types"
        )
    hashable_cols = [
        quoted(name)
        for name, dtype in skewed_df.dtypes
        if not re.search("map<|variant", dtype)
    ]
    # Both salt columns must have the same type: a cast in the join would invalidate partitioning by them.
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), *hashable_cols), num_buckets).cast(
        "int"
    )
    return (
        skewed_df.withColumn(salt_col, F.when(num_buckets > 1, salt).otherwise(0)),
        other_df.withColumn(salt_col, F.explode(F.sequence(F.lit(0), num_buckets - 1))),
    )
