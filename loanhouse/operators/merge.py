"""Deduplicate and upsert rows by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanhouse.functions.text import quoted
from loanhouse.operators.joins import lookup_join
from loanhouse.operators.sizes import is_broadcastable


class AmbiguousMatchError(ValueError):
    """Raised when multiple source rows match the same target row."""


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the latest row for each key according to ``order_by``, with nulls sorting first.

    Uses an aggregate rather than a window so that hot keys are partially aggregated before the shuffle.
    """
    values = F.struct(*(name for name in df.columns if name not in keys))
    latest_df = df.groupBy(*keys).agg(
        F.max_by(values, F.struct(*order_by)).alias("_latest")
    )
    return latest_df.select(*keys, "_latest.*").select(df.columns)


def upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    *,
    distinct_keys: bool = False,
) -> DataFrame:
    """Return the result of a SQL ``MERGE`` of ``source_df`` into ``target_df``. Both must have the same columns.

    Matched target rows are overwritten with all source values, including nulls. Unmatched source
    rows are inserted, including duplicates and rows with null keys. No rows are deleted.

    Raises `AmbiguousMatchError` if multiple source rows match the same target row. Set
    ``distinct_keys`` to skip this check when the source keys are known to be unique.
    """
    keys = list(keys)
    has_duplicates = not distinct_keys and _has_unmatched_duplicates(
        target_df, source_df, keys
    )
    projection = [*map(quoted, keys), "struct(*) AS _row"]
    old_df = target_df.selectExpr(projection)
    new_df = source_df.selectExpr(projection).withColumnRenamed("_row", "_new")
    # Duplicate source keys are known not to match the target, so it is safe to deduplicate for this join.
    updates_df = new_df.dropDuplicates(keys) if has_duplicates else new_df
    merged_df = lookup_join(old_df, updates_df, keys, "left").selectExpr(
        "coalesce(_new, _row) AS _row"
    )
    # For a small source, filter the target with a broadcast semi join to avoid shuffling unmatched target keys.
    existing_df = (
        old_df.join(new_df, keys, "left_semi")
        if is_broadcastable(source_df) and not is_broadcastable(target_df)
        else old_df
    )
    inserts_df = lookup_join(new_df, existing_df, keys, "left_anti").select("_new")
    return merged_df.union(inserts_df).select("_row.*")


def _has_unmatched_duplicates(
    target_df: DataFrame, source_df: DataFrame, keys: list[str]
) -> bool:
    """Return whether ``source_df`` has duplicate keys. Raises `AmbiguousMatchError` if any is in ``target_df``."""
    duplicate_keys_df = (
        source_df.groupBy(keys).agg(F.count("*").alias("_rows")).filter("_rows > 1")
    )
    if duplicate_keys_df.isEmpty():
        return False
    conflicting_key = lookup_join(
        target_df.select(keys), duplicate_keys_df, keys, "left_semi"
    ).first()
    if conflicting_key is not None:
        raise AmbiguousMatchError(
            f"Several incoming rows match the stored key {conflicting_key.asDict()}"
        )
    return True
