"""Helpers for working with narrow document metadata tables and joining results back to the documents."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanhouse.functions.text import quoted
from loanhouse.operators.joins import lookup_join
from loanhouse.operators.sizes import estimate_input_bytes
from loanhouse.scratch import materialize

KEY_TYPE = "struct<doc_id: long, content: long>"

_BROADCAST_THRESHOLD_BYTES = 4 << 20


def sanitize_text(column_name: str = "text") -> Column:
    """Convert the column to valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(column_name).cast("string"), F.lit("")))


def words_of(text: Column) -> Column:
    """Split text into words on ASCII whitespace (space, and tab through carriage return)."""
    return F.regexp_extract_all(text, F.lit(r"\S+"), 0)


def document_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def row_key(*extra_columns: Column) -> Column:
    """Build a non-null row key from the document id and a hash of the text and ``extra_columns``."""
    content_hash = F.xxhash64(
        "text", *extra_columns, *(column.isNull() for column in extra_columns)
    )
    return F.struct(document_id(), content_hash).cast(KEY_TYPE)


def join_lookup_table(
    df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a materialized ``lookup_df`` with few rows per key.

    A lookup table of up to a few megabytes is broadcast, unless the session disables broadcast
    joins. Otherwise, a shuffle join is used and hot keys are salted.
    """
    broadcast_disabled = df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    if (
        not broadcast_disabled
        and estimate_input_bytes(lookup_df) <= _BROADCAST_THRESHOLD_BYTES
    ):
        return df.join(F.broadcast(lookup_df), on, how)
    return lookup_join(df, lookup_df, on, how)


def annotate(
    docs: DataFrame,
    key: Column,
    results: DataFrame,
    defaults: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Left join materialized ``results``, which has at most one row per ``key``, onto ``docs``.

    Result columns replace existing columns of the same name. Unmatched rows get ``defaults``, or null.
    """
    result_columns = [name for name in results.columns if name != "key"]
    joined = join_lookup_table(nest_columns(docs, key), results, "key", "left")
    fill_exprs = {
        name: F.coalesce(name, value) for name, value in (defaults or {}).items()
    }
    return joined.withColumns(fill_exprs).select(
        *nested_column_paths(docs, result_columns), *result_columns
    )


def exclude_keys(df: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Anti join ``df`` against the materialized ``excluded_keys`` table on ``key``."""
    return join_lookup_table(
        nest_columns(df, key), excluded_keys.select("key"), "key", "left_anti"
    ).select("row.*")


def deduplicate_by_key(df: DataFrame, key: Column, key_stats: DataFrame) -> DataFrame:
    """Return one row of ``df`` for each wanted ``key``, shuffling as few rows as possible.

    The materialized ``key_stats`` lists every ``key`` with its row count (``copies``) and a
    ``wanted`` flag. Unique rows are selected with a semi join or an anti join, whichever needs the
    smaller key table. Deduplicating the rest shuffles only one row per key from each task.
    """
    is_unique = F.col("wanted") & (F.col("copies") == 1)
    is_duplicated = F.col("wanted") & (F.col("copies") > 1)
    n_keys, n_unique, n_dup = key_stats.agg(
        F.count("*"), F.count_if(is_unique), F.count_if(is_duplicated)
    ).first()

    def filter_by_keys(condition: Column, how: str) -> DataFrame:
        return join_lookup_table(
            nest_columns(df, key),
            materialize(key_stats.filter(condition).select("key")),
            "key",
            how,
        )

    if n_unique == n_keys:
        return df
    result = (
        filter_by_keys(is_unique, "left_semi")
        if 2 * n_unique < n_keys
        else filter_by_keys(~is_unique, "left_anti")
    )
    if n_dup:
        result = result.unionByName(
            filter_by_keys(is_duplicated, "left_semi").dropDuplicates(["key"])
        )
    return result.select("row.*")


def nest_columns(df: DataFrame, key: Column) -> DataFrame:
    """Select ``key`` and nest all input columns in a ``row`` struct to avoid collisions with internal columns."""
    return df.select(key.alias("key"), F.struct("*").alias("row"))


def nested_column_paths(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the paths of the columns of ``df`` after `nest_columns`, omitting those in ``exclude``."""
    excluded_names = {name.lower() for name in exclude}
    return [
        f"row.{quoted(name)}"
        for name in df.columns
        if name.lower() not in excluded_names
    ]
