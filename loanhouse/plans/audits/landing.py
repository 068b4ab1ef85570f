"""Replication audits for the landed files, the replica built from them and the lookback window."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanhouse.functions.dates import changed_since, to_utc_date
from loanhouse.operators.joins import lookup_join
from loanhouse.operators.merge import latest_per_key
from loanhouse.operators.records import (
    explode_record_fields,
    parse_typed_records,
    with_key,
)
from loanhouse.operators.running import with_running_aggregates
from loanhouse.scratch import materialize
from loanhouse.sources.landing import LANDING_ORDER

_BATCH_KEY = ["tabla", "fecha_ejecucion"]


def validate_batches(lines: DataFrame, key_field: str = "id") -> DataFrame:
    """Count the malformed lines, lines without a key and duplicate keys in each batch.

    Keys are compared as strings, so ``7`` and ``"7"`` are equal. Other fields are not validated.
    """
    is_malformed = F.col("broken")
    has_null_key = F.col("key").isNull()
    count = F.col("count")
    batch_metrics = (
        with_key(lines, key_field)
        .groupBy(*_BATCH_KEY, "broken", "key")
        .count()
        .groupBy(_BATCH_KEY)
        .agg(
            F.sum(count).alias("line_count"),
            F.sum(F.when(is_malformed, count).otherwise(0)).alias("broken_lines"),
            F.sum(F.when(has_null_key & ~is_malformed, count).otherwise(0)).alias(
                "keyless_lines"
            ),
            F.count_if(~has_null_key & (count > 1)).alias("repeated_keys"),
        )
    )
    shard_counts = lines.groupBy(_BATCH_KEY).agg(
        F.count_distinct("fragmento").alias("shards")
    )
    is_clean = F.greatest("broken_lines", "keyless_lines", "repeated_keys") == 0
    return shard_counts.join(batch_metrics, _BATCH_KEY).withColumn("clean", is_clean)


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """Return every field and JSON type landed for each table, with the dates first and last seen.

    A field ``appeared`` if the table's first parseable batch lacks it, and ``vanished`` if its last
    one does. A fixed-schema load would silently drop the former and fill the latter with nulls.
    """
    field_stats = materialize(
        explode_record_fields(lines)
        .groupBy("tabla", "field", "kind")
        .agg(
            F.count("*").alias("line_count"),
            F.min("fecha_ejecucion").alias("first_date"),
            F.max("fecha_ejecucion").alias("last_date"),
        )
    )
    first_seen = F.min("first_date")
    last_seen = F.max("last_date")
    table_date_ranges = field_stats.groupBy("tabla").agg(
        first_seen.alias("table_first"), last_seen.alias("table_last")
    )
    field_window = Window.partitionBy("tabla", "field")
    return lookup_join(
        field_stats.dropna(subset="field"), table_date_ranges, "tabla"
    ).select(
        *field_stats.columns,
        (first_seen.over(field_window) > F.col("table_first")).alias("appeared"),
        (last_seen.over(field_window) < F.col("table_last")).alias("vanished"),
    )


def find_replica_differences(
    source: DataFrame, lines: DataFrame, next_extract_from: date
) -> DataFrame:
    """Return the ids that are ``missing``, ``deleted`` or ``stale`` in the replica built from ``lines``.

    The replica holds the latest schema-valid record per id. ``next_run_repairs`` indicates whether an
    incremental extract from ``next_extract_from`` includes the row; if not, only a full load will.
    """
    parsed_records = parse_typed_records(lines, source.schema).select(
        "record.id", "record", *LANDING_ORDER
    )
    replica = latest_per_key(parsed_records.dropna(subset="id"), ["id"], LANDING_ORDER)
    source_records = source.select(
        "id",
        F.struct("*").alias("original"),
        changed_since(next_extract_from).alias("changed"),
    )
    source_row = F.col("original")
    replica_row = F.col("record")
    changed_columns = [
        F.when(
            source_row.isNotNull()
            & replica_row.isNotNull()
            & ~source_row[name].eqNullSafe(replica_row[name]),
            name,
        )
        for name in sorted(source.columns)
    ]
    drift = (
        F.when(replica_row.isNull(), "missing")
        .when(source_row.isNull(), "deleted")
        .otherwise("stale")
    )
    return (
        source_records.join(replica, "id", "full")
        .filter(~source_row.eqNullSafe(replica_row))
        .select(
            "id",
            drift.alias("drift"),
            F.array_compact(F.array(*changed_columns)).alias("changed_columns"),
            F.coalesce("changed", F.lit(False)).alias("next_run_repairs"),
        )
    )


def compute_lookback_coverage(df: DataFrame) -> DataFrame:
    """Count the rows a daily incremental extract would miss at each lookback that some row requires.

    Ids must increase in arrival order. A row arrived no earlier than the latest creation date of the
    preceding rows, and the next day's run extracts it only if ``dias_delta`` covers its creation date.
    """
    creation_dates = df.filter("fecha_creacion IS NOT NULL").select(
        "id", to_utc_date("fecha_creacion").alias("day")
    )
    required_lookback = F.datediff("arrived", "day") + 1
    # This unpartitioned window only processes one row per lookback length.
    longer_lookbacks_window = Window.orderBy(F.desc("dias_delta")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        with_running_aggregates(
            creation_dates, [], ["id"], maxima={"arrived": F.col("day")}
        )
        .groupBy(required_lookback.alias("dias_delta"))
        .agg(F.count("*").alias("rows_needing_it"))
        .withColumn(
            "rows_missed",
            F.coalesce(
                F.sum("rows_needing_it").over(longer_lookbacks_window), F.lit(0)
            ),
        )
    )
