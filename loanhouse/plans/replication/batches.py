"""Validate and load untrusted landing batches, accepting or rejecting each batch as a whole."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import date
from itertools import batched, groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from loanhouse.operators.conform import warehouse_schema
from loanhouse.operators.merge import AmbiguousMatchError, latest_per_key
from loanhouse.operators.records import parse_typed_records
from loanhouse.scratch import materialize, scratch_scope
from loanhouse.sources.dated import read_dates, replace_dates
from loanhouse.sources.landing import LandingFolder
from loanhouse.sources.warehouse import TableProperties, Table

log = logging.getLogger(__name__)

APPLIED = "applied"
_SCHEMA_MISMATCH_STATUS = "rejected: {} of its lines do not fit"
_BATCH_PROPERTY_PREFIX = "batch "


def load_batches(
    landing: LandingFolder, schema: StructType, path: str, run_dates: Sequence[date]
) -> dict[date, int]:
    """Write each batch whose lines all match ``schema`` to ``path``, partitioned by run date.

    Returns the invalid line count for each rejected batch, whose partition is left unchanged.
    """
    if not run_dates:
        return {}
    with scratch_scope():
        records = materialize(_read_typed_records(landing, schema, run_dates))
        invalid_counts = _count_invalid_lines(records)
        accepted_dates = [
            run_date for run_date in run_dates if run_date not in invalid_counts
        ]
        accepted_records = records.filter(F.col("fecha_ejecucion").isin(accepted_dates))
        replace_dates(
            accepted_records.select("fecha_ejecucion", "record.*"),
            path,
            "fecha_ejecucion",
            accepted_dates,
        )
    return invalid_counts


def read_batches(landing: LandingFolder, schema: StructType, path: str) -> DataFrame:
    """Read the table written by `load_batches`."""
    table_schema = StructType([StructField("fecha_ejecucion", DateType()), *schema])
    return read_dates(landing.spark, path, table_schema)


def replay_batches(
    landing: LandingFolder,
    schema: StructType,
    target: Table,
    key: str,
    through: date = date.max,
    batches_per_merge: int = 7,
) -> None:
    """Upsert unprocessed batches dated on or before ``through`` into ``target``, oldest first.

    A batch is rejected without changing any rows if a line does not match ``schema`` or two lines
    match the same target row; later batches are still applied. Each batch's status is committed
    together with its rows, so an interrupted and restarted replay applies every batch exactly once.

    A merge may rewrite much of the target, so up to ``batches_per_merge`` consecutive batches are
    combined, with the same result as merging them sequentially. A batch with duplicate keys is
    merged separately, because its status depends on the state of the target at that point.
    """
    processed = get_batch_statuses(target.create(warehouse_schema(schema)))
    pending = [
        day for day in landing.run_dates() if day <= through and day not in processed
    ]
    if not pending:
        return
    with scratch_scope():
        records = materialize(
            _read_typed_records(landing, schema, pending),
            partition_by="fecha_ejecucion",
        )
        invalid_counts = _count_invalid_lines(records)
        duplicate_key_dates = (
            _find_dates_with_duplicate_keys(records, key) - invalid_counts.keys()
        )
        for duplicate_key_date, group in groupby(
            pending, key=lambda day: day if day in duplicate_key_dates else None
        ):
            for run_dates in batched(group, batches_per_merge):
                statuses = {
                    day: (
                        _SCHEMA_MISMATCH_STATUS.format(invalid_counts[day])
                        if day in invalid_counts
                        else APPLIED
                    )
                    for day in run_dates
                }
                changes = _compute_net_changes(
                    records,
                    [day for day in run_dates if day not in invalid_counts],
                    key,
                )
                try:
                    target.upsert(
                        changes,
                        [key],
                        _statuses_to_properties(statuses),
                        distinct_keys=duplicate_key_date is None,
                    )
                except AmbiguousMatchError as error:
                    log.warning("Batch %s rejected: %s", duplicate_key_date, error)
                    target.mark(
                        _statuses_to_properties(
                            {duplicate_key_date: f"rejected: {error}"}
                        )
                    )


def get_batch_statuses(target: Table) -> dict[date, str]:
    """Return the status of each replayed batch: `APPLIED` or the rejection reason."""
    return {
        date.fromisoformat(name.removeprefix(_BATCH_PROPERTY_PREFIX)): status
        for name, status in target.marks.items()
        if name.startswith(_BATCH_PROPERTY_PREFIX)
    }


def _read_typed_records(
    landing: LandingFolder, schema: StructType, run_dates: Sequence[date]
) -> DataFrame:
    return parse_typed_records(landing.lines(*run_dates), schema).select(
        "fecha_ejecucion", "record"
    )


def _count_invalid_lines(records: DataFrame) -> dict[date, int]:
    """Log and return the invalid line count for each batch that fails schema validation."""
    counts = dict(
        records.filter("record IS NULL").groupBy("fecha_ejecucion").count().collect()
    )
    for day, line_count in sorted(counts.items()):
        log.warning("Batch %s %s", day, _SCHEMA_MISMATCH_STATUS.format(line_count))
    return counts


def _find_dates_with_duplicate_keys(records: DataFrame, key: str) -> set[date]:
    counts = records.groupBy(
        "fecha_ejecucion", F.col("record")[key].alias("key")
    ).count()
    duplicates = counts.filter("key IS NOT NULL AND count > 1")
    return {day for (day,) in duplicates.select("fecha_ejecucion").distinct().collect()}


def _compute_net_changes(
    records: DataFrame, run_dates: Sequence[date], key: str
) -> DataFrame:
    """Return the latest record per key plus all null-key records; a single batch is not deduplicated."""
    changes = records.filter(F.col("fecha_ejecucion").isin(run_dates)).withColumn(
        "key", F.col("record")[key]
    )
    if len(run_dates) > 1:
        latest = latest_per_key(
            changes.filter("key IS NOT NULL"), ["key"], ["fecha_ejecucion"]
        )
        changes = materialize(latest.union(changes.filter("key IS NULL")))
    return changes.select("record.*")


def _statuses_to_properties(statuses: Mapping[date, str]) -> TableProperties:
    return {
        f"{_BATCH_PROPERTY_PREFIX}{day}": status for day, status in statuses.items()
    }
