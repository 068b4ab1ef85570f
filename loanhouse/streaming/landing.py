"""Streaming jobs over landing zone lines: a continuously updated replica and a status change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from loanhouse.operators.merge import latest_per_key
from loanhouse.operators.records import parse_typed_records
from loanhouse.scratch import materialize
from loanhouse.sources.book import source_schema
from loanhouse.sources.landing import LANDING_ORDER
from loanhouse.sources.warehouse import Table
from loanhouse.streaming.increments import MicroBatch, for_each_micro_batch

_STATUS_CHANGE_SCHEMA = """
    id bigint, fecha_ejecucion date, previous_date date, credito_id bigint, old_estatus string,
    new_estatus string, fecha_pago date"""


def maintain_replica(
    lines_df: DataFrame,
    schema: StructType,
    key: str,
    replica_table: Table,
    quarantine_table: Table,
) -> DataStreamWriter:
    """Upsert the latest record per key into ``replica_table``, regardless of arrival order.

    Rows retain their `LANDING_ORDER` columns, so a late file never overwrites newer data. Lines that
    do not match ``schema`` or have a null key are routed individually to ``quarantine_table``.
    """
    record = F.col("record")
    error_reason = F.when(record.isNull(), "does not fit").when(
        record[key].isNull(), "has no key"
    )
    parsed_df = parse_typed_records(lines_df, schema).select(
        *LANDING_ORDER,
        "record",
        error_reason.alias("problem"),
        F.when(error_reason.isNotNull(), F.col("linea")).alias("linea"),
    )
    replica_table.create(parsed_df.select("record.*", *LANDING_ORDER).schema)
    quarantine_table.create(parsed_df.drop("record").schema)

    def process_batch(batch: MicroBatch) -> None:
        batch.append(
            quarantine_table, batch.rows.filter("problem IS NOT NULL").drop("record")
        )
        valid_df = batch.rows.filter("problem IS NULL").select(
            "record.*", *LANDING_ORDER
        )
        _upsert_latest(batch, replica_table, valid_df, key)

    return for_each_micro_batch(parsed_df, process_batch)


def emit_status_changes(
    lines_df: DataFrame, state_table: Table, changes_table: Table
) -> DataStreamWriter:
    """Append each instalment status change between daily batches to ``changes_table``.

    Daily batches must arrive complete and in date order. They overlap, so ``state_table`` tracks each
    instalment's latest status, and an unchanged, re-extracted row emits nothing. Lines no newer
    than the stored state are also ignored, for example when a batch is archived twice.
    """
    statuses_df = (
        parse_typed_records(lines_df, source_schema("crcronograma"))
        .select(
            "record.id",
            "record.credito_id",
            "record.estatus",
            "record.fecha_pago",
            *LANDING_ORDER,
        )
        .filter(F.col("id").isNotNull())
    )
    state_table.create(statuses_df.schema)
    changes_table.create(StructType.fromDDL(_STATUS_CHANGE_SCHEMA))
    # An instalment has at most one row per batch date in this window.
    instalment_window = Window.partitionBy("id").orderBy("fecha_ejecucion")

    def process_batch(batch: MicroBatch) -> None:
        ids_df = batch.rows.select("id").distinct()
        previous_df = materialize(
            state_table.read_near(batch.rows, "id").join(ids_df, "id", "left_semi")
        )
        updates_df = materialize(
            latest_per_key(batch.rows, ["id", "fecha_ejecucion"], LANDING_ORDER)
            .join(
                previous_df.selectExpr("id", "fecha_ejecucion AS seen_on"), "id", "left"
            )
            .filter("seen_on IS NULL OR fecha_ejecucion > seen_on")
            .drop("seen_on")
        )
        changes_df = (
            previous_df.unionByName(updates_df)
            .withColumn(
                "previous_date", F.lag("fecha_ejecucion").over(instalment_window)
            )
            .withColumn("old_estatus", F.lag("estatus").over(instalment_window))
            .filter("previous_date IS NOT NULL AND NOT old_estatus <=> estatus")
            .withColumnRenamed("estatus", "new_estatus")
        )
        # Write the change feed first, because it depends on the state before this micro-batch.
        batch.append(changes_table, changes_df)
        _upsert_latest(batch, state_table, updates_df, "id")

    return for_each_micro_batch(statuses_df, process_batch)


def _upsert_latest(
    batch: MicroBatch, table: Table, updates_df: DataFrame, key: str
) -> None:
    batch.fold(
        table, updates_df, key, lambda df: latest_per_key(df, [key], LANDING_ORDER)
    )
