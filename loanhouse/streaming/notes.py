"""Streaming job that archives note snapshots and maintains the latest one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from loanhouse.sources.warehouse import Table
from loanhouse.streaming.increments import MicroBatch, for_each_micro_batch

_CURRENT_DATE_PROPERTY = "current_date"


def maintain_current_notes(
    snapshots_df: DataFrame, history_path: str, current_table: Table
) -> DataStreamWriter:
    """Archive dated notes partitioned by run date, and keep the latest snapshot in ``current_table``.

    Snapshots may arrive out of order and span several micro-batches.
    """
    dated_df = snapshots_df.filter(F.col("fecha_ejecucion").isNotNull())
    current_table.create(dated_df.schema)

    def process_batch(batch: MicroBatch) -> None:
        if not batch.is_new_to(current_table):
            return
        # Each micro-batch has its own partition within a date, which a replay overwrites.
        history_df = batch.rows.withColumn("increment", F.lit(batch.name))
        writer = history_df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(
            history_path, mode="overwrite", partitionBy=["fecha_ejecucion", "increment"]
        )

        (max_date,) = batch.rows.agg(F.max("fecha_ejecucion")).first()
        stored_date = current_table.marks.get(_CURRENT_DATE_PROPERTY, "")
        if max_date is not None and max_date.isoformat() >= stored_date:
            write_fn = (
                current_table.append
                if max_date.isoformat() == stored_date
                else current_table.overwrite
            )
            latest_df = batch.rows.filter(F.col("fecha_ejecucion") == max_date)
            write_fn(
                latest_df, {**batch.marks, _CURRENT_DATE_PROPERTY: max_date.isoformat()}
            )

    return for_each_micro_batch(dated_df, process_batch)
