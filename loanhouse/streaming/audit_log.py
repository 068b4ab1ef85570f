"""Streaming jobs over the audit log: limit increases, activity per type and collection sessions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from loanhouse import codes
from loanhouse.functions.dates import to_utc_date
from loanhouse.operators.joins import broadcast_if_small
from loanhouse.plans.portfolio.audit_log import increase_amount, limit_increases
from loanhouse.scratch import materialize
from loanhouse.sources.book import LoanBook
from loanhouse.sources.warehouse import Table
from loanhouse.streaming.increments import MicroBatch, for_each_micro_batch

SESSION_GAP = timedelta(minutes=30)


def aggregate_limit_increases(
    log_df: DataFrame, dedup_table: Table, totals_table: Table
) -> DataStreamWriter:
    """Maintain limit increase totals per account, counting duplicate events once.

    ``dedup_table`` stores every event keyed by event time, so a micro-batch reads only overlapping time ranges.
    """
    events_df = limit_increases(log_df).select(
        F.coalesce(F.unix_micros("fecha_creacion"), F.lit(0)).alias("time"),
        F.struct("cuenta", "observaciones", "fecha_creacion").alias("event"),
    )
    amount = increase_amount()
    metric_cols = [
        "cuenta",
        F.lit(1).cast("long").alias("increases"),
        to_utc_date("fecha_creacion").alias("ultimo_aumento"),
        amount.alias("monto_aumentado"),
        amount.isNull().cast("long").alias("unreadable"),
    ]
    agg_exprs = [
        *(F.sum(name).alias(name) for name in ("increases", "unreadable")),
        *(F.max(name).alias(name) for name in ("ultimo_aumento", "monto_aumentado")),
    ]
    dedup_table.create(events_df.schema)
    totals_table.create(events_df.select("event.*").select(metric_cols).schema)

    def process_batch(batch: MicroBatch) -> None:
        existing_df = dedup_table.read_near(batch.rows, "time")
        new_events_df = materialize(
            batch.rows.distinct().join(existing_df, events_df.columns, "left_anti")
        )
        # Update the totals first, because they depend on the deduplication state before this micro-batch.
        metrics_df = new_events_df.select("event.*").select(metric_cols)
        batch.fold(
            totals_table,
            metrics_df,
            "cuenta",
            lambda df: df.groupBy("cuenta").agg(*agg_exprs),
        )
        batch.append(dedup_table, new_events_df, "time")

    return for_each_micro_batch(events_df, process_batch)


def count_activity(
    log_df: DataFrame, book: LoanBook, activity_table: Table, window_days: int = 7
) -> DataStreamWriter:
    """Count entries per type in sliding windows of ``window_days`` days, starting at each UTC midnight."""
    log_types_df = book.table("nctipos_bitacora").selectExpr(
        "id AS tipo_bitacora_id", "clave"
    )
    windowed_counts_df = (
        log_df.join(broadcast_if_small(log_types_df), "tipo_bitacora_id", "left")
        .groupBy(
            F.window("fecha_creacion", f"{window_days} days", "1 day"),
            F.coalesce("clave", F.lit("UNKNOWN")).alias("tipo"),
        )
        .agg(
            F.count("*").alias("entries"),
            F.count_if(F.coalesce("dato", F.lit("")) == "").alias("without_account"),
            F.max("fecha_creacion").alias("last_at"),
        )
        .select(to_utc_date("window.start").alias("window_start"), "*")
        .drop("window")
    )
    activity_table.create(windowed_counts_df.schema)

    def process_batch(batch: MicroBatch) -> None:
        batch.replace(activity_table, batch.rows, "window_start", "tipo")

    return for_each_micro_batch(windowed_counts_df, process_batch)


def track_contact_sessions(log_df: DataFrame, sessions: Table) -> DataStreamWriter:
    """Sessionize each account's contacts, grouping consecutive ones less than `SESSION_GAP` apart.

    Spark's session windows need a watermark, which would drop late rows, and they merge contacts
    that are exactly one gap apart. Instead, each contact starts as its own session and is merged
    with the existing sessions.
    """
    log_type = F.col("tipo_bitacora_id")
    contacts_df = (
        log_df.filter(log_type.isin(*codes.CONTACTS))
        .filter("dato IS NOT NULL AND fecha_creacion IS NOT NULL")
        .select(
            F.col("dato").alias("cuenta"),
            F.col("fecha_creacion").alias("first_at"),
            F.col("fecha_creacion").alias("last_at"),
            F.lit(1).cast("long").alias("contacts"),
            (log_type == codes.PROMISE).cast("long").alias("promises"),
        )
    )
    sessions.create(contacts_df.schema)

    def process_batch(batch: MicroBatch) -> None:
        batch.fold(sessions, batch.rows, "cuenta", merge_sessions)

    return for_each_micro_batch(contacts_df, process_batch)


def merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge each account's sessions that overlap or are less than `SESSION_GAP` apart.

    Sessions that start in the same `SESSION_GAP`-sized time bucket always merge. Pre-aggregating
    them limits the window's input to one row per bucket, even for a heavily skewed account.
    """
    agg_exprs = [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("contacts").alias("contacts"),
        F.sum("promises").alias("promises"),
    ]
    time_bucket = F.floor(F.unix_seconds("first_at") / SESSION_GAP.total_seconds())
    account_window = Window.partitionBy("cuenta").orderBy("first_at")
    previous_end = F.max("last_at").over(
        account_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = F.unix_micros("first_at") - F.unix_micros(previous_end)
    return (
        sessions.groupBy("cuenta", time_bucket)
        .agg(*agg_exprs)
        .withColumn("after_gap", gap_micros >= SESSION_GAP // timedelta(microseconds=1))
        .withColumn("session", F.count_if("after_gap").over(account_window))
        .groupBy("cuenta", "session")
        .agg(*agg_exprs)
        .drop("session")
    )
