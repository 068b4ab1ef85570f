"""Predefined streaming queries over a folder of source tables.

Each query replays a whole table through its job in several chunks, restarting the job between
chunks, and returns the job's target table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanhouse.scratch import new_scratch_path
from loanhouse.sources.book import LoanBook
from loanhouse.sources.warehouse import Warehouse
from loanhouse.streaming.backlog import NUM_CHUNKS, Backlog, process_backlogs
from loanhouse.streaming.jobs import build_stream_job


def stream_landing_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the instalment table by upserting landing zone lines that arrive in any order."""
    book = LoanBook.from_parquet(spark, data_dir)
    replica_df = _run_streaming_job(
        spark, "instalments", book, landing_lines=Backlog(_read_instalment_lines(book))
    )
    return replica_df.drop("fragmento", "no_linea")


def stream_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect instalment status changes from daily batches that arrive in date order."""
    book = LoanBook.from_parquet(spark, data_dir)
    lines_df = _read_instalment_lines(book)
    min_date, max_date = map(
        F.lit, lines_df.agg(F.min("fecha_ejecucion"), F.max("fecha_ejecucion")).first()
    )
    chunk_id_col = F.floor(
        F.datediff("fecha_ejecucion", min_date)
        * NUM_CHUNKS
        / (F.datediff(max_date, min_date) + 1)
    )
    return _run_streaming_job(
        spark, "status-changes", book, landing_lines=Backlog(lines_df, chunk_id_col)
    )


def stream_limit_increases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate limit increases per account, ignoring duplicate events."""
    book = LoanBook.from_parquet(spark, data_dir)
    return _run_streaming_job(
        spark, "limit-increases", book, ncbitacora=Backlog(book.log)
    )


def stream_log_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count audit log entries per type in sliding seven-day windows."""
    book = LoanBook.from_parquet(spark, data_dir)
    return _run_streaming_job(spark, "activity", book, ncbitacora=Backlog(book.log))


def stream_contact_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each account's calls, visits and promises into collection sessions."""
    book = LoanBook.from_parquet(spark, data_dir)
    return _run_streaming_job(spark, "sessions", book, ncbitacora=Backlog(book.log))


def stream_current_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest note snapshot from snapshots that arrive in chunks and out of order."""
    book = LoanBook.from_parquet(spark, data_dir)
    return _run_streaming_job(
        spark, "notes", book, fl_saldos_pagare=Backlog(book.note_snapshots)
    )


def stream_drawdown_after_increase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find drawdowns made within a day after a limit increase on the same account."""
    book = LoanBook.from_parquet(spark, data_dir)
    return _run_streaming_job(
        spark,
        "alerts",
        book,
        crdisposiciones=Backlog(book.drawdowns),
        ncbitacora=Backlog(book.log),
    )


def _read_instalment_lines(book: LoanBook) -> DataFrame:
    return book.table("landing_lines").filter(F.col("tabla") == "crcronograma")


def _run_streaming_job(
    spark: SparkSession, job_name: str, book: LoanBook, **backlogs: Backlog
) -> DataFrame:
    """Run the named job over each table's backlog in a scratch warehouse and return its result."""
    streaming_book = book.replacing(
        **{table_name: backlog.stream for table_name, backlog in backlogs.items()}
    )
    job = build_stream_job(
        job_name, streaming_book, book, Warehouse.scratch(spark).table
    )
    process_backlogs(
        job.writer, new_scratch_path(spark, "progress"), *backlogs.values()
    )
    return job.result.read()
