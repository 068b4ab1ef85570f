"""Reconcile the payment and note snapshots with the schedule before a freeze publishes them."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanhouse.functions.dates import midnight
from loanhouse.plans.links import with_account
from loanhouse.plans.portfolio.schedule import (
    DRAWDOWN_KEY,
    is_paid,
    is_pending,
    join_live_drawdowns,
)
from loanhouse.plans.snapshots.notes import NOTE_KEY, identified
from loanhouse.sources.book import LoanBook


def find_unmatched_notes(book: LoanBook, run_date: date) -> DataFrame:
    """Return notes that are open in either the ``run_date`` snapshot or the schedule, but not both.

    A note is flagged ``unlisted`` if its live drawdown had unpaid instalments at the end of that day
    but it is missing from the snapshot, e.g. after a write-off. The reverse is flagged ``nothing_open``.
    """
    was_unpaid = is_pending() | (is_paid() & (F.col("fecha_pago") > run_date))
    existed = F.col("fecha_creacion") < midnight(run_date + timedelta(1))
    open_df = join_live_drawdowns(
        _count_per_drawdown(book.instalments.filter(was_unpaid & existed)), book, []
    )
    snapshot_df = book.note_snapshots.filter(F.col("fecha_ejecucion") == run_date)
    mismatch_type = F.when(F.col("snapshot_rows") == 0, "unlisted").otherwise(
        "nothing_open"
    )
    counts_df = _count_per_note(snapshot_df, open_df, book)
    return counts_df.filter("snapshot_rows = 0 OR instalments = 0").withColumn(
        "problem", mismatch_type
    )


def find_unmatched_payments(
    book: LoanBook, start_date: date, end_date: date
) -> DataFrame:
    """Return notes whose payment count for a period differs between the snapshots and the schedule.

    A late-posted payment can land in the next period's snapshots, causing a mismatch in both periods.
    """
    paid_df = book.instalments.filter(
        is_paid() & F.col("fecha_pago").between(start_date, end_date)
    )
    snapshots_df = book.payment_snapshots.filter(
        F.col("fecha_ejecucion").between(start_date, end_date)
    )
    return _count_per_note(snapshots_df, _count_per_drawdown(paid_df), book).filter(
        "snapshot_rows <> instalments"
    )


def _count_per_drawdown(instalments_df: DataFrame) -> DataFrame:
    return instalments_df.dropna(subset=DRAWDOWN_KEY).groupBy(DRAWDOWN_KEY).count()


def _count_per_note(
    snapshots_df: DataFrame, drawdowns_df: DataFrame, book: LoanBook
) -> DataFrame:
    """Count ``snapshot_rows`` and drawdown ``instalments`` for each note in either input."""
    scheduled_df = (
        with_account(drawdowns_df, book)
        .filter("cuenta IS NOT NULL")
        .select(*NOTE_KEY, "count")
    )
    return (
        scheduled_df.unionByName(
            identified(snapshots_df).select(NOTE_KEY), allowMissingColumns=True
        )
        .groupBy(NOTE_KEY)
        .agg(
            F.count_if(F.col("count").isNull()).alias("snapshot_rows"),
            F.coalesce(F.sum("count"), F.lit(0)).alias("instalments"),
        )
    )
