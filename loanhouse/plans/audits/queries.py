"""Entry points that run the audits on a directory of source tables."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from loanhouse.plans import CLOSE_DATE
from loanhouse.plans.audits import integrity, landing, sheet, snapshots
from loanhouse.sources.book import LoanBook


def landing_batch_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed lines, missing keys and duplicate keys in each landed batch."""
    return landing.validate_batches(
        LoanBook.from_parquet(spark, data_dir).table("landing_lines")
    )


def landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect fields that are added, are removed or change type in the landed files."""
    return landing.detect_schema_drift(
        LoanBook.from_parquet(spark, data_dir).table("landing_lines")
    )


def replica_drift(
    spark: SparkSession, data_dir: str, as_of: date = CLOSE_DATE
) -> DataFrame:
    """Return loans that differ between the source and its landed replica, with the changed columns."""
    book = LoanBook.from_parquet(spark, data_dir)
    lines = book.landed_lines("crcreditos")
    return landing.find_replica_differences(
        book.loans, lines, next_extract_from=as_of - timedelta(1)
    )


def balance_sheet_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source rows that make the balance sheet fail now, or will once their loan passes review."""
    return sheet.find_balance_sheet_blockers(LoanBook.from_parquet(spark, data_dir))


def balance_sheet_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loans that the balance sheet excludes or duplicates, with the reason."""
    return sheet.find_balance_sheet_exclusions(LoanBook.from_parquet(spark, data_dir))


def balance_sheet_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile outstanding principal on detail lines to the balance sheet, by cause of difference."""
    return sheet.build_capital_bridge(LoanBook.from_parquet(spark, data_dir))


def referential_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loan book rows whose parent row is missing."""
    return integrity.find_orphan_rows(LoanBook.from_parquet(spark, data_dir))


def repeated_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate business keys that cause balances or allowances to be double-counted."""
    return integrity.repeated_keys(LoanBook.from_parquet(spark, data_dir))


def days_overdue_reconciliation(
    spark: SparkSession, data_dir: str, as_of: date = CLOSE_DATE
) -> DataFrame:
    """Return accounts whose stored days overdue do not match their instalment schedule."""
    return integrity.find_days_overdue_mismatches(
        LoanBook.from_parquet(spark, data_dir), as_of
    )


def drawdown_principal_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live drawdowns whose scheduled principal differs from the disbursed amount."""
    return integrity.find_principal_mismatches(LoanBook.from_parquet(spark, data_dir))


def instalment_state_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return instalments whose status is unknown or contradicts their outstanding balance."""
    return integrity.find_status_mismatches(LoanBook.from_parquet(spark, data_dir))


def look_back_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late-arriving audit log rows incremental replication would miss, by lookback days."""
    return landing.compute_lookback_coverage(LoanBook.from_parquet(spark, data_dir).log)


def note_snapshot_reconciliation(
    spark: SparkSession, data_dir: str, as_of: date = CLOSE_DATE
) -> DataFrame:
    """Return notes that are open in the previous day's snapshot but not in the schedule, or vice versa."""
    return snapshots.find_unmatched_notes(
        LoanBook.from_parquet(spark, data_dir), as_of - timedelta(1)
    )


def payment_snapshot_reconciliation(
    spark: SparkSession, data_dir: str, as_of: date = CLOSE_DATE
) -> DataFrame:
    """Return notes whose reported payments and paid instalments differ, month to date as of the previous day."""
    book = LoanBook.from_parquet(spark, data_dir)
    previous_day = as_of - timedelta(1)
    return snapshots.find_unmatched_payments(
        book, previous_day.replace(day=1), previous_day
    )
