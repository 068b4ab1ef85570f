"""Predefined portfolio queries over a directory of source tables."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from loanhouse.operators.joins import KeyedFrame
from loanhouse.plans import CLOSE_DATE, OPENING_DATE
from loanhouse.plans.portfolio import audit_log, schedule, stored_balances
from loanhouse.plans.portfolio.export import export_accounts
from loanhouse.scratch import new_scratch_path
from loanhouse.sources.book import LoanBook
from loanhouse.sources.warehouse import Warehouse


def loan_balance_buckets(
    spark: SparkSession, data_dir: str, as_of: date = CLOSE_DATE
) -> DataFrame:
    """Return each loan's current and overdue balances by charge type, and its next due date."""
    book = LoanBook.from_parquet(spark, data_dir)
    return schedule.with_balances(book.loan_ids, book, as_of)


def loan_payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the paid instalment count and last payment date for each loan."""
    book = LoanBook.from_parquet(spark, data_dir)
    return schedule.with_payments(book.loan_ids, book)


def loan_contract_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loan dates with audit log changes applied; ``invalid`` flags an unparseable previous date."""
    book = LoanBook.from_parquet(spark, data_dir)
    contracts = book.loans.selectExpr("id AS credito_id", "cuenta", "fecha_contrato")
    loans, *changes = KeyedFrame.together(
        [contracts, *audit_log.get_contract_date_changes(book)], "cuenta"
    )
    return audit_log.apply_contract_date_changes(
        audit_log.with_contract_date_changes(loans, changes).rows
    ).selectExpr(
        "credito_id",
        "nueva_id",
        "anterior_id",
        "fecha_contrato",
        "revolvencia",
        "unreadable_date AS invalid",
    )


def account_limit_increases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's credit limit increases; ``invalid`` flags an unparseable amount."""
    book = LoanBook.from_parquet(spark, data_dir)
    accounts = book.loans.select("cuenta").dropna().distinct()
    increases = audit_log.with_limit_increases(accounts, book)
    return increases.withColumnRenamed("unreadable_amount", "invalid")


def incremental_balance_refresh(
    spark: SparkSession, data_dir: str, as_of: date = CLOSE_DATE
) -> DataFrame:
    """Seed the previous week's capital balances, then incrementally refresh only the affected loans."""
    book = LoanBook.from_parquet(spark, data_dir)
    target = Warehouse.scratch(spark).table("saldos_capital")
    stored_balances.seed_capital_balances(book, target, as_of - timedelta(weeks=1))
    stored_balances.refresh_capital_balances(book, target, as_of)
    return target.read()


def month_end_balance_backfill(
    spark: SparkSession, data_dir: str, as_of: date = CLOSE_DATE
) -> DataFrame:
    """Write a snapshot of each loan's outstanding and overdue capital for every past month end."""
    book = LoanBook.from_parquet(spark, data_dir)
    last_month_end = as_of.replace(day=1) - timedelta(1)
    path = new_scratch_path(spark, "month-ends")
    return stored_balances.backfill_month_ends(book, path, OPENING_DATE, last_month_end)


def ordered_account_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the reviewed loans as numbered lines in account order, and read the files back."""
    return export_accounts(
        LoanBook.from_parquet(spark, data_dir), new_scratch_path(spark, "export")
    )
