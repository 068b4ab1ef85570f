"""Report entry points that read from a directory of Parquet source tables."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from loanhouse.plans import CLOSE_DATE, OPENING_DATE
from loanhouse.plans.reports import (
    credit_lines,
    exposure,
    networks,
    repayment,
    sketches,
)
from loanhouse.sources.book import LoanBook
from loanhouse.sources.warehouse import Warehouse


def portfolio_rollup(
    spark: SparkSession, data_dir: str, as_of: date = CLOSE_DATE
) -> DataFrame:
    """Return outstanding, overdue and at-risk capital by branch and product, with subtotals."""
    return exposure.rollup(LoanBook.from_parquet(spark, data_dir), as_of)


def maturity_ladder(
    spark: SparkSession, data_dir: str, as_of: date = CLOSE_DATE
) -> DataFrame:
    """Return upcoming capital and interest by funding source and due month."""
    return exposure.build_maturity_ladder(LoanBook.from_parquet(spark, data_dir), as_of)


def borrower_concentration(
    spark: SparkSession, data_dir: str, as_of: date = CLOSE_DATE
) -> DataFrame:
    """Rank borrowers by outstanding capital, with their cumulative share of the total."""
    return exposure.compute_borrower_concentration(
        LoanBook.from_parquet(spark, data_dir), as_of
    )


def weekly_collections(
    spark: SparkSession, data_dir: str, as_of: date = CLOSE_DATE
) -> DataFrame:
    """Return the amounts due and collected per branch and operating week."""
    return repayment.aggregate_weekly_collections(
        LoanBook.from_parquet(spark, data_dir), as_of
    )


def loan_statement(
    spark: SparkSession, data_dir: str, as_of: date = CLOSE_DATE
) -> DataFrame:
    """Return each loan's daily charges, payments and running arrears."""
    return repayment.build_loan_statements(
        LoanBook.from_parquet(spark, data_dir), as_of
    )


def late_payment_streaks(
    spark: SparkSession, data_dir: str, as_of: date = CLOSE_DATE
) -> DataFrame:
    """Find each loan's streaks of three or more consecutive late or unpaid instalments."""
    return repayment.late_streaks(LoanBook.from_parquet(spark, data_dir), as_of)


def vintage_delinquency(
    spark: SparkSession, data_dir: str, as_of: date = CLOSE_DATE
) -> DataFrame:
    """Return the share of loans ever over 30 days late, by origination month and months on book."""
    book = LoanBook.from_parquet(spark, data_dir)
    return repayment.compute_vintage_delinquency(
        book, OPENING_DATE, as_of.replace(day=1) - timedelta(1)
    )


def dormant_credit_lines(
    spark: SparkSession, data_dir: str, as_of: date = CLOSE_DATE
) -> DataFrame:
    """Find reviewed accounts with no pending instalments and no drawdowns for over 90 days."""
    return credit_lines.find_dormant_accounts(
        LoanBook.from_parquet(spark, data_dir), as_of
    )


def drawdown_last_increase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each drawdown with its account's latest limit increase as of the drawdown time."""
    return credit_lines.get_latest_limit_increases(
        LoanBook.from_parquet(spark, data_dir)
    )


def drawdown_effective_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the effective interest rate implied by each drawdown's schedule."""
    return credit_lines.compute_effective_rates(LoanBook.from_parquet(spark, data_dir))


def renewal_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each loan back through its renewals to the original loan."""
    return networks.trace_renewal_origins(LoanBook.from_parquet(spark, data_dir))


def guarantor_risk_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group people linked directly or transitively by guarantees, with loan totals per group."""
    return networks.build_guarantee_groups(LoanBook.from_parquet(spark, data_dir))


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly HLL sketches of the audit log and estimate distinct accounts from them."""
    sketch_table = Warehouse.scratch(spark).table("cuentas_activas")
    sketches.update_account_sketches(
        sketch_table, LoanBook.from_parquet(spark, data_dir).log
    )
    return sketches.estimate_active_accounts(sketch_table.read())


def approx_balance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of note balances."""
    return sketches.estimate_balance_quantiles(
        LoanBook.from_parquet(spark, data_dir).note_snapshots
    )


def approx_frequent_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent accounts for each audit log entry type."""
    return sketches.find_frequent_accounts(LoanBook.from_parquet(spark, data_dir).log)
