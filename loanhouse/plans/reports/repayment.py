"""Repayment reports: collections, statements, late payment streaks and vintage delinquency."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanhouse import codes
from loanhouse.functions.dates import month_start, calendar_months_between, week_start
from loanhouse.functions.money import (
    MONEY_TOTAL_TYPE,
    safe_divide,
    total,
    sum_cents_as_money,
)
from loanhouse.operators.running import with_running_aggregates
from loanhouse.plans.links import select_application_columns
from loanhouse.plans.portfolio.schedule import (
    get_charges_for_concepts,
    get_due_instalments,
    is_late,
    is_paid,
    is_paid_or_pending,
    is_pending,
    with_line_cents,
)
from loanhouse.sources.book import LoanBook, is_reviewed

# A loan is delinquent once any instalment is more than this many days past due.
DELINQUENCY_THRESHOLD_DAYS = 30


def aggregate_weekly_collections(book: LoanBook, as_of: date) -> DataFrame:
    """Sum capital and interest due before ``as_of`` and the amount paid, by due week and branch."""
    amounts = {"amount_due": F.col("monto"), "amount_paid": F.col("monto_pag")}
    charges = get_charges_for_concepts(book, codes.CAPITAL + codes.INTEREST)
    paid_on_time = is_paid() & (F.col("fecha_pago") <= F.col("fecha_ven"))
    return (
        with_line_cents(get_due_instalments(book, as_of), charges, amounts, "left")
        # Pre-aggregate to one row per loan and week before joining to get the branch.
        .groupBy("credito_id", week_start("fecha_ven").alias("inicio_semana"))
        .agg(
            F.count("*").alias("instalments"),
            F.count_if(paid_on_time).alias("on_time"),
            *(sum_cents_as_money(name).alias(name) for name in amounts),
        )
        .join(
            select_application_columns(book.loans, book, "sucursal_id"),
            "credito_id",
            "left",
        )
        .groupBy(
            "inicio_semana",
            "sucursal_id",
            F.weekofyear("inicio_semana").alias("semana"),
        )
        .agg(
            *(F.sum(name).alias(name) for name in ("instalments", "on_time")),
            *(total(name).alias(name) for name in amounts),
        )
        .withColumn(
            "collection_rate", safe_divide(F.col("amount_paid"), F.col("amount_due"))
        )
    )


def build_loan_statements(book: LoanBook, as_of: date) -> DataFrame:
    """Return charges, payments and running arrears per loan and day before ``as_of``."""
    instalments = book.instalments.filter(
        is_paid_or_pending() & F.col("credito_id").isNotNull()
    )
    amounts = {"charged": F.col("monto"), "paid": F.col("monto_pag")}
    event_dates = F.array("fecha_ven", F.when(is_paid(), F.col("fecha_pago")))
    # The window input is already aggregated to one row per loan and day.
    cumulative_window = Window.partitionBy("credito_id").orderBy("fecha")
    balance = F.sum(F.col("charged") - F.col("paid")).over(cumulative_window)
    return (
        with_line_cents(instalments, book.charges, amounts, "left")
        .select(
            "credito_id",
            *amounts,
            F.posexplode(event_dates).alias("is_payment", "fecha"),
        )
        .filter(F.col("fecha") < as_of)
        .groupBy("credito_id", "fecha")
        .agg(
            sum_cents_as_money(
                F.when(F.col("is_payment") == 0, F.col("charged"))
            ).alias("charged"),
            sum_cents_as_money(F.when(F.col("is_payment") == 1, F.col("paid"))).alias(
                "paid"
            ),
        )
        .withColumn("balance", balance.cast(MONEY_TOTAL_TYPE))
    )


def late_streaks(book: LoanBook, as_of: date, min_length: int = 3) -> DataFrame:
    """Find each loan's streaks of at least ``min_length`` consecutive late or unpaid instalments.

    A streak is ``ongoing`` if it includes the loan's last instalment due before ``as_of``.
    """
    late = F.col("late")
    instalments = (
        get_due_instalments(book, as_of)
        .filter(F.col("credito_id").isNotNull())
        .select(
            "credito_id",
            "fecha_ven",
            "id",
            is_late().alias("late"),
            is_pending().alias("unpaid"),
        )
    )
    # Gaps and islands: all instalments in a streak have the same count of later on-time ones.
    newest_first = [F.desc("fecha_ven"), F.desc("id")]
    with_streak_ids = with_running_aggregates(
        instalments,
        ["credito_id"],
        newest_first,
        sums={"punctual_since": (~late).cast("long")},
    )
    return (
        with_streak_ids.filter(late)
        .groupBy("credito_id", "punctual_since")
        .agg(
            F.min(F.struct("fecha_ven", "id"))["id"].alias("first_id"),
            F.min("fecha_ven").alias("first_due"),
            F.max("fecha_ven").alias("last_due"),
            F.count("*").alias("instalments"),
            F.count_if("unpaid").alias("unpaid"),
        )
        .filter(F.col("instalments") >= min_length)
        .withColumn("ongoing", F.col("punctual_since") == 0)
        .drop("punctual_since")
    )


def compute_vintage_delinquency(
    book: LoanBook, start_date: date, end_date: date
) -> DataFrame:
    """Compute cumulative delinquency rates by monthly cohort and months on book, for reviewed loans
    originated from ``start_date`` to ``end_date``, through the month of ``end_date``.
    """

    def months_on_book(date_col: Column) -> Column:
        return calendar_months_between(date_col, "cohort")

    first_delinquencies = (
        book.instalments.filter(is_late(DELINQUENCY_THRESHOLD_DAYS))
        .groupBy(F.col("credito_id").alias("id"))
        .agg(
            F.date_add(F.min("fecha_ven"), DELINQUENCY_THRESHOLD_DAYS + 1).alias(
                "bad_on"
            )
        )
    )
    delinquent_count = F.when(
        F.col("bad_after") <= F.col("months_on_book"), F.col("count")
    ).otherwise(0)
    return (
        book.loans.filter(
            is_reviewed() & F.col("fecha_contrato").between(start_date, end_date)
        )
        .withColumn("cohort", month_start("fecha_contrato"))
        .join(first_delinquencies, "id", "left")
        .groupBy("cohort", months_on_book(F.col("bad_on")).alias("bad_after"))
        .count()
        .withColumn(
            "months_on_book",
            F.explode(F.sequence(F.lit(0), months_on_book(F.lit(end_date)))),
        )
        .groupBy("cohort", "months_on_book")
        .agg(F.sum("count").alias("loans"), F.sum(delinquent_count).alias("bad_loans"))
        .withColumn("bad_rate", F.col("bad_loans") / F.col("loans"))
    )
