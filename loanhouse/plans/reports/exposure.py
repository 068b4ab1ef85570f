"""Exposure reports: outstanding capital by branch and product, by maturity and by borrower."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanhouse import codes
from loanhouse.functions.dates import month_start
from loanhouse.functions.money import (
    MONEY_TOTAL_TYPE,
    safe_divide,
    total,
    sum_cents_as_money,
)
from loanhouse.operators.joins import lookup_join
from loanhouse.operators.running import with_running_aggregates
from loanhouse.plans.links import select_application_columns
from loanhouse.plans.portfolio import schedule
from loanhouse.plans.portfolio.attributes import with_funding_and_frequency
from loanhouse.scratch import materialize
from loanhouse.sources.book import LoanBook, is_reviewed


def rollup(book: LoanBook, as_of: date) -> DataFrame:
    """Aggregate reviewed loans' capital by branch and product, with branch and grand totals.

    A loan's entire outstanding capital is *at risk* if any of its instalments is overdue.
    """
    reviewed_loans = book.loans.filter(is_reviewed())
    loans = select_application_columns(
        reviewed_loans, book, "sucursal_id", "producto_id", "persona_id"
    )
    rollup_level = (
        F.when(F.grouping("sucursal_id") == 1, "total")
        .when(F.grouping("producto_id") == 1, "branch")
        .otherwise("product")
    )
    measures = {
        "loans": F.count("*"),
        "borrowers": F.count_distinct("persona_id"),
        "saldo_capital": total("saldo_capital"),
        "capital_vencido": total("capital_vencido"),
        "capital_at_risk": total(
            F.when(F.col("amort_venc") > 0, F.col("saldo_capital"))
        ),
    }
    return (
        schedule.with_balances(loans, book, as_of, ["saldo_capital", "capital_vencido"])
        .rollup("sucursal_id", "producto_id")
        .agg(
            rollup_level.alias("nivel"),
            *(expr.alias(name) for name, expr in measures.items()),
        )
        .select("nivel", "sucursal_id", "producto_id", *measures)
        .withColumn(
            "risk_ratio", safe_divide(F.col("capital_at_risk"), F.col("saldo_capital"))
        )
    )


def build_maturity_ladder(book: LoanBook, as_of: date) -> DataFrame:
    """Sum upcoming capital and interest by funding source and due month, with running totals."""
    amounts = {
        "capital": schedule.amount_for_concepts(codes.CAPITAL, schedule.owed()),
        "interes": schedule.amount_for_concepts(codes.INTEREST, schedule.owed()),
    }
    sum_exprs = [total(name).alias(name) for name in amounts]
    upcoming = book.instalments.filter(F.col("fecha_ven") >= as_of)
    drawdown_totals = (
        schedule.with_line_cents(
            upcoming,
            schedule.get_charges_for_concepts(book, codes.CAPITAL + codes.INTEREST),
            amounts,
        )
        .groupBy(*schedule.DRAWDOWN_KEY, month_start("fecha_ven").alias("inicio_mes"))
        .agg(*(sum_cents_as_money(name).alias(name) for name in amounts))
    )
    cumulative_window = Window.partitionBy("fuentes").orderBy("inicio_mes")
    running_total = F.sum(F.col("capital") + F.col("interes")).over(cumulative_window)
    return (
        schedule.join_live_drawdowns(drawdown_totals, book, list(amounts))
        .groupBy("credito_id", "inicio_mes")
        .agg(*sum_exprs)
        .join(with_funding_and_frequency(book.loan_ids, book), "credito_id")
        .groupBy("fuentes", "inicio_mes")
        .agg(*sum_exprs)
        .withColumn("cumulative", running_total.cast(MONEY_TOTAL_TYPE))
    )


def compute_borrower_concentration(book: LoanBook, as_of: date) -> DataFrame:
    """Rank borrowers with outstanding capital and compute their individual and cumulative shares.

    Borrowers with equal exposure get the same rank and cumulative share.
    """
    exposure = F.col("exposure")
    loans = select_application_columns(
        book.loans.filter(is_reviewed()), book, "persona_id"
    ).dropna()
    borrowers = materialize(
        schedule.with_balances(loans, book, as_of, ["saldo_capital"], due_dates=False)
        .groupBy("persona_id")
        .agg(F.count("*").alias("loans"), total("saldo_capital").alias("exposure"))
        .filter(exposure > 0)
    )
    tie_count = F.col("count")
    running_totals = with_running_aggregates(
        borrowers.groupBy("exposure").count(),
        keys=[],
        order=[exposure.desc()],
        sums={"people_so_far": tie_count, "owed_so_far": exposure * tie_count},
    )
    total_exposure = borrowers.agg(F.sum(exposure)).scalar()
    return lookup_join(borrowers, running_totals, "exposure").select(
        *borrowers.columns,
        (F.col("people_so_far") - tie_count + 1).alias("exposure_rank"),
        safe_divide(exposure, total_exposure).alias("exposure_share"),
        safe_divide(F.col("owed_so_far"), total_exposure).alias("cumulative_share"),
    )
