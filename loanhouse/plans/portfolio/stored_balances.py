"""Incremental refresh and month-end backfill of persisted capital balances."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanhouse import codes
from loanhouse.functions.dates import (
    changed_since,
    midnight,
    month_ends,
    calendar_months_between,
    to_utc_date,
)
from loanhouse.functions.money import sum_cents_as_money
from loanhouse.operators.joins import lookup_join
from loanhouse.plans.portfolio.schedule import (
    DRAWDOWN_KEY,
    get_charges_for_concepts,
    is_paid,
    is_pending,
    is_unsettled,
    with_balances,
    with_line_cents,
)
from loanhouse.scratch import materialize, scratch_scope
from loanhouse.sources.book import LoanBook
from loanhouse.sources.dated import read_dates, replace_dates
from loanhouse.sources.warehouse import Table

_AS_OF_PROPERTY = "current_as_of"


def seed_capital_balances(book: LoanBook, target: Table, as_of: date) -> None:
    """Write every loan's capital balances from the instalments that existed at the start of ``as_of``."""
    created_at = F.col("fecha_creacion")
    existing = book.instalments.filter(
        created_at.isNull() | (created_at < midnight(as_of))
    )
    balances = _compute_capital_balances(
        book.loan_ids, book.replacing(crcronograma=existing), as_of
    )
    target.create(balances.schema).overwrite(
        balances, {_AS_OF_PROPERTY: as_of.isoformat()}, key="credito_id"
    )


def refresh_capital_balances(book: LoanBook, target: Table, as_of: date) -> None:
    """Incrementally refresh the stored balances to ``as_of``. The refresh is idempotent.

    Only loans with an instalment that was created, modified or became due since the last refresh
    are recomputed. All other rows, including their ``fecha_calculo``, are left unchanged.
    """
    watermark = date.fromisoformat(target.marks[_AS_OF_PROPERTY])
    if as_of <= watermark:
        return
    became_due = (F.col("fecha_ven") >= watermark) & (F.col("fecha_ven") < as_of)
    affected_loan_ids = (
        book.instalments.filter(changed_since(watermark) | became_due)
        .select("credito_id")
        .distinct()
    )

    # Materializing gives each intermediate result a known size, so a small one can filter the
    # next, larger table at scan time.
    with scratch_scope():
        loans = materialize(affected_loan_ids.join(book.loan_ids, "credito_id"))
        schedule = book.instalments.select("id", *DRAWDOWN_KEY, "fecha_ven", "estatus")
        instalments = materialize(
            lookup_join(schedule, loans, "credito_id", "left_semi")
        )
        instalment_ids = instalments.select(F.col("id").alias("cronograma_id"))
        unsettled_charges = (
            get_charges_for_concepts(book, codes.CAPITAL)
            .filter(is_unsettled())
            .drop("id", "credito_id")
        )
        charges = lookup_join(
            unsettled_charges, instalment_ids, "cronograma_id", "left_semi"
        )
        filtered_book = book.replacing(
            crcronograma=instalments, crcronograma_det=charges
        )
        balances = materialize(_compute_capital_balances(loans, filtered_book, as_of))
        target.upsert(
            balances,
            ["credito_id"],
            {_AS_OF_PROPERTY: as_of.isoformat()},
            distinct_keys=True,
        )


def compute_month_end_balances(
    book: LoanBook, start_date: date, end_date: date
) -> DataFrame:
    """Compute each loan's month-end outstanding and overdue capital from ``start_date`` to ``end_date``.

    An instalment is open from its creation date until its payment date; partial payments have no
    date, so they are ignored. Each instalment is exploded only to the month ends on which it was open.
    """
    start = F.lit(start_date)
    last_month_offset = calendar_months_between(F.lit(end_date), F.lit(start_date))
    is_paid_with_date = is_paid() & F.col("fecha_pago").isNotNull()
    instalments = (
        book.instalments.dropna(subset=["credito_id", "fecha_creacion"])
        .filter(is_pending() | is_paid_with_date)
        .select(
            "id",
            "credito_id",
            "fecha_ven",
            F.greatest(
                calendar_months_between(to_utc_date("fecha_creacion"), start), F.lit(0)
            ).alias("opens"),
            F.least(
                F.when(is_paid(), calendar_months_between("fecha_pago", start) - 1),
                last_month_offset,
            ).alias("closes"),
        )
        .filter(F.col("opens") <= F.col("closes"))
    )
    is_past_due = F.col("fecha_ven") < F.col("fin_mes")
    return (
        with_line_cents(
            instalments,
            get_charges_for_concepts(book, codes.CAPITAL),
            {"capital": F.col("monto")},
            "left",
        )
        .withColumn("month", F.explode(F.sequence("opens", "closes")))
        .withColumn("fin_mes", F.last_day(F.add_months(start, F.col("month"))))
        .groupBy("fin_mes", "credito_id")
        .agg(
            F.count("*").alias("open_instalments"),
            sum_cents_as_money("capital").alias("saldo_capital"),
            sum_cents_as_money(F.when(is_past_due, F.col("capital"))).alias(
                "capital_vencido"
            ),
            F.max(F.when(is_past_due, F.datediff("fin_mes", "fecha_ven")).otherwise(0))
            .cast("long")
            .alias("dias_venc"),
        )
    )


def backfill_month_ends(
    book: LoanBook, path: str, start_date: date, end_date: date
) -> DataFrame:
    """Overwrite the date range's month-end snapshot partitions at ``path`` and return the full table."""
    balances = compute_month_end_balances(book, start_date, end_date)
    replace_dates(balances, path, "fin_mes", month_ends(start_date, end_date))
    return read_dates(balances.sparkSession, path, balances.schema)


def _compute_capital_balances(
    loans: DataFrame, book: LoanBook, as_of: date
) -> DataFrame:
    balances = with_balances(
        loans, book, as_of, ["capital_vigente", "capital_vencido"], due_dates=False
    )
    return balances.withColumn("fecha_calculo", F.lit(as_of))
