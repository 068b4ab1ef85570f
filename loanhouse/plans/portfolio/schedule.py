"""Loan balances and payment summaries computed from instalment schedules.

Amounts are rolled up in stages: detail lines to instalments, instalments to drawdowns, drawdowns to
loans. Join keys are therefore unique on both sides, and a skewed credit line with a third of all
instalments is partially aggregated before the shuffle. The first two stages, which process nearly
all the rows, sum integer cents; from the drawdown level up, amounts are decimals again.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanhouse import codes
from loanhouse.functions.money import (
    cents,
    has_nonzero_cents,
    zero_if_null,
    split_cents,
    sum_cents,
    sum_cents_as_money,
)
from loanhouse.sources.book import LoanBook, is_live

DRAWDOWN_KEY = ["credito_id", "no_disposicion"]

# Due date filters for a balance. A line with a null due date is neither current nor past due.
ANY_TIME = "any time"
CURRENT = "current"
PAST_DUE = "past due"


class BalanceSpec(NamedTuple):
    concepts: tuple[int, ...]
    due: str


BALANCES = {
    "saldo_capital": BalanceSpec(codes.CAPITAL, ANY_TIME),
    "saldo_interes": BalanceSpec(codes.INTEREST, ANY_TIME),
    "capital_vigente": BalanceSpec(codes.CAPITAL, CURRENT),
    "interes_vigente": BalanceSpec(codes.INTEREST, CURRENT),
    "capital_vencido": BalanceSpec(codes.CAPITAL, PAST_DUE),
    "interes_vencido": BalanceSpec(codes.INTEREST, PAST_DUE),
    "mora_info": BalanceSpec(codes.MEMO_DEFAULT_INTEREST, ANY_TIME),
    "moratorios": BalanceSpec(codes.DEFAULT_INTEREST, ANY_TIME),
    "falta_pago": BalanceSpec(codes.MISSED_PAYMENT_FEE, PAST_DUE),
    "pago_tardio": BalanceSpec(codes.LATE_FEE, PAST_DUE),
}


def owed() -> Column:
    """Return a detail line's outstanding amount: negative if overpaid, null if either amount is null."""
    return F.col("monto") - F.col("monto_pag")


def is_unsettled() -> Column:
    return F.col("monto") != F.col("monto_pag")


def amount_for_concepts(concepts: Sequence[int], amount: Column) -> Column:
    return F.when(F.col("ncconceptos_id").isin(*concepts), amount)


def is_paid() -> Column:
    return F.col("estatus") == codes.PAID


def is_pending() -> Column:
    return F.col("estatus") == codes.PENDING


def is_paid_or_pending() -> Column:
    return F.col("estatus").isin(codes.PAID, codes.PENDING)


def is_overdue(as_of: date) -> Column:
    return is_pending() & (F.col("fecha_ven") < as_of)


def is_late(grace_days: int = 0) -> Column:
    """Return whether an instalment is pending or was paid more than ``grace_days`` after its due date."""
    paid_late = is_paid() & (F.datediff("fecha_pago", "fecha_ven") > grace_days)
    return F.coalesce(is_pending() | paid_late, F.lit(False))


def get_due_instalments(book: LoanBook, as_of: date) -> DataFrame:
    """Return the paid and pending instalments that were due before ``as_of``."""
    return book.instalments.filter(is_paid_or_pending() & (F.col("fecha_ven") < as_of))


def get_charges_for_concepts(book: LoanBook, concepts: Sequence[int]) -> DataFrame:
    return book.charges.filter(F.col("ncconceptos_id").isin(*concepts))


def with_line_cents(
    instalments: DataFrame,
    lines: DataFrame,
    amounts: Mapping[str, Column],
    how: str = "inner",
) -> DataFrame:
    """Add the sums of ``amounts`` over each instalment's detail ``lines``, in `split_cents` format.

    Instalments without detail lines are dropped, or get null sums if ``how`` is ``left``.
    """
    lines = lines.withColumns({name: cents(amount) for name, amount in amounts.items()})
    sums = lines.groupBy(F.col("cronograma_id").alias("id")).agg(
        *(sum_cents(split_cents(F.col(name))).alias(name) for name in amounts)
    )
    return instalments.join(sums, "id", how)


def count_live_drawdown_copies(book: LoanBook) -> DataFrame:
    """Return one row per live drawdown key, with its source row count in ``copies``."""
    return (
        book.drawdowns.filter(is_live())
        .groupBy(DRAWDOWN_KEY)
        .agg(F.count("*").alias("copies"))
    )


def join_live_drawdowns(
    per_drawdown: DataFrame, book: LoanBook, amount_cols: Sequence[str]
) -> DataFrame:
    """Filter totals to live drawdowns, multiplying ``amount_cols`` by the row count so duplicates count too."""
    weighted_amounts = {name: F.col(name) * F.col("copies") for name in amount_cols}
    return (
        per_drawdown.join(count_live_drawdown_copies(book), DRAWDOWN_KEY)
        .withColumns(weighted_amounts)
        .drop("copies")
    )


def with_balances(
    loans: DataFrame,
    book: LoanBook,
    as_of: date,
    balance_names: Sequence[str] = tuple(BALANCES),
    *,
    due_dates: bool = True,
    include_payments: bool = False,
) -> DataFrame:
    """Add the requested `BALANCES` columns for each ``credito_id``, defaulting to 0.

    With ``due_dates``, also add ``venc``, the next due date regardless of payment status, and
    ``amort_venc``, the number of overdue instalments. Both consider every instalment with a detail
    line; without them, only the few unsettled lines need to be shuffled. With
    ``include_payments``, also compute the `with_payments` columns in the same pass.
    """
    is_current = F.col("fecha_ven") >= as_of
    due_filters = {ANY_TIME: F.lit(True), CURRENT: is_current, PAST_DUE: ~is_current}
    owed_cols = {
        BALANCES[name].concepts: f"owed_{BALANCES[name].concepts[0]}"
        for name in balance_names
    }
    affects_balances = reduce(
        or_, (has_nonzero_cents(F.col(col_name)) for col_name in owed_cols.values())
    )
    if due_dates:
        lines = book.charges
        affects_balances = affects_balances | is_current | is_overdue(as_of)
    else:
        lines = get_charges_for_concepts(book, sum(owed_cols, ())).filter(
            is_unsettled()
        )

    # Comparing decimals is far cheaper than subtracting them, and most lines are settled.
    line_balance = F.when(is_unsettled(), owed())
    owed_amounts = {
        col_name: amount_for_concepts(concepts, line_balance)
        for concepts, col_name in owed_cols.items()
    }

    def sum_balance(name: str) -> Column:
        concepts, due = BALANCES[name]
        return sum_cents_as_money(
            F.when(due_filters[due], F.col(owed_cols[concepts]))
        ).alias(name)

    # Due date metrics only include instalments that have a detail line and belong to a live drawdown.
    has_lines = F.col(next(iter(owed_cols.values()))).isNotNull()
    has_live_drawdown = F.col("copies").isNotNull()
    how = "left" if include_payments else "inner"
    per_drawdown = (
        with_line_cents(book.instalments, lines, owed_amounts, how)
        # Most instalments are already settled; filter them out unless the payment metrics need them.
        .filter(affects_balances | is_paid() if include_payments else affects_balances)
        .groupBy(DRAWDOWN_KEY)
        .agg(
            F.min(F.when(has_lines & is_current, F.col("fecha_ven"))).alias("venc"),
            *map(sum_balance, balance_names),
            F.count_if(has_lines & is_overdue(as_of)).alias("amort_venc"),
            *(_payment_aggregates() if include_payments else []),
        )
    )
    payment_aggs = (
        [F.sum("pagos").alias("pagos"), F.max("ultimo_pago").alias("ultimo_pago")]
        if include_payments
        else []
    )
    per_loan = (
        per_drawdown.join(count_live_drawdown_copies(book), DRAWDOWN_KEY, how)
        .groupBy("credito_id")
        .agg(
            F.min(F.when(has_live_drawdown, F.col("venc"))).alias("venc"),
            *(
                F.sum(F.col(name) * F.col("copies")).alias(name)
                for name in balance_names
            ),
            F.sum(F.when(has_live_drawdown, F.col("amort_venc"))).alias("amort_venc"),
            *payment_aggs,
        )
    )
    balances = loans.join(per_loan, "credito_id", "left").withColumns(
        {name: zero_if_null(name) for name in balance_names}
    )
    balances = balances.fillna(
        0, ["amort_venc", "pagos"] if include_payments else ["amort_venc"]
    )
    return balances if due_dates else balances.drop("venc", "amort_venc")


def with_payments(loans: DataFrame, book: LoanBook) -> DataFrame:
    """Add each loan's paid instalment count and last payment date, across all drawdowns."""
    payments = (
        book.instalments.filter(is_paid())
        .groupBy("credito_id")
        .agg(*_payment_aggregates())
    )
    return loans.join(payments, "credito_id", "left").fillna({"pagos": 0})


def _payment_aggregates() -> list[Column]:
    last_payment_date = F.max(F.when(is_paid(), F.col("fecha_pago")))
    return [
        F.count_if(is_paid()).alias("pagos"),
        last_payment_date.alias("ultimo_pago"),
    ]
