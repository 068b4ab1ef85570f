"""Reports on credit line usage and the effective interest rates of drawdowns."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanhouse import codes
from loanhouse.functions.dates import to_utc_date
from loanhouse.functions.money import (
    MONEY_TOTAL_TYPE,
    combine_cents,
    sum_cents_as_money,
)
from loanhouse.functions.rates import daily_yield
from loanhouse.operators.joins import lookup_join
from loanhouse.operators.running import with_running_aggregates
from loanhouse.plans.links import with_account
from loanhouse.plans.portfolio.audit_log import limit_increases
from loanhouse.plans.portfolio.schedule import (
    DRAWDOWN_KEY,
    get_charges_for_concepts,
    is_pending,
    with_line_cents,
)
from loanhouse.sources.book import LoanBook, is_live, is_reviewed

DAYS_PER_YEAR = 360


def find_dormant_accounts(
    book: LoanBook, as_of: date, idle_days: int = 90
) -> DataFrame:
    """Return reviewed accounts with no pending instalments and no drawdowns for over ``idle_days``.

    Accounts without drawdowns fall back to their latest contract date. ``increases_since`` counts
    the credit limit increases since the account was last used.
    """
    loan_key = F.col("credito_id").alias("id")
    last_drawdowns = (
        book.drawdowns.filter(is_live())
        .groupBy(loan_key)
        .agg(F.max("fecha_creacion").alias("drawn_at"))
    )
    pending_counts = (
        book.instalments.filter(is_pending())
        .groupBy(loan_key)
        .agg(F.count("*").alias("pending"))
    )
    dormant = (
        book.loans.filter(F.col("cuenta").isNotNull())
        .join(last_drawdowns, "id", "left")
        .join(pending_counts, "id", "left")
        .groupBy("cuenta")
        .agg(
            F.coalesce(to_utc_date(F.max("drawn_at")), F.max("fecha_contrato")).alias(
                "last_used"
            ),
            (F.bool_or(is_reviewed()) & (F.count("pending") == 0)).alias("settled"),
        )
        .withColumn("idle_days", F.datediff(F.lit(as_of), "last_used").cast("long"))
        .filter(F.col("settled") & (F.col("idle_days") > idle_days))
    )
    daily_increases = (
        limit_increases(book.log)
        .groupBy("cuenta", to_utc_date("fecha_creacion").alias("day"))
        .count()
    )
    increases_since_last_use = F.when(
        F.col("day") > F.col("last_used"), F.col("count")
    ).otherwise(0)
    return (
        dormant.join(daily_increases, "cuenta", "left")
        .groupBy("cuenta", "last_used", "idle_days")
        .agg(F.sum(increases_since_last_use).alias("increases_since"))
    )


def get_latest_limit_increases(book: LoanBook) -> DataFrame:
    """Return the account's limit increase count and latest increase as of each drawdown.

    Drawdowns and increases are unioned into one timeline per account. A join would fan out on
    high-volume accounts by pairing every drawdown with every increase.
    """
    drawdowns = book.drawdowns.selectExpr("id", "credito_id", "fecha_creacion AS at")
    increases = (
        limit_increases(book.log)
        .filter(F.col("fecha_creacion").isNotNull())
        .selectExpr(
            "cuenta",
            "id",
            "fecha_creacion AS at",
            "observaciones AS text",
            "1 AS raises",
        )
    )
    drawdowns = with_account(drawdowns, book, "left").drop("credito_id")
    timeline = drawdowns.unionByName(increases, allowMissingColumns=True)
    # Null timestamps sort before all increases; on ties, increases sort before drawdowns.
    order = [F.asc_nulls_first("at"), F.asc_nulls_last("raises"), "id"]
    increase = F.when(F.col("raises") == 1, F.struct("at", "id", "text"))
    running_aggregates = with_running_aggregates(
        timeline,
        ["cuenta"],
        order,
        sums={"so_far": F.col("raises")},
        maxima={"latest": increase},
    )
    return running_aggregates.filter(F.col("raises").isNull()).selectExpr(
        "id AS disposicion_id",
        "cuenta",
        "so_far AS increases_before",
        "latest.id AS increase_id",
        "latest.at AS increase_at",
        "latest.text AS increase_text",
    )


def compute_effective_rates(book: LoanBook) -> DataFrame:
    """Compute each live drawdown's effective rate (IRR) from its scheduled capital, interest and insurance.

    The rate is null unless scheduled repayments exceed the disbursed amount.
    """
    lines = get_charges_for_concepts(
        book, codes.CAPITAL + codes.INTEREST + codes.INSURANCE
    )
    # Aggregate to one entry per due date to bound the size of each collected array.
    schedules = (
        with_line_cents(book.instalments, lines, {"amount": F.col("monto")})
        .filter(combine_cents(F.col("amount")) > 0)
        .groupBy(*DRAWDOWN_KEY, "fecha_ven")
        .agg(
            F.count("*").alias("instalments"),
            sum_cents_as_money("amount").alias("amount"),
        )
        .groupBy(DRAWDOWN_KEY)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("fecha_ven", "instalments", "amount"))
            ).alias("due")
        )
    )
    drawdowns = book.drawdowns.filter(
        is_live() & (F.col("monto") > 0) & F.col("fecha_creacion").isNotNull()
    ).select(
        "id", *DRAWDOWN_KEY, "monto", to_utc_date("fecha_creacion").alias("drawn_on")
    )

    def sum_schedule_field(field: str, data_type: str) -> Column:
        zero = F.lit(0).cast(data_type)
        return F.coalesce(
            F.aggregate(f"due.{field}", zero, lambda acc, x: acc + x), zero
        )

    day_offsets = F.transform(
        "due.fecha_ven", lambda due_date: F.datediff(due_date, "drawn_on")
    )
    rate = daily_yield(F.col("monto"), day_offsets, F.col("due.amount"))
    return (
        lookup_join(drawdowns, schedules, DRAWDOWN_KEY, "left")
        .withColumn(
            "due",
            F.filter(
                "due", lambda cash_flow: cash_flow["fecha_ven"] > F.col("drawn_on")
            ),
        )
        .withColumn("flows", sum_schedule_field("instalments", "long"))
        .withColumn("scheduled", sum_schedule_field("amount", MONEY_TOTAL_TYPE))
        .withColumn("daily_rate", F.when(F.col("scheduled") > F.col("monto"), rate))
        .selectExpr("id AS disposicion_id", "flows", "scheduled", "daily_rate")
        .withColumn("annual_rate", F.col("daily_rate") * DAYS_PER_YEAR)
    )
