"""Forecast how many open instalments each branch will collect in the coming weeks."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanhouse.functions.dates import to_utc_date
from loanhouse.plans.links import select_application_columns
from loanhouse.plans.portfolio.schedule import DRAWDOWN_KEY, is_paid, is_pending
from loanhouse.sources.book import LoanBook

FORECAST_WEEKS = 4

# Pseudo-count that smooths each arrears bucket's payment rate towards the rate across all buckets.
_PRIOR_INSTALMENTS = 10
# Due dates are bucketed at daily granularity within this range around a cut-off.
_DAYS_BEFORE = 8
_DAYS_AFTER = 7 * FORECAST_WEEKS + 7


def forecast_collections(book: LoanBook, cut_off: date) -> DataFrame:
    """Return due, paid and forecast counts of open instalments per branch and week from ``cut_off``.

    Whether an open instalment is paid in a given week depends mostly on its days to due date and
    its drawdown's arrears. Payment rates for each combination are estimated at historical cut-offs
    every `FORECAST_WEEKS` weeks, back to the first instalment. Their windows all end before
    ``cut_off``, so ``actual``, which is included for evaluation, never leaks into the forecast.
    """
    weeks = range(FORECAST_WEEKS)
    timing_window = Window.partitionBy("timing")

    def estimate_payment_rate(week: int) -> Column:
        prior_rate = F.sum(f"paid_{week}").over(timing_window) / F.sum("open").over(
            timing_window
        )
        smoothed_paid = F.col(f"paid_{week}") + _PRIOR_INSTALMENTS * prior_rate
        return smoothed_paid / (F.col("open") + _PRIOR_INSTALMENTS)

    # Safe to broadcast: `_days_to_due_bucket` has under a hundred values and arrears has five.
    bucket_keys = ["timing", "arrears"]
    payment_rates_df = (
        _build_open_instalment_features(book, cut_off, earlier=True)
        .groupBy(bucket_keys)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ["open", *(f"paid_{week}" for week in weeks)]
            )
        )
        .select(
            *bucket_keys, F.array(*map(estimate_payment_rate, weeks)).alias("chances")
        )
    )

    def predict_payments(week: int) -> Column:
        # Fall back to the number of instalments due for bucket combinations with no history.
        return F.coalesce(F.col("open") * F.col("chances")[week], F.col(f"due_{week}"))

    def build_week_struct(week: int) -> Column:
        return F.struct(
            F.lit(cut_off + timedelta(weeks=week)).alias("inicio_semana"),
            F.col(f"due_{week}").alias("due"),
            F.col(f"paid_{week}").alias("actual"),
            F.col(f"expected_{week}").alias("forecast"),
        )

    measures = [
        f"{name}_{week}" for name in ("due", "paid", "expected") for week in weeks
    ]
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    loan_branches_df = select_application_columns(
        book.loans, book, "sucursal_id"
    ).dropna()
    return (
        _build_open_instalment_features(book, cut_off, earlier=False)
        .join(F.broadcast(payment_rates_df), bucket_keys, "left")
        .withColumns({f"expected_{week}": predict_payments(week) for week in weeks})
        .groupBy("credito_id")
        .agg(*sum_exprs)
        .join(loan_branches_df, "credito_id")
        .groupBy("sucursal_id")
        .agg(*sum_exprs)
        .select("sucursal_id", F.inline(F.array(*map(build_week_struct, weeks))))
    )


def _build_open_instalment_features(
    book: LoanBook, as_of: date, *, earlier: bool
) -> DataFrame:
    """Count open instalments by cut-off, drawdown and `_days_to_due_bucket`.

    The cut-off is ``as_of``, or each historical one if ``earlier`` is set. ``arrears`` buckets the
    drawdown's oldest open instalment: not yet due, overdue by up to 8, 32 or 128 days, or by more.
    """
    cut_off = F.col("cut_off")

    def is_in_week(date_column: str, week: int) -> Column:
        return F.datediff(date_column, cut_off).between(7 * week, 7 * week + 6)

    # These offsets, in periods before as_of, bound the cut-offs at which an instalment was open.
    period_days = 7 * FORECAST_WEEKS
    paid_offset = F.when(
        is_paid(), F.ceil(F.datediff(F.lit(as_of), "fecha_pago") / period_days)
    )
    max_offset = F.floor(
        (F.datediff(F.lit(as_of), to_utc_date("fecha_creacion")) - 1) / period_days
    )
    min_offset = F.greatest(paid_offset, F.lit(int(earlier)))
    oldest_bucket = F.min("timing").over(Window.partitionBy("cut_off", *DRAWDOWN_KEY))
    return (
        book.instalments.filter(
            is_pending() | (is_paid() & F.col("fecha_pago").isNotNull())
        )
        .filter(min_offset <= max_offset)
        .withColumn(
            "back",
            F.explode(F.sequence(min_offset, max_offset)) if earlier else F.lit(0),
        )
        .filter(F.col("back") >= min_offset)
        .withColumn(
            "cut_off",
            F.date_sub(F.lit(as_of), (F.col("back") * period_days).cast("int")),
        )
        .groupBy(
            "cut_off",
            *DRAWDOWN_KEY,
            _days_to_due_bucket(F.datediff("fecha_ven", cut_off)).alias("timing"),
        )
        .agg(
            F.count("*").alias("open"),
            *(
                F.count_if(is_in_week("fecha_ven", week)).alias(f"due_{week}")
                for week in range(FORECAST_WEEKS)
            ),
            *(
                F.count_if(is_paid() & is_in_week("fecha_pago", week)).alias(
                    f"paid_{week}"
                )
                for week in range(FORECAST_WEEKS)
            ),
        )
        .withColumn("oldest", oldest_bucket)
        .withColumn(
            "arrears",
            sum((F.col("oldest") < -days).cast("int") for days in (0, 8, 32, 128)),
        )
    )


def _days_to_due_bucket(days_to_due: Column) -> Column:
    """Bucket days to due: daily near the cut-off, by power of two if long overdue, capped if far ahead."""
    overdue_bucket = -F.pow(2, F.ceil(F.log2(-days_to_due))).cast("int")
    return F.when(days_to_due < -_DAYS_BEFORE, overdue_bucket).otherwise(
        F.least(days_to_due, F.lit(_DAYS_AFTER))
    )
