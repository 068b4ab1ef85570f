"""Exact arithmetic on monetary amounts, and ratios between them."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL_TYPE = "decimal(38,2)"

_BILLION = 10**9


def zero_if_null(amount: Column | str) -> Column:
    """Cast ``amount`` to ``MONEY_TOTAL_TYPE``, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TOTAL_TYPE)


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return zero_if_null(F.sum(amount))


def cents(amount: Column) -> Column:
    """Convert an amount of up to 18 digits to integer cents."""
    return (amount * 100).cast("long")


def from_cents(amount: Column) -> Column:
    return (amount * F.lit(Decimal("0.01"))).cast(MONEY_TOTAL_TYPE)


def split_cents(amount: Column) -> Column:
    """Split a `cents` value into two longs, ``billions`` and ``rest``, to be summed separately.

    Spark sums longs several times faster than decimals too wide for a long, which all money totals are.
    Like Spark's own decimal sum, each part can accumulate billions of maximum amounts without overflow.
    """
    billions = F.call_function("div", amount, F.lit(_BILLION))
    return F.struct(billions.alias("billions"), (amount % _BILLION).alias("rest"))


def sum_cents(parts: Column | str) -> Column:
    """Sum each field of the non-null `split_cents` structs, returning zeros if there are none."""
    parts = F.col(parts) if isinstance(parts, str) else parts
    return F.struct(
        *(
            F.coalesce(F.sum(parts[name]), F.lit(0)).alias(name)
            for name in ("billions", "rest")
        )
    )


def combine_cents(parts: Column) -> Column:
    """Convert a `split_cents` struct back to a decimal amount."""
    return from_cents(parts["billions"] * F.lit(Decimal(_BILLION)) + parts["rest"])


def has_nonzero_cents(parts: Column) -> Column:
    """Return whether either field of a `split_cents` struct is nonzero."""
    return (parts["billions"] != 0) | (parts["rest"] != 0)


def sum_cents_as_money(parts: Column | str) -> Column:
    return combine_cents(sum_cents(parts))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
