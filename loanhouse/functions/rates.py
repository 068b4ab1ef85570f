"""Implied interest rate (internal rate of return) of a payment schedule."""

import numpy
import pyarrow
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

_MAX_STEPS = 100
_TOLERANCE = 1e-12


def daily_yield(principal: Column, days: Column, amounts: Column) -> Column:
    """Return the daily rate that discounts ``amounts``, paid after ``days``, to ``principal``.

    ``days`` and ``amounts`` are arrays of positive numbers. The rate is null for an empty schedule and
    is only meaningful if the amounts sum to more than the principal.

    As a function of ``log_rate = ln(1 + rate)``, the log present value is convex, decreasing and
    nearly linear, so Newton's method converges from 0 in a few iterations without
    overshooting. Spark would interpret this loop one value at a time; NumPy vectorizes each
    iteration across a whole batch of schedules.
    """

    @arrow_udf("double")
    def solve(
        principals: pyarrow.Array, terms: pyarrow.Array, payments: pyarrow.Array
    ) -> pyarrow.Array:
        lengths = terms.value_lengths().fill_null(0).to_numpy()
        row_indices = numpy.repeat(numpy.arange(len(principals)), lengths)
        flat_terms = terms.flatten().to_numpy()
        flat_payments = payments.flatten().to_numpy()
        log_rate = numpy.zeros(len(principals))
        unconverged = lengths > 0
        for _ in range(_MAX_STEPS):
            if not unconverged.any():
                break
            discounted = flat_payments * numpy.exp(-log_rate[row_indices] * flat_terms)
            present_value = numpy.bincount(row_indices, discounted, len(principals))[
                unconverged
            ]
            slope = (
                numpy.bincount(row_indices, discounted * flat_terms, len(principals))[
                    unconverged
                ]
                / present_value
            )
            step = numpy.log(present_value / principals.to_numpy()[unconverged]) / slope
            log_rate[unconverged] += step
            unconverged[unconverged] = step > _TOLERANCE * log_rate[unconverged]
        if unconverged.any():
            raise ArithmeticError(f"A rate did not settle within {_MAX_STEPS} steps")
        return pyarrow.array(numpy.expm1(log_rate), mask=lengths == 0)

    return solve(principal.cast("double"), days, amounts.cast("array<double>"))
