"""Projecting ratings forward as a Markov chain of the observed monthly moves."""

from __future__ import annotations

from collections import Counter
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from loanhouse.codes import WORST_RATING
from loanhouse.operators.joins import lookup_join
from loanhouse.plans.snapshots.notes import CLOSED
from loanhouse.scratch import materialize
from loanhouse.session import create_local_df

# A rating scale gives a few dozen kinds of move. Beyond this many, they are not collected.
MAX_COLLECTED_TRANSITIONS = 2_000

_ABSORBING_STATES = {"p_default": WORST_RATING, "p_closed": CLOSED}


def compute_default_probabilities(
    roll_rates: DataFrame,
    horizon: int = 24,
    max_collected: int = MAX_COLLECTED_TRANSITIONS,
) -> DataFrame:
    """For each rating, the chance of having reached the worst one, or closed, after each month.

    Both outcomes are final. A rating that no note was seen to leave from reaches neither.
    """
    moves = (
        roll_rates.filter(~F.col("from_rating").isin(*_ABSORBING_STATES.values()))
        .groupBy("from_rating", "to_rating")
        .agg(F.sum("pagares").alias("notes"))
    )
    few = moves.take(max_collected + 1)
    if len(few) > max_collected:
        return _project_with_joins(moves, horizon)
    columns = "calificacion string, months int, p_default double, p_closed double"
    return create_local_df(
        moves.sparkSession, _project_on_driver(few, horizon), columns
    )


def _project_on_driver(moves: list[Row], horizon: int) -> list[tuple]:
    """A rating's chance within n months is the mean chance within n - 1 of where its notes go."""
    leaving = Counter()
    for origin, _, notes in moves:
        leaving[origin] += notes

    def month_later(outcome: str, chances: Counter) -> Counter:
        later = Counter({outcome: 1.0})
        for origin, destination, notes in moves:
            later[origin] += chances[destination] * notes / leaving[origin]
        return later

    rows = []
    reached = {
        outcome: Counter({outcome: 1.0}) for outcome in _ABSORBING_STATES.values()
    }
    for months in range(1, horizon + 1):
        reached = {
            outcome: month_later(outcome, chances)
            for outcome, chances in reached.items()
        }
        rows += [
            (rating, months, *(by[rating] for by in reached.values()))
            for rating in leaving
        ]
    return rows


def _project_with_joins(moves: DataFrame, horizon: int) -> DataFrame:
    """The same steps as `_project`, with one join per month."""
    moves = materialize(moves)
    notes = F.col("notes")
    means = [
        (
            F.sum(
                notes * F.coalesce(name, (F.col("to_rating") == outcome).cast("double"))
            )
            / F.sum(notes)
        ).alias(name)
        for name, outcome in _ABSORBING_STATES.items()
    ]
    results = []
    onward = moves.withColumns(
        {name: F.lit(None).cast("double") for name in _ABSORBING_STATES}
    )
    for months in range(1, horizon + 1):
        by_rating = onward.groupBy(F.col("from_rating").alias("calificacion"))
        results.append(
            materialize(by_rating.agg(F.lit(months).alias("months"), *means))
        )
        known = results[-1].select(
            F.col("calificacion").alias("to_rating"), *_ABSORBING_STATES
        )
        onward = lookup_join(moves, known, "to_rating", "left")
    return reduce(DataFrame.union, results)
