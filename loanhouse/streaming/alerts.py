"""Alerts on drawdowns that follow a limit increase on the same account within a day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from loanhouse.functions.dates import SECONDS_PER_DAY, to_utc_date
from loanhouse.operators.joins import lookup_join
from loanhouse.operators.running import with_running_aggregates
from loanhouse.plans.links import with_account
from loanhouse.plans.portfolio.audit_log import limit_increases
from loanhouse.scratch import materialize
from loanhouse.sources.book import LoanBook, is_live
from loanhouse.sources.warehouse import Table
from loanhouse.streaming.increments import MicroBatch, for_each_micro_batch

_MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000
_EVENT_SCHEMA = """
    cuenta string, day date, at timestamp, is_drawdown boolean, id bigint, monto decimal(18,2)"""
_ALERT_SCHEMA = """
    disposicion_id bigint, cuenta string, monto decimal(18,2), drawn_at timestamp,
    increases bigint, last_increase_at timestamp"""


def alert_on_drawdowns(
    drawdowns: DataFrame, log: DataFrame, book: LoanBook, events: Table, alerts: Table
) -> DataStreamWriter:
    """Keep one alert per live drawdown with an increase in the 24 hours up to it.

    A stream-stream join would emit every pair of a busy account's drawdowns and increases. Instead
    both streams are stored in ``events``, and each increment recounts the account days that it can
    affect, so it does not matter which side arrives first.
    """
    drawn = drawdowns.filter(is_live()).selectExpr(
        "fecha_creacion AS at", "true AS is_drawdown", "id", "credito_id", "monto"
    )
    raised = limit_increases(log).selectExpr(
        "fecha_creacion AS at", "false AS is_drawdown", "id", "cuenta"
    )
    both = drawn.unionByName(raised, allowMissingColumns=True).filter(
        F.col("at").isNotNull()
    )
    events.create(StructType.fromDDL(_EVENT_SCHEMA))
    alerts.create(StructType.fromDDL(_ALERT_SCHEMA))

    def apply(increment: MicroBatch) -> None:
        placed = with_account(increment.rows.filter("is_drawdown").drop("cuenta"), book)
        arrived = placed.filter("cuenta IS NOT NULL").unionByName(
            increment.rows.filter("NOT is_drawdown")
        )
        arrived = arrived.withColumn("day", to_utc_date("at"))
        increment.append(events, arrived)
        first, last = increment.rows.agg(
            F.min(to_utc_date("at")), F.max(to_utc_date("at"))
        ).first()
        if first is not None:
            # File statistics skip the stored events that are too far from this increment's days.
            span = F.col("day").between(
                F.date_sub(F.lit(first), 1), F.date_add(F.lit(last), 1)
            )
            recounted = _compute_alerts(
                _find_affected_events(events.read().filter(span), arrived)
            )
            increment.replace(alerts, materialize(recounted), "disposicion_id")

    return for_each_micro_batch(both, apply)


def _find_affected_events(events: DataFrame, arrived: DataFrame) -> DataFrame:
    """The drawdowns whose count ``arrived`` may have changed, and all increases that they can see.

    Those are the drawdowns of an arrival's day and the next, and the increases from the day before.
    """
    offsets = F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1)))
    days = (
        arrived.withColumn("offset", offsets)
        .groupBy("cuenta", F.date_add("day", F.col("offset")).alias("day"))
        .agg((F.max("offset") >= 0).alias("recount"))
    )
    near = lookup_join(events, days, ["cuenta", "day"])
    return near.filter("recount OR NOT is_drawdown").select(events.columns)


def _compute_alerts(events: DataFrame) -> DataFrame:
    """Sweep each account's timeline, on which an increase counts from its time until a day later."""

    def point(delay: int, change: int) -> Column:
        return F.struct(
            (F.unix_micros("at") + delay).alias("time"), F.lit(change).alias("change")
        )

    points = F.when(F.col("is_drawdown"), F.array(point(0, 0))).otherwise(
        F.array(point(0, 1), point(_MICROS_PER_DAY, -1))
    )
    # At one instant, increases begin before drawdowns and end after them: both ends are included.
    swept = with_running_aggregates(
        events.select("*", F.inline(points)),
        ["cuenta"],
        ["time", F.desc("change"), "id"],
        sums={"increases": F.col("change")},
        maxima={"last_increase_at": F.when(F.col("change") == 1, F.col("at"))},
    )
    return swept.filter("is_drawdown AND increases > 0").selectExpr(
        "id AS disposicion_id",
        "cuenta",
        "monto",
        "at AS drawn_at",
        "increases",
        "last_increase_at",
    )
