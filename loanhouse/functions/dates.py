"""Business dates and calendar windows. Timestamps are always converted to dates in UTC."""

from __future__ import annotations

from calendar import monthrange
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def midnight(day: date) -> datetime:
    """Return the start of ``day`` in UTC. Comparing a column with it allows predicate pushdown."""
    return datetime.combine(day, time(), timezone.utc)


def date_range(start: date, end: date, step: int = 1) -> list[date]:
    """Return every ``step``-th date from ``start`` to ``end``, inclusive."""
    return [
        start + timedelta(offset) for offset in range(0, (end - start).days + 1, step)
    ]


def month_ends(start: date, end: date) -> list[date]:
    """Return the last day of each month that overlaps the range ``start`` to ``end``, inclusive."""
    days = date_range(start, end)
    return sorted({day.replace(day=monthrange(day.year, day.month)[1]) for day in days})


def to_utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def to_utc_timestamp_ntz(timestamp: Column | str) -> Column:
    """Convert ``timestamp`` to a ``timestamp_ntz`` holding its UTC wall-clock time."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before ``day``."""
    return F.date_sub(day, F.weekday(day))


def month_start(day: Column | str) -> Column:
    return F.trunc(day, "month")


def calendar_months_between(end: Column | str, start: Column | str) -> Column:
    """Count the month boundaries between two dates."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def changed_since(
    day: date,
    created_col: str = "fecha_creacion",
    modified_col: str = "fecha_modificacion",
) -> Column:
    """Return a predicate for rows created or modified on or after ``day``. Null timestamps never match."""
    # A string bound is coerced to each column's type: timestamp, timestamp_ntz or date.
    start = f"{day} 00:00:00Z"
    return (F.col(created_col) >= start) | (F.col(modified_col) >= start)


def calendar_columns(day: Column) -> list[Column]:
    """Build columns for the operating week and month containing ``day``, with dates as ISO strings.

    ``semana`` is the ISO week but ``anio`` is the calendar year, so the last days of December can
    be in week 1 of the year that is ending.
    """
    monday = week_start(day)
    return [
        day.cast("string").alias("fecha_ejecucion"),
        monday.cast("string").alias("inicio_semana"),
        F.date_add(monday, 6).cast("string").alias("fin_semana"),
        F.weekofyear(day).alias("semana"),
        month_start(day).cast("string").alias("inicio_mes"),
        F.last_day(day).cast("string").alias("fin_mes"),
        F.month(day).alias("mes"),
        F.year(day).alias("anio"),
    ]
