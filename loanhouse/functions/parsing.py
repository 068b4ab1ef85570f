"""Parse typed values from strings. Each parser returns null for invalid input.

Spark's casts accept formats the loan system never writes (``1d``, ``Infinity``, ``2024``, ``yes``), so
every cast here is guarded by a regex that defines the accepted format.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from loanhouse.functions.dates import to_utc_timestamp_ntz

NUMBER = r" *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+"
YEAR = r"(?!0000)[0-9]{4}"
ISO_DATE = YEAR + r"-[0-9]{2}-[0-9]{2}"
TIME_OF_DAY = r"[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
OFFSET = r"(?:Z|[+-][0-9]{2}:[0-9]{2})"


def matches(text: Column, pattern: str) -> Column:
    """Return whether ``text`` fully matches the regex ``pattern``."""
    return text.rlike(rf"\A(?:{pattern})\z")


def read_double(text: Column) -> Column:
    """Parse a finite double with an optional sign, decimal point and exponent."""
    value = text.try_cast("double")
    return F.when(matches(text, NUMBER) & (F.abs(value) < float("inf")), value)


def parse_rounded_decimal(text: Column, decimal_type: DecimalType) -> Column:
    """Parse a number, rounding half up to the scale of ``decimal_type``. Returns null on overflow."""
    # Check extreme exponents as a double first: as a decimal, 1e-999999999 has a billion digits.
    magnitude = F.abs(text.try_cast("double"))
    value = F.when(magnitude < 1e-40, F.lit(0).cast(decimal_type)).when(
        magnitude < 1e39, text.try_cast(decimal_type)
    )
    return F.when(matches(text, NUMBER), value)


def parse_exact_decimal(text: Column, decimal_type: DecimalType) -> Column:
    """Parse a number that fits ``decimal_type`` without rounding."""
    is_simple = matches(text, rf"-?[0-9]++(?:\.[0-9]{{0,{decimal_type.scale}}})?")
    rounded = parse_rounded_decimal(text, decimal_type)
    is_lossless = _significant_digits(text) == _significant_digits(
        rounded.cast("string")
    )
    return F.when(is_simple, text.try_cast(decimal_type)).when(is_lossless, rounded)


def _significant_digits(number: Column) -> Column:
    return F.btrim(F.regexp_replace(number, r"[eE].*|[^0-9]", ""), F.lit("0"))


def read_integer(text: Column) -> Column:
    """Parse a 64-bit integer in plain, decimal or scientific notation: ``12``, ``12.0`` or ``1.2e1``."""
    return parse_exact_decimal(text, DecimalType(19, 0)).try_cast("bigint")


def parse_boolean(text: Column) -> Column:
    """Parse ``true``, ``false``, ``1`` or ``0`` as a boolean, ignoring case."""
    lowered = F.lower(text)
    return F.when(lowered.isin("true", "1"), True).when(
        lowered.isin("false", "0"), False
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a valid date in ``YYYY-MM-DD`` format."""
    return F.when(matches(text, ISO_DATE), text.try_cast("date"))


def read_day_month_year(text: Column, *, padded: bool = False) -> Column:
    """Parse a valid date in ``D/M/YYYY`` format. If ``padded``, require a two-digit day and month."""
    digits_pattern = "[0-9]{2}" if padded else "[0-9]{1,2}"
    year_first = F.array_join(F.reverse(F.split(F.trim(text), "/")), "-")
    return F.when(
        matches(text, f" *{digits_pattern}/{digits_pattern}/{YEAR} *"),
        year_first.try_cast("date"),
    )


def read_instant(text: Column) -> Column:
    """Parse an ISO date with optional time and offset as a timestamp. The time zone defaults to UTC."""
    suffix = (
        F.when(matches(text, ISO_DATE), "T00:00:00Z")
        .when(matches(text, f"{ISO_DATE}[T ]{TIME_OF_DAY}"), "Z")
        .when(matches(text, f"{ISO_DATE}[T ]{TIME_OF_DAY}{OFFSET}"), "")
    )
    return F.concat(text, suffix).try_cast("timestamp")


def read_wall_clock(text: Column) -> Column:
    """Parse the formats accepted by `read_instant` as ``timestamp_ntz``, ignoring any offset."""
    is_iso_format = matches(text, f"{ISO_DATE}(?:[T ]{TIME_OF_DAY}{OFFSET}?)?")
    return F.when(is_iso_format, text.try_cast("timestamp_ntz"))


def normalize_timestamp(text: Column, formats: Sequence[str]) -> Column:
    """Convert ``text`` to ISO format using the first match in ``formats``; leave other text unchanged.

    Formats are Spark datetime patterns without a time zone, such as ``dd/MM/yyyy HH:mm``.
    """
    # Append a UTC offset so the session time zone and its DST gaps cannot affect the result.
    timestamps = (
        F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(f"{fmt} Z"))
        for fmt in formats
    )
    return F.coalesce(
        *(to_utc_timestamp_ntz(timestamp).cast("string") for timestamp in timestamps),
        text,
    )
