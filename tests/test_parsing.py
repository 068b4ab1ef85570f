"""Test parsing values from strings. The malformed inputs are synthetic."""

import math
import random
import re
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from loanhouse.functions import dates, money, parsing, text
from loanhouse.operators.conform import conform_to_schema
from tests.compare import to_sorted_tuples

HIGH_PRECISION_CONTEXT = Context(prec=200, rounding=ROUND_HALF_UP)


@pytest.fixture
def read(frame):
    def apply_parser(parser, inputs):
        df = frame("text string", *inputs)
        return dict(to_sorted_tuples(df.select("text", parser(F.col("text")))))

    return apply_parser


def generate_number_like_strings() -> list[str]:
    choice = random.Random(1).choice
    digits = [
        "",
        "0",
        "5",
        "12",
        "100",
        "005",
        "9223372036854775807",
        "9223372036854775808",
        "1" * 41,
    ]
    return [
        choice(["", "", " ", "\t"])
        + choice(["", "", "-", "+"])
        + choice(digits)
        + choice(["", "." + choice(digits), ".000", "." + "0" * 45 + "1"])
        + choice(["", "", "", "e2", "E-2", "e+30", "e-60", "e400", "e", "d"])
        + choice(["", "", "", " ", "\n"])
        for _ in range(4000)
    ]


def exact_value(raw_text: str) -> Decimal | None:
    well_formed = re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", raw_text)
    return Decimal(raw_text) if well_formed else None


def test_numeric_parsers_match_exact_arithmetic(read):
    inputs = generate_number_like_strings()
    doubles = read(parsing.read_double, inputs)
    integers = read(parsing.read_integer, inputs)
    rounded_decimals = read(
        lambda col: parsing.parse_rounded_decimal(col, DecimalType(18, 2)), inputs
    )
    exact_decimals = read(
        lambda col: parsing.parse_exact_decimal(col, DecimalType(18, 2)), inputs
    )
    for raw_text in inputs:
        actual = (
            doubles[raw_text],
            integers[raw_text],
            rounded_decimals[raw_text],
            exact_decimals[raw_text],
        )
        value = exact_value(raw_text)
        if value is None:
            assert actual == (None,) * 4, raw_text
            continue
        is_int64 = value == value.to_integral_value() and -(2**63) <= value < 2**63
        rounded_value = (
            HIGH_PRECISION_CONTEXT.quantize(value, Decimal("0.01"))
            if value.copy_abs() < 10**16
            else None
        )
        assert actual == (
            float(value) if math.isfinite(float(value)) else None,
            int(value) if is_int64 else None,
            rounded_value,
            rounded_value if rounded_value == value else None,
        ), raw_text


def test_read_integer_handles_extreme_exponents_and_non_ascii_digits(read):
    expected = {
        "1e-999999999": None,
        "0e999999999": 0,
        "1e999999999": None,
        "١٢": None,
        "NaN": None,
    }
    assert read(parsing.read_integer, expected) == expected


def test_parses_day_month_year_dates(read):
    expected = {
        "1/2/2024": date(2024, 2, 1),
        " 29/02/2024 ": date(2024, 2, 29),
        **dict.fromkeys(
            ["29/2/2023", "1/13/2024", "1/2/24", "1/1/0000", "1/2/2024\n", "", None]
        ),
    }
    assert read(parsing.read_day_month_year, expected) == expected


def test_parses_timestamps_with_and_without_offsets(read):
    offset_timestamp = "2024-12-31T23:30:00.5-06:00"
    dst_gap_timestamp = "2024-03-10 02:30:00"
    invalid_inputs = [
        "2024-02-30",
        "2024-01-01T24:00:00",
        "2024-01-01T10:00",
        "2024",
        "today",
    ]
    inputs = [offset_timestamp, dst_gap_timestamp, "2024-01-01", *invalid_inputs]
    assert read(parsing.read_instant, inputs) == {
        offset_timestamp: datetime(2025, 1, 1, 5, 30, 0, 500000, UTC),
        dst_gap_timestamp: datetime(2024, 3, 10, 2, 30, tzinfo=UTC),
        "2024-01-01": datetime(2024, 1, 1, tzinfo=UTC),
        **dict.fromkeys(invalid_inputs),
    }
    assert read(parsing.read_wall_clock, inputs)[offset_timestamp] == datetime(
        2024, 12, 31, 23, 30, 0, 500000
    )


def test_custom_time_formats_apply_in_order_without_affecting_iso_parsing(frame):
    inputs = [
        "10/03/2024 02:30",
        "12/31/2024",
        "2025-01-01T01:00:00+02:00",
        "31/02/2024",
        "10/03/24",
        None,
    ]
    df = frame("a string, b string", *((raw_text, raw_text) for raw_text in inputs))
    formats = ["dd/MM/yyyy[ HH:mm]", "MM/dd/yyyy[ HH:mm]"]
    assert to_sorted_tuples(
        conform_to_schema(
            df, StructType.fromDDL("a timestamp, b date"), time_formats=formats
        )
    ) == [
        *[(None, None)] * 3,
        (datetime(2024, 3, 10, 2, 30, tzinfo=UTC), date(2024, 3, 10)),
        (datetime(2024, 12, 31, tzinfo=UTC), date(2024, 12, 31)),
        (datetime(2024, 12, 31, 23, tzinfo=UTC), date(2025, 1, 1)),
    ]


def test_to_utc_date_at_day_boundaries(frame):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999999, UTC),
        datetime(2025, 1, 1, tzinfo=UTC),
    ]
    dates_df = frame("at timestamp", *timestamps).select(dates.to_utc_date("at"))
    assert to_sorted_tuples(dates_df) == [(date(1969, 12, 31),), (date(2025, 1, 1),)]


def test_calendar_columns_use_iso_week_and_calendar_year(frame):
    dates_df = frame("day date", date(2021, 1, 1), date(2024, 12, 30))
    assert to_sorted_tuples(dates_df.select(dates.calendar_columns(F.col("day")))) == [
        (
            "2021-01-01",
            "2020-12-28",
            "2021-01-03",
            53,
            "2021-01-01",
            "2021-01-31",
            1,
            2021,
        ),
        (
            "2024-12-30",
            "2024-12-30",
            "2025-01-05",
            1,
            "2024-12-01",
            "2024-12-31",
            12,
            2024,
        ),
    ]


def test_full_name_skips_nulls_and_keeps_empty_parts(frame):
    names_df = frame(
        "a string, b string, c string", (" Ana\t", None, "Paz\r\n"), ("Bo", " ", "Ek")
    )
    assert to_sorted_tuples(names_df.select(text.full_name("a", "b", "c"))) == [
        ("Ana Paz",),
        ("Bo  Ek",),
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_sums_of_cents_are_exact_beyond_64_bits(frame, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    max_amount = Decimal("9999999999999999.99")
    negative_amounts = [Decimal("-0.01"), Decimal("-10000000.07")]
    sum_expr = money.sum_cents_as_money(money.split_cents(money.cents(F.col("monto"))))
    for amounts in (
        [max_amount] * 100 + negative_amounts,
        [-max_amount] * 10,
        negative_amounts,
        [],
    ):
        assert to_sorted_tuples(
            frame("monto decimal(18,2)", *amounts, None).agg(sum_expr)
        ) == [(sum(amounts),)]
