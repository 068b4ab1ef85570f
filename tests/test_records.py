"""Test parsing JSON lines from the landing zone. The corrupt lines are synthetic."""

import json
import random
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanhouse.functions.json_tokens import plain_record
from loanhouse.operators.conform import (
    align_to_schema,
    conform_to_schema,
    warehouse_schema,
)
from loanhouse.operators.records import (
    explode_record_fields,
    parse_text_records,
    parse_typed_records,
    with_key,
)
from tests.compare import to_sorted_tuples

JSON_TYPE_NAMES = {
    type(None): "null",
    bool: "boolean",
    str: "string",
    list: "array",
    dict: "object",
}


def parse_object(line: str) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        value = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def fuzz_lines(valid_lines: list[str], characters: str) -> set[str]:
    """Return the valid lines plus thousands of variants with random insertions and deletions."""
    rng, lines = random.Random(2), set(valid_lines)
    for _ in range(8000):
        line = rng.choice(valid_lines)
        for _ in range(rng.choice([1, 1, 2])):
            position = rng.randrange(len(line) + 1)
            insertion = rng.choice(["", "", *characters, line])
            line = (
                line[:position]
                + insertion
                + line[position + rng.choice([0, 1, 1, 3, 999]) :]
            )
        lines.add(line)
    return lines


def test_explode_record_fields_matches_standard_json_parser(frame):
    valid_lines = [
        r'{"a": -1.50e+3, "b": "x\"y\\", "c": [1, {"d": 2, "d": 3}], "e": null}',
        r'{"a":true,"\u0061":"1:",":":{},"":"ñ: 12,"}',
        '{"end":0}',
    ]
    lines = fuzz_lines(valid_lines, '{}[]",:\\ 0.-e\t')
    lines |= {
        "",
        " {} ",
        "null",
        "[{}]",
        '{"a":NaN}',
        "{'a':1}",
        '{},{"end":""}]}',
        '{}],"items":[{}',
    }
    expected = set()
    for line in lines:
        if (fields := parse_object(line)) is not None:
            expected_fields = fields or {None: None}
            expected |= {
                (line, name, JSON_TYPE_NAMES.get(type(v), "number"))
                for name, v in expected_fields.items()
            }
    actual = to_sorted_tuples(explode_record_fields(frame("linea string", *lines)))
    assert set(actual) == expected and len(actual) == len(expected)


def test_keys_and_corrupt_line_flags_match_standard_json_parser(frame):
    valid_lines = [
        r'{"a": -1.5e+3, "id": 120, "b": "x\"ñ", "c": null}',
        '{"id":7,"ide":true,"id":"8"}',
    ]
    lines = fuzz_lines(valid_lines, '{}[",:\\ 0.-e\t')

    def build_expected_row(line: str) -> tuple:
        if parse_object(line) is None:
            return line, True, None
        key = json.loads(line, parse_int=str, parse_float=str).get("id")
        return line, False, key if isinstance(key, str) else None

    assert to_sorted_tuples(with_key(frame("linea string", *lines), "id")) == sorted(
        map(build_expected_row, lines)
    )


@pytest.mark.parametrize(
    "column, fitting, misfits",
    [
        (
            "bigint",
            {"-9223372036854775808": -(2**63), "-0": 0, "null": None, '"x", "v": 2': 2},
            ["9223372036854775808", "1.0", "1e2", '"1"', "true", "[1]", '1, "v": "x"'],
        ),
        (
            "decimal(18,2)",
            {
                "9999999999999999.99": Decimal("9999999999999999.99"),
                "1.500": 1.5,
                "25e-2": 0.25,
            },
            [
                "0.001",
                "1e16",
                "1.00000000000000000000000000000000000000000001",
                '"1.5"',
            ],
        ),
        ("string", {'""': "", '"1:"': "1:", r'"ñ\n"': "ñ\n"}, ["1", "false", "{}"]),
        (
            "date",
            {'"2024-02-29"': date(2024, 2, 29)},
            ['"2023-02-29"', '"2024-1-1"', '""', "20240101"],
        ),
        (
            "timestamp",
            {'"2024-03-10T02:30:00.000001"': datetime(2024, 3, 10, 2, 30, 0, 1, UTC)},
            ['"2024-03-10 02:30:00"', '"2024-03-10T02:30:00Z"', '"2024-03-10"', "0"],
        ),
        ("double", {"1e-3": 0.001, '"Infinity"': float("inf")}, ['"1"', "true"]),
        ("boolean", {"true": True, "false": False}, ['"true"', "1"]),
        ("binary", {'"AP8="': b"\0\xff", '""': b""}, ['"?"', "1"]),
    ],
)
def test_typed_records_accept_only_values_matching_column_type(
    frame, column, fitting, misfits
):
    # An array in a field outside the schema makes the line bypass the plain-record fast path.
    lines = [
        (v, f'{{"V": {ignored_value}, "v": {v}}}')
        for v in [*fitting, *misfits]
        for ignored_value in ("1", "[]")
    ]
    records_df = parse_typed_records(
        frame("value string, linea string", *lines), StructType.fromDDL(f"v {column}")
    )
    actual = to_sorted_tuples(
        records_df.filter("record IS NOT NULL").select("value", "record.v")
    )
    assert actual == sorted([*fitting.items()] * 2)


def test_fast_path_matches_strict_parser(frame, monkeypatch):
    valid_line = '{"n": -12, "m": 99.50, "s": "a\\"b", "d": "2024-02-29", "t": "2024-03-10T02:30:00.5", "x": true}'
    schema = StructType.fromDDL(
        "n bigint, m decimal(4,2), s string, d date, t timestamp"
    )
    lines_df = frame(
        "linea string",
        *fuzz_lines([valid_line, '{"n":1,"n":null,"m":0}'], '{}",:\\ 0369.-eZ'),
    )
    assert (
        lines_df.filter(plain_record(F.col("linea"), schema).isNotNull()).count() > 200
    )
    fast_path_rows = to_sorted_tuples(
        parse_typed_records(lines_df, schema).selectExpr("linea", "to_json(record)")
    )
    monkeypatch.setattr(
        "loanhouse.operators.records.plain_record", lambda *_: F.lit(None).cast(schema)
    )
    assert (
        to_sorted_tuples(
            parse_typed_records(lines_df, schema).selectExpr("linea", "to_json(record)")
        )
        == fast_path_rows
    )


def test_text_records_preserve_raw_text_for_all_json_types(frame):
    nested_json = '[1.0,"2:",{"k":":"}]'
    lines_df = frame(
        "linea string", '{"a": 1.50, "b": true, "c": 1}', f'{{"a": {nested_json}}}', "{"
    )
    assert to_sorted_tuples(parse_text_records(lines_df, ["a", "b"]).drop("linea")) == [
        ("1.50", "true"),
        (nested_json, None),
    ]


def test_conform_converts_float_and_double_nan_to_null(frame):
    df = frame("a double, b float", (float("nan"), float("nan")), (1.5, 1.5))
    assert to_sorted_tuples(
        conform_to_schema(df, StructType.fromDDL("a double, b double"))
    ) == [(None, None), (1.5, 1.5)]


def test_conform_aligns_columns_and_converts_null_tokens(frame):
    df = frame("extra int, NAME string, n string", (1, "None", "x"), (2, "", "12.0"))
    conformed_df = conform_to_schema(
        df, StructType.fromDDL("n bigint, absent date, name string")
    )
    assert conformed_df.dtypes == [
        ("n", "bigint"),
        ("absent", "date"),
        ("name", "string"),
    ]
    assert to_sorted_tuples(conformed_df) == [(None, None, None), (12, None, "")]


@pytest.mark.parametrize(
    "column, value",
    [
        ("bigint", "1.5"),
        ("bigint", "1e19"),
        ("double", "1e999"),
        ("decimal(38,9)", "x"),
        ("boolean", "y"),
    ],
)
def test_invalid_value_raises_in_strict_mode_and_is_flagged_otherwise(
    frame, column, value
):
    df = frame("v string", value, "", None)
    schema = StructType.fromDDL(f"v {column}")
    assert to_sorted_tuples(conform_to_schema(df, schema, strict=False)) == [
        (None, False),
        (None, False),
        (None, True),
    ]
    with pytest.raises(Exception, match=f"Column v refuses: {value}"):
        conform_to_schema(df, schema).collect()


def test_conform_converts_typed_values_in_utc(frame):
    timestamp = datetime(2025, 1, 1, 2, tzinfo=UTC)
    df = frame(
        "a timestamp, b timestamp_ntz, c double, d double",
        (timestamp, timestamp.replace(tzinfo=None), float("nan"), 3.0),
    )
    schema = StructType.fromDDL("a date, b timestamp, c decimal(38,9), d bigint")
    assert to_sorted_tuples(conform_to_schema(df, schema)) == [
        (date(2025, 1, 1), timestamp, None, 3)
    ]


def test_align_handles_dotted_and_keyword_column_names(frame):
    df = frame("`a.b` int, row string", (1, "x"))
    assert to_sorted_tuples(
        align_to_schema(df, StructType.fromDDL("row string, c int, `a.b` bigint"))
    ) == [("x", None, 1)]


def test_warehouse_schema_maps_types_and_rejects_empty_schema(spark):
    source_schema = StructType.fromDDL(
        "a smallint not null, b decimal(5,1), c float, d timestamp_ntz, e interval day, f array<int>"
    )
    assert warehouse_schema(source_schema) == StructType.fromDDL(
        "a bigint, b decimal(38,9), c double, d timestamp, e string, f array<bigint>"
    )
    with pytest.raises(ValueError, match="at least one column"):
        warehouse_schema(StructType())
