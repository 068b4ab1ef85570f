"""Strict parsing of JSON lines.

``from_json`` alone is too permissive to validate a landed line: it ignores trailing content after the
first value, cannot distinguish ``"12"`` from ``12`` in a string column, and converts long numbers via
a double. Each line is therefore rewritten so that every scalar becomes a *token*, a string tagged with
its JSON type that preserves the exact text: the string ``"abc"`` becomes ``:abc`` and the number
``1.50`` becomes ``1.50:``. Booleans, arrays and objects are returned as JSON text.

The line is then parsed as the first element of an array. It contained exactly one value if the second
element is the end sentinel, whose untagged key cannot be produced by any input line.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from loanhouse.functions.parsing import (
    TIME_OF_DAY,
    ISO_DATE,
    matches,
    parse_exact_decimal,
    parse_iso_date,
)

_STRING_BODY = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_SCALAR = rf'"({_STRING_BODY})"|(?<=[:,\[\s])({_NUMBER})(?=\s*+[,}}\]])'
_UNESCAPED = r'[^"\\\x00-\x1f]*+'
_VALID_STRING = rf'"{_UNESCAPED}(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{{4}}){_UNESCAPED})*+"'
_FLAT_MEMBER = rf'"\w++": ?(?:{_VALID_STRING}|{_NUMBER}|null|true|false)'
_CORRUPT_RECORD_COLUMN = "_corrupt_record"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def extract_flat_integer(line: Column, name: str) -> Column:
    """Extract the digits of field ``name`` with a regex, without parsing the JSON.

    Returns null unless the line is a valid flat object with simple keys and has the field exactly once.
    """
    key_pattern = f'"{re.escape(name)}":'
    other_member = f"(?!{key_pattern}){_FLAT_MEMBER}"
    line_pattern = rf"\A\{{(?:{other_member}, ?)*+{key_pattern} ?(0|[1-9][0-9]*+)(?:, ?{other_member})*+\}}\z"
    return F.nullif(F.regexp_extract(line, line_pattern, 1), F.lit(""))


def plain_record(line: Column, schema: StructType) -> Column:
    """Parse a flat JSON object with simply formatted values into a struct; return null otherwise.

    This is the fast path: ``from_json`` is safe on such lines and about twice as fast as tokenizing.
    """
    names = [re.escape(name) for name in schema.names]
    members = [
        f'"{name}": ?(?:{_simple_value_pattern(f.dataType)}|null)'
        for name, f in zip(names, schema)
    ]
    members.append(
        rf'"(?!(?:{"|".join(names)})")\w++": ?(?:"{_STRING_BODY}"|[\w.+-]++)'
    )
    is_flat = matches(line, rf"\{{(?:(?:{'|'.join(members)})(?:, ?|(?=\}})))*+\}}")
    options = {**_STRICT_JSON_OPTIONS, "timeZone": "UTC"}
    parsed = F.from_json(
        line, StructType([*schema]).add(_CORRUPT_RECORD_COLUMN, StringType()), options
    )
    return F.when(
        is_flat,
        _evaluate_once(
            parsed,
            lambda row: F.when(
                row[_CORRUPT_RECORD_COLUMN].isNull(),
                row.dropFields(_CORRUPT_RECORD_COLUMN),
            ),
        ),
    )


def _simple_value_pattern(data_type: DataType) -> str:
    match data_type:
        case StringType():
            return f'"{_STRING_BODY}"'
        case LongType():
            return "-?[0-9]++"
        case DecimalType():
            integer_digits = data_type.precision - data_type.scale
            return rf"-?[0-9]{{0,{integer_digits}}}(?:\.[0-9]{{0,{data_type.scale}}})?"
        case DateType():
            return f'"{ISO_DATE}"'
        case TimestampType():
            return f'"{ISO_DATE}T{TIME_OF_DAY}"'
    return "null"


def parse_object_fields(line: Column, names: Sequence[str]) -> Column:
    """Return the named fields as a struct of tokens, or null unless ``line`` is a single JSON object.

    For duplicate keys, the last value is used.
    """

    def string_schema(*fields: str) -> StructType:
        return StructType([StructField(field, StringType()) for field in fields])

    # Keep the always-null sentinel field: dropFields would parse the line once per field.
    return _parse_single_object(
        line, string_schema(*(f":{name}" for name in names), "end")
    ).cast(string_schema(*names, ":end"))


def parse_object_entries(line: Column) -> Column:
    """Return all ``key`` and ``value`` tokens as written, or null unless ``line`` is a single JSON object."""
    return F.map_entries(
        _parse_single_object(line, MapType(StringType(), StringType()))
    )


def _parse_single_object(line: Column, object_type: DataType) -> Column:
    tagged = F.regexp_replace(line, _SCALAR, '"$2:$1"')
    wrapped = F.concat(F.lit('{"items":['), tagged, F.lit(',{"end":""}]}'))
    envelope_schema = (
        StructType()
        .add("items", ArrayType(object_type))
        .add(_CORRUPT_RECORD_COLUMN, StringType())
    )

    def unwrap_object(parsed: Column) -> Column:
        is_valid = (
            parsed[_CORRUPT_RECORD_COLUMN].isNull()
            & F.get(parsed["items"], 1)["end"].isNotNull()
        )
        return F.when(is_valid, F.get(parsed["items"], 0))

    return _evaluate_once(
        F.from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS), unwrap_object
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it."""
    return F.get(F.transform(F.array(value), func), 0)


def token_kind(token: Column) -> Column:
    """Return the JSON type: ``null``, ``string``, ``number``, ``array``, ``object`` or ``boolean``."""
    return (
        F.when(token.isNull(), "null")
        .when(token.startswith(":"), "string")
        .when(token.endswith(":"), "number")
        .when(token.startswith("["), "array")
        .when(token.startswith("{"), "object")
        .otherwise("boolean")
    )


def string_text(token: Column) -> Column:
    """Return the unescaped text of a string token, or null for any other token."""
    return F.when(token.startswith(":"), F.substr(token, F.lit(2)))


def number_text(token: Column) -> Column:
    """Return the literal text of a number token, or null for any other token."""
    return F.when(
        ~token.startswith(":") & token.endswith(":"), F.substring_index(token, ":", 1)
    )


def token_text(token: Column) -> Column:
    """Return the unescaped text of a string token, or the JSON text of any other token."""
    untagged = F.regexp_replace(
        token, rf'("):({_STRING_BODY}")|"({_NUMBER}):"', "$1$2$3"
    )
    return F.coalesce(string_text(token), number_text(token), untagged)


def token_value(token: Column, data_type: DataType) -> Column:
    """Convert a token to ``data_type``, or return null if it is not that type's JSON representation."""
    match data_type:
        case StringType():
            return string_text(token)
        case LongType():
            return F.when(
                matches(token, "-?[0-9]+:"), number_text(token).try_cast("bigint")
            )
        case DecimalType():
            return parse_exact_decimal(number_text(token), data_type)
        case DoubleType():
            non_finite_text = F.when(
                token.isin(":NaN", ":Infinity", ":-Infinity"), string_text(token)
            )
            return F.coalesce(number_text(token), non_finite_text).try_cast("double")
        case BooleanType():
            return F.when(token.isin("true", "false"), token == "true")
        case BinaryType():
            return F.try_to_binary(string_text(token), F.lit("base64"))
        case DateType():
            return parse_iso_date(string_text(token))
        case TimestampType():
            utc_timestamp = F.concat(string_text(token), F.lit("Z")).try_cast(
                "timestamp"
            )
            return F.when(matches(token, f":{ISO_DATE}T{TIME_OF_DAY}"), utc_timestamp)
    raise TypeError(
        f"Landed lines cannot be checked against {data_type.simpleString()}"
    )
