"""Conform DataFrames to the schema of a warehouse table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from loanhouse.functions import parsing
from loanhouse.functions.dates import to_utc_timestamp_ntz
from loanhouse.functions.text import null_if_missing, quoted, replace_null_tokens

WAREHOUSE_DECIMAL = DecimalType(38, 9)


def warehouse_type(source_type: DataType) -> DataType:
    """Map a source column type to its warehouse type, falling back to string."""
    match source_type:
        case IntegralType():
            return LongType()
        case DecimalType():
            return WAREHOUSE_DECIMAL
        case FloatType() | DoubleType():
            return DoubleType()
        case TimestampType() | TimestampNTZType():
            return TimestampType()
        case BooleanType() | DateType() | BinaryType():
            return source_type
        case ArrayType():
            return ArrayType(warehouse_type(source_type.elementType))
    return StringType()


def warehouse_schema(source_schema: StructType) -> StructType:
    """Derive a new warehouse table's schema from ``source_schema``, with all columns nullable."""
    if not source_schema.fields:
        raise ValueError("A warehouse table needs at least one column")
    return StructType(
        [StructField(f.name, warehouse_type(f.dataType)) for f in source_schema]
    )


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``schema`` by name, filling missing ones with null and dropping extras.

    Column names are matched case-insensitively, as in Spark and the source databases.
    """
    if df.dtypes == [(field.name, field.dataType.simpleString()) for field in schema]:
        return df
    quoted_names = {name.lower(): quoted(name) for name in df.columns}
    fields_sql = ", ".join(
        quoted_names.get(name.lower(), "NULL") for name in schema.names
    )
    return df.select(F.expr(f"struct({fields_sql})").cast(schema).alias("row")).select(
        "row.*"
    )


def conform_to_schema(
    df: DataFrame,
    schema: StructType,
    *,
    strict: bool = True,
    keep: Sequence[str] = (),
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Like `align_to_schema`, but parse loosely typed values instead of just casting them.

    Null tokens become null in every column, as do empty strings in non-string columns.
    Unparseable timestamps and non-numeric values in integer or float columns also become null.
    A value is *rejected* if nulling it would silently lose data: a fraction in an integer column,
    an overflow, a non-numeric value in a decimal column or an unrecognized boolean.

    With ``strict``, a rejected value raises an error. Otherwise it becomes null and the row is
    flagged in an added ``refused`` column. Columns in ``keep`` are passed through and come first.
    Timestamps may be in ISO format or any of ``time_formats``; see `parsing.normalize_timestamp`.
    """
    source_fields = {field.name.lower(): field for field in df.schema}
    columns, reject_conditions = [], []
    for field in schema:
        source_field = source_fields.get(field.name.lower())
        source_col = (
            F.col(quoted(source_field.name))
            if source_field
            else F.lit(None).cast(field.dataType)
        )
        value, is_rejected = _coerce(
            source_col, (source_field or field).dataType, field.dataType, time_formats
        )
        if is_rejected is not None:
            reject_conditions.append(is_rejected)
            if strict:
                message = F.concat(
                    F.lit(f"Column {field.name} refuses: "), source_col.cast("string")
                )
                value = F.when(is_rejected, F.raise_error(message)).otherwise(value)
        columns.append(value)
    names = [*keep, *schema.names]
    if not strict:
        columns.append(reduce(or_, reject_conditions, F.lit(False)))
        names.append("refused")
    return df.select(*keep, *columns).toDF(*names)


def _coerce(
    value: Column,
    source_type: DataType,
    target_type: DataType,
    time_formats: Sequence[str],
) -> tuple[Column, Column | None]:
    """Return ``value`` coerced to ``target_type`` and its rejection condition (``None`` if never rejected)."""
    if isinstance(target_type, StringType):
        return replace_null_tokens(_as_text(value, source_type)), None
    if source_type == target_type:
        return (
            F.nanvl(value, F.lit(None))
            if isinstance(target_type, DoubleType)
            else value
        ), None
    if isinstance(target_type, DecimalType) and isinstance(
        source_type, IntegralType | DecimalType
    ):
        widened = value.try_cast(target_type)
        return widened, value.isNotNull() & widened.isNull()

    text = null_if_missing(_as_text(value, source_type))
    is_present = text.isNotNull()
    is_numeric = is_present & parsing.matches(text, parsing.NUMBER)
    match target_type:
        case IntegralType():
            parsed = parsing.read_integer(text).try_cast(target_type)
            must_parse = is_numeric
        case DoubleType():
            parsed = parsing.read_double(text)
            must_parse = is_numeric
        case DecimalType():
            parsed = parsing.parse_rounded_decimal(text, target_type)
            must_parse = is_present
        case BooleanType():
            parsed = parsing.parse_boolean(text)
            must_parse = is_present
        case TimestampType():
            return (
                parsing.read_instant(parsing.normalize_timestamp(text, time_formats)),
                None,
            )
        case TimestampNTZType() | DateType():
            return (
                parsing.read_wall_clock(
                    parsing.normalize_timestamp(text, time_formats)
                ).cast(target_type),
                None,
            )
        case _:
            return value.cast(target_type), None
    return parsed, must_parse & parsed.isNull()


def _as_text(value: Column, source_type: DataType) -> Column:
    return (
        to_utc_timestamp_ntz(value) if isinstance(source_type, TimestampType) else value
    ).cast("string")
