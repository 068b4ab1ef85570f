"""Parse raw JSON lines from the ``linea`` column into structured rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanhouse.functions.json_tokens import (
    token_text,
    extract_flat_integer,
    number_text,
    parse_object_entries,
    parse_object_fields,
    plain_record,
    string_text,
    token_kind,
    token_value,
)
from loanhouse.operators.sizes import estimate_input_bytes

# At or above this input size per core, a scan has enough splits without repartitioning.
_REPARTITION_THRESHOLD_BYTES_PER_CORE = 32 << 20
_MIN_BYTES_PER_TASK = 128 << 10


def with_tokens(lines: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Add ``tokens``, a struct of the given fields that is null for a malformed line."""
    return _with_column_evaluated_once(
        _repartition_small_input(lines),
        "tokens",
        parse_object_fields(F.col("linea"), field_names),
    )


def with_key(lines: DataFrame, name: str) -> DataFrame:
    """Flag malformed lines as ``broken`` and add ``key``, field ``name`` as text if it is a number or string."""
    fast_path_key = F.col("plain")
    tokens = F.col("tokens")
    fallback_tokens = F.when(
        fast_path_key.isNull(), parse_object_fields(F.col("linea"), [name])
    )
    return (
        _repartition_small_input(lines)
        .transform(
            _with_column_evaluated_once,
            "plain",
            extract_flat_integer(F.col("linea"), name),
        )
        .transform(_with_column_evaluated_once, "tokens", fallback_tokens)
        .withColumn("broken", fast_path_key.isNull() & tokens.isNull())
        .withColumn(
            "key",
            F.coalesce(
                fast_path_key, string_text(tokens[name]), number_text(tokens[name])
            ),
        )
        .drop("plain", "tokens")
    )


def parse_typed_records(lines: DataFrame, schema: StructType) -> DataFrame:
    """Add ``record``, the line parsed as a struct of ``schema``, or null if the line is invalid.

    A line is valid if it is a single JSON object in which every schema field is null or matches
    the format of its data type. Missing fields are null and unknown fields are ignored.
    """
    tokens, record = F.col("tokens"), F.col("record")
    typed_values = F.struct(
        *(token_value(tokens[f.name], f.dataType).alias(f.name) for f in schema)
    )
    field_checks = (
        tokens[name].isNull() | record[name].isNotNull() for name in schema.names
    )
    matches_schema = reduce(and_, field_checks, tokens.isNotNull())
    fallback_tokens = F.when(
        F.col("plain").isNull(), parse_object_fields(F.col("linea"), schema.names)
    )
    return (
        _repartition_small_input(lines)
        .transform(
            _with_column_evaluated_once, "plain", plain_record(F.col("linea"), schema)
        )
        .transform(_with_column_evaluated_once, "tokens", fallback_tokens)
        .transform(
            _with_column_evaluated_once,
            "record",
            F.when(tokens.isNotNull(), typed_values),
        )
        .withColumn("record", F.coalesce("plain", F.when(matches_schema, record)))
        .drop("plain", "tokens")
    )


def parse_text_records(lines: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Keep the lines that are JSON objects and add the given fields as string columns."""
    tokens = F.col("tokens")
    valid_lines = with_tokens(lines, field_names).filter(tokens.isNotNull())
    return valid_lines.withColumns(
        {name: token_text(tokens[name]) for name in field_names}
    ).drop("tokens")


def explode_record_fields(lines: DataFrame) -> DataFrame:
    """Explode each JSON object into one row per top-level ``field``, with its JSON type as ``kind``.

    An empty object produces one row with a null ``field``.
    """
    entries = F.col("entries")
    keys = entries["key"]
    last_entry_per_key = F.filter(
        entries,
        lambda entry, index: ~F.array_contains(
            F.slice(keys, index + 2, F.size(keys)), entry.key
        ),
    )
    has_unique_keys = F.size(F.array_distinct(keys)) == F.size(keys)
    return (
        _with_column_evaluated_once(
            _repartition_small_input(lines),
            "entries",
            parse_object_entries(F.col("linea")),
        )
        .filter(entries.isNotNull())
        .withColumn(
            "entry",
            F.explode_outer(
                F.when(has_unique_keys, entries).otherwise(last_entry_per_key)
            ),
        )
        .withColumn("field", string_text(F.col("entry.key")))
        .withColumn("kind", token_kind(F.col("entry.value")))
        .drop("entries", "entry")
    )


def _repartition_small_input(lines: DataFrame) -> DataFrame:
    """Repartition input from a few small files to parallelize parsing, which costs far more than the scan."""
    if lines.isStreaming:
        return lines
    input_bytes = estimate_input_bytes(lines)
    num_cores = lines.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(input_bytes // _MIN_BYTES_PER_TASK, num_cores)
    needs_repartition = (
        input_bytes < num_cores * _REPARTITION_THRESHOLD_BYTES_PER_CORE
        and 0 < len(lines.inputFiles()) < num_partitions
    )
    return lines.repartition(num_partitions) if needs_repartition else lines


def _with_column_evaluated_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, preventing predicate pushdown from inlining it into later filters."""
    return rows.withColumn(name, F.explode(F.array(value)))
