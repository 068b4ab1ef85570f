"""Templating and execution of user-supplied SQL."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping
from datetime import date, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession

IDENTIFIER_PATTERN = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")

# A placeholder is anything in double braces, or `run_date` or `fecha_filtro` in single braces.
_PLACEHOLDER_PATTERN = re.compile(r"\{\{([^{}]*)\}\}|\{(?:run_date|fecha_filtro)\}")
_DS_ADD_PATTERN = re.compile(r"macros\.ds_add\(\s*ds\s*,\s*([-+]?)\s*([0-9]+)\s*\)")

# Tokens that may trail a statement, and the quoted forms inside which those tokens are literal text.
_IGNORED_TOKEN_PATTERN = r"(?P<filler>[\s;]+|--[^\n]*|/\*.*?\*/)"
_SPARK_QUOTES = r"""[rR]'[^']*'|'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`"""
_STANDARD_QUOTES = (
    r"""[eE]'(?:\\.|[^'\\])*'|'[^']*'|"[^"]*"|(?P<tag>\$\w*\$).*?(?P=tag)"""
)


class UnknownPlaceholderError(ValueError):
    """A query contains an unresolvable placeholder, which its source would treat as literal text."""


def render_sql_template(sql: str, run_date: date) -> str:
    """Substitute the placeholders in ``sql``, raising on unknown ones and leaving other braces as is.

    ``{{ ds }}``, ``{run_date}`` and ``{fecha_filtro}`` render the run date as ``YYYY-MM-DD``,
    ``{{ ds_nodash }}`` renders it as ``YYYYMMDD``, and ``{{ macros.ds_add(ds, -3) }}`` shifts it by days.
    """

    def render_placeholder(placeholder: re.Match) -> str:
        name = "ds" if placeholder[1] is None else placeholder[1].strip()
        if offset_match := _DS_ADD_PATTERN.fullmatch(name):
            return (
                run_date + timedelta(int(offset_match[1] + offset_match[2]))
            ).isoformat()
        if name not in ("ds", "ds_nodash"):
            raise UnknownPlaceholderError(f"Unknown placeholder {placeholder[0]}")
        return run_date.isoformat().replace("-", "-" if name == "ds" else "")

    return _PLACEHOLDER_PATTERN.sub(render_placeholder, sql)


def wrap_subquery(sql: str, *, for_spark: bool = False) -> str:
    """Wrap ``sql`` in parentheses, stripping trailing semicolons and comments."""
    quote_pattern = _SPARK_QUOTES if for_spark else _STANDARD_QUOTES
    tokens = re.finditer(
        rf"{_IGNORED_TOKEN_PATTERN}|{quote_pattern}|\w+|.", sql, re.DOTALL
    )
    end = max((token.end() for token in tokens if not token["filler"]), default=0)
    return f"({sql[:end].lstrip()}\n)"


def select(
    spark: SparkSession,
    sql: str,
    parameters: Mapping[str, Any] | None,
    table_names: Iterable[str],
    reader: Callable[[str], DataFrame],
) -> DataFrame:
    """Run a Spark SQL query, resolving each of ``table_names`` to the DataFrame that ``reader`` returns.

    ``:name`` parameters are bound as values, never interpolated as SQL; a list is bound as an array.
    Table names are scoped to this query, so the session's own views are never replaced.
    """
    identifiers = set(IDENTIFIER_PATTERN.findall(sql.lower()))
    referenced_tables = [name for name in table_names if name.lower() in identifiers]
    query = f"SELECT * FROM {wrap_subquery(sql, for_spark=True)}"
    if referenced_tables:
        ctes = ", ".join(
            f"`{name}` AS (SELECT * FROM {{_{name}}})" for name in referenced_tables
        )
        query = f"WITH {ctes} " + query.replace("{", "{{").replace("}", "}}")
    return spark.sql(
        query,
        args=dict(parameters or {}),
        **{f"_{name}": reader(name) for name in referenced_tables},
    )
