"""String cleaning and concatenation helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder strings that upstream tools write for missing values.
NULL_TOKENS = ("nan", "NaN", "<NA>", "None")

_OUTER_WHITE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"


def quoted(name: str) -> str:
    """Backtick-quote a column name so it resolves literally, even if it contains dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def replace_null_tokens(text: Column) -> Column:
    """Replace ``NULL_TOKENS`` with null. All other strings, including empty ones, are unchanged."""
    return F.when(~text.isin(*NULL_TOKENS), text)


def null_if_missing(text: Column) -> Column:
    """Replace ``NULL_TOKENS`` and empty strings with null."""
    return F.when(~text.isin("", *NULL_TOKENS), text)


def full_name(*parts: str) -> Column:
    """Trim the name parts and join them with a space. Null parts are skipped and empty ones kept."""
    return F.concat_ws(
        " ", *(F.regexp_replace(part, _OUTER_WHITE_SPACE, "") for part in parts)
    )
