"""Synthetic test documents and reference implementations of logic shared by several operators."""

from __future__ import annotations

import random
import re
import string
from collections import Counter

from pyspark.sql import DataFrame

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def prose(length: int, seed: int = 0) -> str:
    """Generate a text of ``length`` synthetic words with almost no repeated word trigrams."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo zu ñé".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(length)
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase(text: str | None) -> list[str]:
    return words((text or "").translate(_ASCII_LOWERCASE_TABLE))


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_preserves_edge_case_rows(
    result_df: DataFrame, *output_columns: str
) -> list[dict]:
    """Assert that every edge-case row is unchanged except for ``output_columns``, and return the rows."""
    rows = records(result_df)
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert Counter(
        (row["doc_id"], row["text"], row["source"]) for row in rows
    ) == Counter(EDGE_CASE_ROWS)
    assert all(
        (row[name] == "mine") != (name in output_columns)
        for row in rows
        for name in CONFLICTING_COLUMN_NAMES
    )
    return rows


LONG_TEXT = prose(60_000, seed=99)
EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \t\n\v\f\r", "a"),
    (None, prose(70, seed=1), "b"),
    (None, None, None),
    (5, prose(80, seed=2), "b"),
    (5, prose(80, seed=2), "b"),
    (6, prose(60, seed=3), None),
    (6, prose(65, seed=4), "a"),
    (-7, "Ünï\u00a0cödé 😀 漢字\u2003x \x00 \x1c <|endoftext|>", "é"),
    (2**62, LONG_TEXT, "a"),
    (9, "x" * 100_000, "b"),
]
# Names that the operators use for their own columns, and one that needs quoting.
CONFLICTING_COLUMN_NAMES = """
    key row node group size words end at rank origin weight copies wanted content page payload hash label
    window kept score position n_tokens findings contaminated a.b
""".split()
