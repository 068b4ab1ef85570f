from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanhouse.llm.encoder import Tokenizer
from loanhouse.llm.queries import TOKENIZER
from tests.llm.samples import CONFLICTING_COLUMN_NAMES, EDGE_CASE_ROWS


@pytest.fixture
def documents(frame) -> Callable[..., DataFrame]:
    """Return a factory for document DataFrames.

    Each row is a text, a ``(doc_id, text)`` tuple or a ``(doc_id, text, source)`` tuple.
    """

    def build(*rows) -> DataFrame:
        rows_with_ids = (
            row if isinstance(row, tuple) else (doc_id, row)
            for doc_id, row in enumerate(rows)
        )
        return frame(
            "doc_id long, text string, source string",
            *((*row, "web")[:3] for row in rows_with_ids),
        )

    return build


@pytest.fixture
def odd_documents(documents) -> DataFrame:
    return documents(*EDGE_CASE_ROWS).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("mine"))
    )


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.load(TOKENIZER)


@pytest.fixture(scope="session")
def library_ids() -> Callable[[str | None], list[int]]:
    """Return a reference encoder that gets a full text's token IDs directly from ``tokenizers``."""
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER))
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids
