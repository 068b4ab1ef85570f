import os
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loanhouse.llm import encoder, queries
from loanhouse.llm.encoder import Tokenizer
from loanhouse.llm.token_counts import TokenCountCache, count_tokens
from tests.compare import to_sorted_tuples
from tests.llm.samples import assert_preserves_edge_case_rows, prose

EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\v\x00\x1c\x85\xa0\u1680\u2003\u2028\u3000'.,!|<aZ1é漢😀",
    *["  ", "'s", "'ll", "<|endoftext|>", "word", "x" * 22, "y" * 300],
]


def encode_texts(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    ids, offsets = tokenizer.encode(pa.array(texts))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_cached_chunk_encoding_matches_library_ids(tokenizer, library_ids, texts):
    assert encode_texts(tokenizer, texts) == list(map(library_ids, texts))


def test_encoder_with_tiny_cache_matches_library_ids(
    tokenizer, library_ids, monkeypatch
):
    monkeypatch.setattr(encoder, "_SLOT_BITS", 3)
    monkeypatch.setattr(encoder, "_POOL_IDS", 1000)
    for seed in range(20):
        text = prose(20 * seed, seed % 3)
        assert encode_texts(replace(tokenizer, version="tiny"), [text]) == [
            library_ids(text)
        ]


def test_loads_other_tokenizer_formats_and_rejects_unsupported_ones():
    tokenizer_dir = Path(os.environ["TOKENIZER_DIR"])
    texts = ["Hello  <s> wörld\n", "", prose(50)]
    sp_processor = sentencepiece.SentencePieceProcessor(
        model_file=str(tokenizer_dir / "piece_bpe_32k.model")
    )
    assert encode_texts(
        Tokenizer.load("piece_bpe_32k.model"), texts
    ) == sp_processor.encode(texts)
    hf_tokenizer = tokenizers.Tokenizer.from_file(
        str(tokenizer_dir / "word_bpe_49k.json")
    )
    expected = [
        hf_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert encode_texts(Tokenizer.load("word_bpe_49k.json"), texts) == expected
    with pytest.raises(ValueError, match="neither"):
        Tokenizer.load("byte_bpe_50k.tiktoken")


def test_sample_corpus_counts_match_library(
    spark, sample_dir, sample_texts, library_ids
):
    counts = {doc_id: len(library_ids(text)) for doc_id, text in sample_texts.items()}
    expected = sorted(
        (doc_id, len(sample_texts[doc_id].encode()), n, n > 512)
        for doc_id, n in counts.items()
    )
    assert to_sorted_tuples(queries.token_counts(spark, sample_dir)) == expected


def test_only_distinct_cache_misses_are_encoded_and_appended(
    spark, documents, tokenizer, tmp_path, as_if_large
):
    def collect_counts(*texts, active_tokenizer=tokenizer) -> list[tuple]:
        counts_df = count_tokens(documents(*texts), active_tokenizer, str(tmp_path))
        return [
            row[1:]
            for row in to_sorted_tuples(
                counts_df.select("doc_id", "n_tokens", "cached")
            )
        ]

    cache = TokenCountCache(spark, str(tmp_path), tokenizer)
    assert collect_counts("one two", "one two", "three", None, "") == [
        (2, False),
        (2, False),
        (1, False),
        (0, False),
        (0, False),
    ]
    assert cache.read().count() == 3
    assert collect_counts("one two", "three", "four five six") == [
        (2, True),
        (1, True),
        (3, False),
    ]
    assert collect_counts("four five six") == [(3, True)]
    assert cache.read().count() == 4
    assert collect_counts(
        "three", active_tokenizer=replace(tokenizer, version="next")
    ) == [(1, False)]


def test_failed_append_leaves_cache_unchanged(spark, tokenizer, tmp_path):
    cache = TokenCountCache(spark, str(tmp_path), tokenizer)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        cache.append(
            spark.range(9).selectExpr(
                "binary(string(id)) AS key", "1 div (id - 8) AS n_tokens"
            )
        )
    assert cache.read().isEmpty()


def test_normalised_variants_share_cache_entry(spark, documents, tokenizer, tmp_path):
    counts_df = count_tokens(
        documents("one two", "  one two  "), tokenizer, str(tmp_path), normalise=F.trim
    )
    assert to_sorted_tuples(counts_df.select("n_tokens")) == [(2,), (2,)]
    assert TokenCountCache(spark, str(tmp_path), tokenizer).read().count() == 1


def test_handles_edge_case_rows(
    spark, odd_documents, documents, tokenizer, library_ids, tmp_path
):
    actual = assert_preserves_edge_case_rows(
        count_tokens(odd_documents, tokenizer, str(tmp_path)), "n_tokens"
    )
    assert all(row["n_tokens"] == len(library_ids(row["text"])) for row in actual)
    assert count_tokens(documents(), tokenizer, str(tmp_path)).isEmpty()
    # These bytes are deliberately invalid UTF-8.
    invalid_utf8_df = count_tokens(
        spark.sql("SELECT string(X'61FF62') AS text"), tokenizer, str(tmp_path)
    )
    assert to_sorted_tuples(invalid_utf8_df.select("n_tokens")) == [
        (len(library_ids("a\ufffdb")),)
    ]
