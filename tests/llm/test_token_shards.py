import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from loanhouse.llm import queries
from loanhouse.llm.token_shards import Shard, TokenShards, write_shard
from loanhouse.llm.wavelet import BLOCK_BITS
from tests.compare import to_sorted_tuples
from tests.llm.samples import EDGE_CASE_ROWS, prose, records


def serialize_token_ids(ids: np.ndarray) -> pa.Buffer:
    out = pa.BufferOutputStream()
    write_shard(out, pa.array([1]), np.array([len(ids)]), ids)
    return out.getvalue()


@pytest.mark.parametrize(
    "length, largest",
    [(1, 0), (9, 1), (BLOCK_BITS, 255), (2 * BLOCK_BITS + 5, 200_000)],
)
def test_wavelet_matrix_queries_match_uncompressed_array(length, largest):
    rng = np.random.default_rng(0)
    ids = np.minimum(rng.zipf(1.2, length) - 1, largest).astype(np.uint32)
    tokens = Shard(pa.BufferReader(serialize_token_ids(ids))).tokens
    assert np.array_equal(tokens.decode(), ids)
    positions = np.append(rng.integers(0, length, 300), [0, length - 1])
    assert np.array_equal(tokens.access(positions), ids[positions])
    for token in (0, 1, 7, largest, largest + 1, 1 << 30, -1):
        assert np.array_equal(tokens.occurrences(token), np.flatnonzero(ids == token))
        assert tokens.count(token) == np.sum(ids == token)
        assert tokens.count(token, length // 3, length - 1) == np.sum(
            ids[length // 3 : -1] == token
        )
    with pytest.raises(IndexError):
        tokens.access([length])


def test_shards_are_compressed_and_truncated_shard_is_rejected(tokenizer):
    ids, _ = tokenizer.encode(pa.array([prose(50_000)]))
    assert len(serialize_token_ids(ids)) < 0.6 * ids.nbytes
    with pytest.raises(ValueError, match="not a whole"):
        Shard(pa.BufferReader(serialize_token_ids(ids)[:-1]))


def test_sample_corpus_round_trip(spark, sample_dir, sample_texts, library_ids):
    expected, start = [], 0
    for doc_id, text in sorted(sample_texts.items()):
        ids = np.array([*library_ids(text), 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert to_sorted_tuples(queries.token_shards(spark, sample_dir)) == expected


def test_multiple_shards_are_queried_as_one_sequence(
    spark, documents, tokenizer, library_ids, tmp_path, as_if_large
):
    texts = [prose(seed % 50, seed) for seed in range(120)]
    shards = TokenShards(spark, str(tmp_path / "with space%")).write(
        documents(*texts), tokenizer, end_id=70_000, shard_tokens=300
    )
    # An orphan file from a failed task attempt is not in the manifest, so it must be ignored.
    Path(tmp_path, "with space%", "0000000-00000-0.wavelet").write_bytes(b"half a file")
    token_doc_pairs = [
        (token, doc_id)
        for doc_id, text in enumerate(texts)
        for token in [*library_ids(text), 70_000]
    ]
    sequence = [(position, *pair) for position, pair in enumerate(token_doc_pairs)]
    token = sequence[10][1]

    assert shards.manifest().count() > 12
    assert to_sorted_tuples(shards.between(250, 2000)) == sequence[250:2000]
    assert to_sorted_tuples(shards.occurrences(token)) == [
        (position, doc_id)
        for position, token_id, doc_id in sequence
        if token_id == token
    ]
    counts = dict(to_sorted_tuples(shards.count([token, 70_000, 69_999])))
    assert counts == {
        token: sum(token_id == token for token_id, _ in token_doc_pairs),
        70_000: 120,
        69_999: 0,
    }
    with pytest.raises(FileExistsError):
        shards.write(documents(), tokenizer)


def test_handles_edge_case_rows(
    spark, odd_documents, documents, tokenizer, library_ids, tmp_path
):
    actual = records(
        TokenShards(spark, str(tmp_path / "odd"))
        .write(odd_documents, tokenizer)
        .documents()
        .orderBy("start")
    )
    assert [row["doc_id"] for row in actual] == [
        -7,
        1,
        2,
        3,
        5,
        5,
        6,
        6,
        9,
        2**62,
        None,
        None,
    ]
    decoded = [
        (row["doc_id"], np.frombuffer(row["ids"], "<u4").tolist()) for row in actual
    ]
    assert sorted(decoded, key=repr) == sorted(
        ((doc_id, [*library_ids(text), 0]) for doc_id, text, _ in EDGE_CASE_ROWS),
        key=repr,
    )
    assert (
        TokenShards(spark, str(tmp_path / "none"))
        .write(documents(), tokenizer)
        .documents()
        .isEmpty()
    )
