import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from loanhouse.llm import queries
from loanhouse.llm.arrays import hash_words
from loanhouse.llm.group_links import build_group_edges
from loanhouse.llm.hyperminhash import BUCKETS, Sketches, band_width, sketch_sets
from loanhouse.llm.near_duplicates import NearDuplicateDetector
from loanhouse.llm.overlaps import OverlapIndex
from tests.compare import to_sorted_tuples
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_preserves_edge_case_rows,
    tokenize_lowercase,
    prose,
)

LABEL_COLUMNS = "doc_id", "n_shingles", "component_id", "kept"


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def label_duplicates_brute_force(
    texts: dict[int, str], shingle_size: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        tokens = tokenize_lowercase(text)
        starts = range(max(len(tokens) - shingle_size + 1, 1)) if tokens else []
        shingles[doc_id] = {" ".join(tokens[i : i + shingle_size]) for i in starts}

    def is_similar(a: set, b: set) -> bool:
        overlap = len(a & b)
        return overlap > 0 and 100 * overlap >= 80 * (len(a) + len(b) - overlap)

    component_ids = find_connected_components(
        shingles,
        (
            pair
            for pair in combinations(shingles, 2)
            if is_similar(*map(shingles.get, pair))
        ),
    )
    return sorted(
        (doc_id, len(shingles[doc_id]), min_id, min_id == doc_id)
        for doc_id, min_id in component_ids.items()
    )


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    tokens, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(tokens)), num_edits):
        tokens[i] = f"edit{seed}x{i}"
    return " ".join(tokens)


def make_overlapping_sets(rng, num_shared: int, num_unique: int) -> list[np.ndarray]:
    shared_items, left_only, right_only = np.split(
        rng.integers(0, 2**64, num_shared + 2 * num_unique, np.uint64),
        [num_shared, num_shared + num_unique],
    )
    return [
        np.sort(np.concatenate([shared_items, unique_items]))
        for unique_items in (left_only, right_only)
    ]


def test_word_hashes_match_iff_words_match():
    texts = [text or "" for _, text, _ in EDGE_CASE_ROWS] + [
        "abcdefgh ABCDEFGH abcdefghi a a\0 É é",
        "",
        "x" * 99_999,
    ]
    hashes, offsets = hash_words(pa.array(texts))
    expected = [word for text in texts for word in tokenize_lowercase(text)]
    assert np.diff(offsets).tolist() == [
        len(tokenize_lowercase(text)) for text in texts
    ]
    assert (
        len(set(zip(expected, hashes.tolist())))
        == len(set(expected))
        == len(set(hashes.tolist()))
    )


@pytest.mark.parametrize("shared, own", [(16, 2), (400, 50), (5000, 2500), (0, 20_000)])
def test_jaccard_estimates_are_unbiased(shared, own):
    rng, estimates = np.random.default_rng(0), []
    for _ in range(200):
        sketches = Sketches(
            pa.array(sketch_sets(make_overlapping_sets(rng, shared, own))),
            np.full(2, shared + own),
        )
        estimates.append(sketches.compare(0, np.array([1]))[0][0])
    # Without bias correction, the mean estimate for disjoint sets would be 0.00017.
    assert np.mean(estimates) == pytest.approx(
        shared / (shared + 2 * own), abs=0.01 if shared else 0.00012
    )


def test_register_match_rate_approximates_jaccard_for_small_sets():
    rng, match_rates = np.random.default_rng(0), []
    for _ in range(100):
        left_registers, right_registers = (
            np.frombuffer(sketch, "<u2", BUCKETS)
            for sketch in sketch_sets(make_overlapping_sets(rng, 4, 3))
        )
        match_rates.append(np.mean(left_registers == right_registers))
    assert np.mean(match_rates) == pytest.approx(0.4, abs=0.02)
    assert (band_width(0.8, 1e-7), band_width(1.0, 1e-7)) == (5, BUCKETS)


def test_overlaps_are_exact_for_common_and_rare_items():
    rng = np.random.default_rng(0)
    sets = [np.unique(rng.zipf(1.2, 1 + i)) for i in range(400)]
    index = OverlapIndex(sets)
    candidates = np.arange(390)
    for query in range(390, 400):
        overlaps = np.array(
            [
                len(np.intersect1d(sets[query], sets[candidate]))
                for candidate in candidates
            ]
        )
        assert (
            index.reach(query, candidates, overlaps).all()
            and not index.reach(query, candidates, overlaps + 1).any()
        )


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample_texts):
    assert to_sorted_tuples(
        queries.near_duplicates(spark, sample_dir)
    ) == label_duplicates_brute_force(sample_texts, 4)


def test_threshold_is_exact_and_clustering_is_transitive(documents):
    tokens = prose(200).split()
    texts = {
        1: " ".join(tokens[:84]),
        2: " ".join(tokens[:104]),
        3: " ".join(tokens[:129]),
        4: " ".join(tokens[:161]),
        5: "Two Words",
        6: "two\n\twords ",
        7: "two words more",
    }
    labelled_rows = to_sorted_tuples(
        NearDuplicateDetector().label(documents(*texts.items())).select(*LABEL_COLUMNS)
    )
    assert labelled_rows == label_duplicates_brute_force(texts, 5)
    assert [row[2] for row in labelled_rows] == [1, 1, 1, 4, 5, 5, 7]


def test_groups_spanning_multiple_blocks_match_brute_force(documents, as_if_large):
    original = prose(150)
    shared_prefix = prose(60, seed=1)
    chain_tokens = prose(400, seed=2).split()
    texts = [apply_random_edits(original, seed % 8, seed) for seed in range(120)]
    texts += [
        f"{shared_prefix} {prose(4 + seed % 40, 100 + seed)}" for seed in range(80)
    ]
    texts += [" ".join(chain_tokens[i : i + 100]) for i in range(0, 300, 10)]
    # Add two outliers from the large group that are near-duplicates only of each other.
    texts += [
        apply_random_edits(original, 6, 500),
        apply_random_edits(apply_random_edits(original, 6, 500), 1, 501),
    ]
    random.Random(0).shuffle(texts)
    labelled_df = NearDuplicateDetector(shingle_words=4, block_size=12).label(
        documents(*texts)
    )
    assert to_sorted_tuples(
        labelled_df.select(*LABEL_COLUMNS)
    ) == label_duplicates_brute_force(dict(enumerate(texts)), 4)


def test_compares_each_member_once_when_all_match_pivot(spark):
    comparison_count = spark.sparkContext.accumulator(0)

    def make_comparator(tile):
        def match_all(query, candidates):
            comparison_count.add(len(candidates))
            return np.ones(len(candidates), bool)

        assert len(tile) < 200
        return match_all

    members_df = spark.range(5000).selectExpr(
        "1L AS group", "id AS node", "id AS centrality", "0.01D AS weight"
    )
    edges = to_sorted_tuples(build_group_edges(members_df, make_comparator))
    assert comparison_count.value == 4999 and len(edges) < 5100
    assert set(find_connected_components(range(5000), edges).values()) == {0}


def test_handles_edge_case_rows(odd_documents):
    shingle_counts_by_id = defaultdict(set)
    for row in assert_preserves_edge_case_rows(
        NearDuplicateDetector().label(odd_documents), "kept"
    ):
        shingle_counts_by_id[row["doc_id"]].add(row["n_shingles"])
        assert row["kept"] and row["component_id"] == row["doc_id"]
    assert shingle_counts_by_id == {
        1: {0},
        2: {0},
        3: {0},
        None: {0, 66},
        5: {76},
        6: {56, 61},
        -7: {2},
        2**62: {59_996},
        9: {1},
    }


def test_keeps_exactly_one_row_per_component(documents):
    text, other_text = prose(100), prose(100, seed=1)
    docs_df = documents(
        (None, text),
        (4, text),
        (4, text),
        (4, apply_random_edits(text, 1, 0)),
        (9, text),
        (None, other_text),
        (1, None),
        (2, None),
    )
    deduplicated_df = NearDuplicateDetector().drop(
        docs_df.withColumn("kept", docs_df.source)
    )
    assert to_sorted_tuples(deduplicated_df.select("doc_id", "kept")) == [
        (n, "web") for n in (None, 1, 2, 4)
    ]


def test_handles_empty_input(documents):
    assert NearDuplicateDetector().label(documents()).isEmpty()
