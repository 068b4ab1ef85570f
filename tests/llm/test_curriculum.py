from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import pyarrow.parquet as pq
import pytest

from loanhouse.llm import queries
from loanhouse.llm.curriculum import (
    Curriculum,
    schedules_by_name,
    round_robin_schedules,
)
from tests.compare import to_sorted_tuples
from tests.llm.samples import assert_preserves_edge_case_rows, prose, records, words


def redistribute_capped_targets(
    sizes: dict, weights: dict, volume: float, max_epochs: int
) -> dict:
    """Cap the per-source targets and redistribute the excess by weight until none exceeds its cap."""
    capped = {}
    while True:
        remaining = Fraction(volume) * sum(sizes.values()) - sum(capped.values())
        uncapped = {source: weights[source] for source in sizes if source not in capped}
        targets = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if targets[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def test_sample_corpus_meets_source_targets(spark, sample_dir):
    docs_by_id = {
        row["doc_id"]: row
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = defaultdict(int)
    for row in docs_by_id.values():
        sizes[row["source"]] += len(words(row["text"]))
    targets = redistribute_capped_targets(
        sizes, dict(zip(sorted(sizes), cycle([5, 2, 1]))), 1.5, 2
    )

    mixed_rows = records(queries.source_mix(spark, sample_dir))
    assert sorted(row["doc_id"] for row in mixed_rows) == sorted(docs_by_id)
    for row in mixed_rows:
        source, size = docs_by_id[row["doc_id"]]["source"], len(
            words(docs_by_id[row["doc_id"]]["text"])
        )
        assert (row["size"], row["source_size"]) == (size, sizes[source])
        assert row["taken"] in (0, size, 2 * size)
        assert row["target"] == pytest.approx(float(targets[source]), rel=1e-12)
        sampled_sizes[source] += row["taken"]
        max_doc_sizes[source] = max(max_doc_sizes[source], size)
    assert all(
        abs(sampled_sizes[source] - target)
        <= min(max_doc_sizes[source] / 2, target / 20)
        for source, target in targets.items()
    )


def test_positions_follow_schedules(documents, as_if_large):
    sources = ["falling", "rising", "late"]
    docs_df = documents(*((n, prose(10, n), sources[n % 3]) for n in range(900)))
    curriculum = Curriculum(
        schedules_by_name({"falling": (2, 0), "rising": (0, 2), "late": (0, 0, 4)})
    )
    mixed_rows = records(curriculum.mix(docs_df))
    assert [row["position"] for row in mixed_rows] == sorted(
        row["position"] for row in mixed_rows
    )

    cdf_by_source = {
        "falling": lambda t: 2 * t - t * t,
        "rising": lambda t: t * t,
        "late": lambda t: max(2 * t - 1, 0) ** 2,
    }
    for source in sources:
        cdf_values = [
            cdf_by_source[source](row["position"])
            for row in mixed_rows
            if row["source"] == source
        ]
        assert cdf_values == pytest.approx([(n + 0.5) / 300 for n in range(300)])
    assert records(curriculum.mix(docs_df.repartition(5))) == mixed_rows


def test_excludes_unweighted_sources_and_enforces_max_epochs(documents):
    docs_df = documents(
        (1, "a b", "small"), (2, prose(50), "unnamed"), (3, "c d e", None)
    )
    labelled_df = Curriculum(
        schedules_by_name({"small": 1, None: 0.5}), volume=3, max_epochs=3
    ).label(docs_df)
    assert to_sorted_tuples(
        labelled_df.selectExpr("doc_id", "target", "size(positions)")
    ) == [(1, 6.0, 3), (2, 0.0, 0), (3, 9.0, 3)]
    with pytest.raises(ValueError, match="not negative"):
        Curriculum(round_robin_schedules((1, -1))).label(docs_df)


def test_handles_edge_case_rows(odd_documents):
    curriculum = Curriculum(round_robin_schedules(5, 2, 1), volume=1.5, max_epochs=2)
    rows = assert_preserves_edge_case_rows(curriculum.label(odd_documents), "size")
    sizes = {"a": 60_065, "b": 231, "é": 6, None: 60}
    targets = redistribute_capped_targets(
        sizes, {"a": 5, "b": 2, "é": 1, None: 5}, 1.5, 2
    )
    for row in rows:
        assert (
            row["size"] == len(words(row["text"]))
            and row["source_size"] == sizes[row["source"]]
        )
        assert row["target"] == pytest.approx(float(targets[row["source"]]))
        assert len(row["positions"]) in (
            (0,) if not row["size"] else (1, 2) if row["source"] == "a" else (2,)
        )
    mixed_df = curriculum.mix(odd_documents, position=None)
    assert mixed_df.columns == odd_documents.columns
    assert mixed_df.count() == sum(len(row["positions"]) for row in rows)


def test_handles_empty_input_and_null_text(documents):
    assert Curriculum(round_robin_schedules(1)).mix(documents()).isEmpty()
    assert to_sorted_tuples(
        Curriculum(round_robin_schedules(1))
        .label(documents(None))
        .select("target", "positions")
    ) == [(0.0, [])]
