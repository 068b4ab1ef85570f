import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from loanhouse.llm import queries
from loanhouse.llm.compression_classifier import train_classifier
from tests.compare import to_sorted_tuples
from tests.llm.samples import assert_preserves_edge_case_rows, prose, records

LABELS_SCHEMA = "doc_id long, label int"


def junk(length: int, seed: int) -> str:
    """Generate deliberately corrupted text."""
    return prose(length, seed).upper().replace(" ", "$$$ ")


@pytest.fixture
def labelled(documents, frame):
    docs_df = documents(*((prose if n % 4 else junk)(200, n) for n in range(400)))
    return docs_df, frame(LABELS_SCHEMA, *((n, int(n % 4 > 0)) for n in range(400)))


def test_held_out_scores_are_accurate_and_calibrated(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    true_labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    }
    rows = records(queries.quality_scores(spark, data_dir))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in rows
    )

    held_out_rows = [
        (true_labels[row["doc_id"]], row["score"], row["predicted"])
        for row in rows
        if row["held_out"] and row["doc_id"] in true_labels
    ]
    labels, scores, predicted = np.array(held_out_rows).T
    assert predicted[labels == 1].mean() > 0.99 and predicted[labels == 0].mean() < 0.15
    assert np.mean((scores - labels) ** 2) < 0.02 and scores.mean() == pytest.approx(
        labels.mean(), abs=0.02
    )


def test_score_uses_full_text(labelled, documents):
    docs_df = documents(
        prose(300, 1000), junk(300, 1001), f"{prose(500, 1002)} {junk(20_000, 1003)}"
    )
    scores = [
        score
        for _, score in to_sorted_tuples(
            train_classifier(*labelled).score(docs_df).select("doc_id", "score")
        )
    ]
    assert scores[0] > 0.9 and max(scores[1:]) < 0.1


def test_training_sample_is_bounded_and_independent_of_partitioning(labelled):
    docs_df, labels_df = labelled
    model = train_classifier(docs_df, labels_df, sample_bytes=20_000)
    assert 0 < len(model.good) < 20_000 and 0 < len(model.bad) < 20_000
    assert (
        train_classifier(docs_df.repartition(7), labels_df, sample_bytes=20_000)
        == model
    )


def test_handles_edge_case_rows(labelled, odd_documents):
    rows = assert_preserves_edge_case_rows(
        train_classifier(*labelled).score(odd_documents), "score"
    )
    assert all(0 <= row["score"] <= 1 for row in rows)
    assert len({row["score"] for row in rows if not row["text"]}) == 1


def test_falls_back_to_class_prior_with_too_few_labels(odd_documents, documents, frame):
    labels_df = frame(
        LABELS_SCHEMA, (1, 1), (2, 1), (2, 1), (None, 0), (3, None), (5, 7)
    )
    single_class_model = train_classifier(odd_documents, labels_df)
    assert to_sorted_tuples(
        single_class_model.score(documents("any")).select("score")
    ) == [(pytest.approx(0.75),)]
    empty_model = train_classifier(documents(), frame(LABELS_SCHEMA))
    assert to_sorted_tuples(empty_model.score(documents("any")).select("score")) == [
        (0.5,)
    ]
    assert empty_model.score(documents()).isEmpty()
