from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from loanhouse.llm.token_shards import TokenShards
from tests.llm.samples import EDGE_CASE_ROWS, prose, records


def test_each_stage_processes_previous_stage_output(spark, documents, frame, tmp_path):
    benchmark_text = prose(30, seed=1000)
    rows = [(n, prose(100, n), "abc"[n % 3]) for n in range(60)]
    rows += [(60, "too short", "a"), (61, prose(100, 61).replace(" ", "### "), "a")]
    rows += [
        (62, prose(100, 0), "b"),
        (63, prose(101, 1), "c"),
        (64, f"{prose(60, 64)} {benchmark_text}", "a"),
    ]
    # Document 65 fails the quality rules, so document 66 has no duplicate left at the deduplication stage.
    rows += [
        (65, prose(100, 65).replace("ñé", "").upper(), "a"),
        (66, prose(100, 65).replace("ñé", ""), "a"),
    ]
    frame("item_id long, text string", (1, benchmark_text)).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )

    docs, ids_by_stage = documents(*rows), {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.option("maxRecordsPerFile", 7).parquet(
            str(tmp_path / name)
        )
        docs = spark.read.parquet(str(tmp_path / name))
        ids_by_stage[name] = [
            n
            for path in sorted((tmp_path / name).glob("*.parquet"))
            for n in pq.read_table(path)["doc_id"].to_pylist()
        ]

    assert sorted(ids_by_stage["quality_rules"]) == [*range(60), 62, 63, 64, 66]
    assert sorted(ids_by_stage["near_duplicates"]) == [*range(60), 64, 66]
    assert sorted(ids_by_stage["decontamination"]) == [*range(60), 66]
    copies = Counter(ids_by_stage["source_mix"])
    assert {copies[n] for n in range(0, 60, 3)} == {2} and {
        copies[n] for n in range(2, 60, 3)
    } == {0, 1}
    assert [row["doc_id"] for row in records(docs.orderBy("start"))] == ids_by_stage[
        "source_mix"
    ]


def test_pipeline_writes_readable_shards_for_sample_corpus(spark, data_root):
    summary = records(corpus_pipeline.run(spark, str(data_root / "sf0.001")))
    shards = TokenShards(spark, summary[0]["folder"])
    assert sum(row["n_tokens"] for row in records(shards.manifest())) == sum(
        row["n_tokens"] for row in summary
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, odd_documents, sample_dir, name, stage
):
    count_overrides = {
        "quality_rules": 6,
        "near_duplicates": len(EDGE_CASE_ROWS) - 1,
        "source_mix": 15,
    }
    expected_count = count_overrides.get(name, len(EDGE_CASE_ROWS))
    result = stage(spark, odd_documents, sample_dir)
    assert result.count() == expected_count and (
        name == "token_shards" or result.dtypes == odd_documents.dtypes
    )
    assert stage(spark, odd_documents.limit(0), sample_dir).isEmpty()
