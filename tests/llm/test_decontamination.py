import pyarrow.parquet as pq
import pytest

from loanhouse.llm import queries
from loanhouse.llm.decontamination import Decontaminator
from loanhouse.llm.templates import LITERAL, NAME, NUMBER, UNIT, build_token_views
from tests.compare import to_sorted_tuples
from tests.llm.samples import LONG_TEXT, assert_preserves_edge_case_rows, prose, records

# The benchmark questions in this module are synthetic test data.
QUESTION_TEMPLATE = (
    "{0} walks {2} {4} to the market every morning, and {1} walks {3} {4} more than {0} does. "
    "How far do {0} and {1} walk together in {2} trips?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Alice", "Bob", 3, 5, "miles")


@pytest.fixture
def benchmark(frame):
    return lambda *items: Decontaminator(frame("item_id long, text string", *items))


def test_slots_are_typed_and_merged():
    verbatim, template = build_token_views(
        ["If Mary Ann runs 1,250.5km, Bob runs twenty five miles.", "", "Eve"]
    )
    assert template.types.tolist() == [
        LITERAL,
        NAME,
        LITERAL,
        NUMBER,
        UNIT,
        NAME,
        LITERAL,
        NUMBER,
        UNIT,
        NAME,
    ]
    assert template.offsets.tolist() == [0, 9, 9, 10] and verbatim.offsets.tolist() == [
        0,
        13,
        13,
        14,
    ]


def test_flags_reparameterised_questions_only_with_consistent_slots(
    documents, benchmark, as_if_large
):
    cases = {
        ORIGINAL_QUESTION: (True, True),
        ORIGINAL_QUESTION.upper().replace(" ", "\n"): (True, True),
        QUESTION_TEMPLATE.format("Mary Ann", "Żaneta", "1,200", "seven", "km"): (
            True,
            False,
        ),
        QUESTION_TEMPLATE.format("Bob", "Alice", 5, 5, "yards"): (True, False),
        QUESTION_TEMPLATE.format("Ann", "Eve", 1, 2, "km")
        + QUESTION_TEMPLATE.format(" Tom", "Ann", 8, 9, "ft"): (True, False),
        QUESTION_TEMPLATE.format("Carl", "Carl", 4, 6, "km"): (False, None),
        QUESTION_TEMPLATE.format("Carl", "Dora", 4, 6, "km").replace(
            "than Carl", "than Emil"
        ): (False, None),
        QUESTION_TEMPLATE.format("Carl", "Dora", 4, 6, "km").replace(
            "4 trips", "9 trips"
        ): (False, None),
        QUESTION_TEMPLATE.format("Carl", "Dora", 4, 6, "km").replace(
            "6 km", "6 hours"
        ): (False, None),
        QUESTION_TEMPLATE.format(4, 6, "Carl", "Dora", "Eve"): (False, None),
        "Alice walks 3 miles to the market every morning, rain or shine.": (
            False,
            None,
        ),
    }
    docs_df = documents(*(f"{prose(30)} {text} {prose(30, 1)}" for text in cases))
    labelled_df = (
        benchmark((7, ORIGINAL_QUESTION))
        .label(docs_df)
        .select("doc_id", "contaminated", "verbatim")
    )
    assert [row[1:] for row in to_sorted_tuples(labelled_df)] == list(cases.values())


def test_requires_minimum_token_overlap(documents, benchmark):
    long_item = prose(60, seed=5).split()
    short_item = prose(6, seed=6).split()
    docs_df = documents(
        *(
            " ".join(tokens)
            for tokens in (
                long_item[20:33],
                long_item[20:32],
                long_item[:30] + ["inserted"] + long_item[30:],
                short_item,
                short_item[:5],
            )
        ),
        "yes it is",
        "今天的天气非常好我们去公园散步吧",
    )
    items = (
        (1, " ".join(long_item)),
        (2, " ".join(short_item)),
        (3, "yes it is"),
        (4, "天气非常好我们去公园"),
    )
    labelled_df = (
        benchmark(*items).label(docs_df).select("doc_id", "item_id", "matched_tokens")
    )
    assert [row[1:] for row in to_sorted_tuples(labelled_df)] == [
        (1, 13),
        (None, 0),
        (1, 60),
        (2, 6),
        (None, 0),
        (None, 0),
        (4, 10),
    ]


def test_windows_do_not_cross_document_boundaries(documents, benchmark):
    item = prose(14).split()
    halves_df = documents(" ".join(item[:7]), " ".join(item[7:])).coalesce(1)
    assert benchmark((1, " ".join(item))).drop(halves_df).count() == 2


def test_sample_corpus_matches_substring_search(spark, sample_dir, sample_texts):
    items = pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist()
    ngrams = {
        " ".join(tokens[i : i + 8])
        for tokens in map(str.split, items)
        for i in range(len(tokens) - 7)
    }
    exact_match_ids = {
        doc_id
        for doc_id, text in sample_texts.items()
        if any(item in text for item in items)
    }
    flagged_ids = {
        row["doc_id"]
        for row in records(queries.benchmark_leaks(spark, sample_dir))
        if row["contaminated"]
    }
    assert exact_match_ids and exact_match_ids <= flagged_ids
    assert all(
        any(ngram in " ".join(sample_texts[doc_id].split()) for ngram in ngrams)
        for doc_id in flagged_ids
    )


def test_handles_edge_case_rows(odd_documents, benchmark):
    suffix = LONG_TEXT[-200:]
    decontaminator = benchmark(
        (None, prose(20, seed=2)),
        (8, suffix),
        (3, suffix),
        (3, suffix),
        (4, None),
        (5, ""),
    )
    rows = assert_preserves_edge_case_rows(
        decontaminator.label(odd_documents), "contaminated"
    )
    leaks = sorted(
        (row["doc_id"], row["item_id"]) for row in rows if row["contaminated"]
    )
    assert leaks == [(5, None), (5, None), (2**62, 3)]
    clean_df = decontaminator.drop(odd_documents)
    assert (
        clean_df.columns == odd_documents.columns and clean_df.count() == len(rows) - 3
    )


def test_handles_empty_input(documents, benchmark):
    assert benchmark().drop(documents(ORIGINAL_QUESTION)).count() == 1
    assert benchmark((1, ORIGINAL_QUESTION)).label(documents()).isEmpty()
