import random
import re
from collections import Counter

from pyspark.sql import functions as F

from loanhouse.llm import queries
from loanhouse.llm.expected_sql import QUALITY_RULES
from loanhouse.llm.quality_rules import (
    RULES,
    TOO_SHORT,
    RuleProfile,
    Rule,
    apply_quality_rules,
    drop_rejected,
    order_rules,
    profile_rules,
    run_cascade,
)
from tests.compare import assert_matches_sql, to_sorted_tuples
from tests.llm.samples import assert_preserves_edge_case_rows, prose, words

REPORT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measured(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbols = re.findall(r"[#*$%&|<>]", text or "")
    return (
        len(tokens),
        len("".join(tokens)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_metrics_match_brute_force(documents):
    rng = random.Random(0)
    parts = [
        "a",
        "b",
        "A",
        "ab",
        "#",
        "😀",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\v",
        "\xa0",
        "\x1c",
    ]
    texts = [
        "a a a",
        "a a a a",
        "a b c a b c",
        *("".join(rng.choices(parts, k=n)) for n in range(300)),
    ]
    actual = to_sorted_tuples(
        run_cascade(documents(*texts), RULES, REPORT_COLUMNS).select(
            "doc_id", *REPORT_COLUMNS
        )
    )
    assert [row[1:] for row in actual] == list(map(measured, texts))


def test_sample_corpus_matches_sql_without_python_udfs_or_shuffles(spark, sample_dir):
    result_df = queries.quality_rules(spark, sample_dir)
    assert_matches_sql(result_df, sample_dir, QUALITY_RULES)
    assert not re.search(
        "Python|Arrow|Pandas|Exchange",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_each_rule_rejects_violations_regardless_of_order(documents):
    # Every text but the first deliberately violates a rule.
    cases = {
        None: prose(50),
        "too_short": prose(49),
        "repetitive": f"{prose(30)} " * 3,
        "many_symbols": prose(80).replace(" ", "## "),
        "shouting": prose(80).upper(),
        "repeated_lines": prose(80) + "\nmenu" * 9,
        "odd_word_length": prose(80).replace(" ", "-" * 20 + " "),
    }
    for rules in (RULES, RULES[::-1]):
        result_df = run_cascade(documents(*cases.values()), rules).select(
            "doc_id", "rejected_by", "kept"
        )
        assert [row[1:] for row in to_sorted_tuples(result_df)] == [
            (name, name is None) for name in cases
        ]


def test_cascade_short_circuits_after_rejection(documents):
    raising_rule = Rule(
        "trap",
        ("text",),
        lambda text: F.when(text == "short", F.raise_error("reached")).isNotNull(),
    )
    assert (
        run_cascade(documents("short", prose(60)), [TOO_SHORT, raising_rule])
        .where("kept")
        .count()
        == 1
    )


def test_rules_are_ordered_by_new_rejections_per_marginal_cost():
    seconds = {
        "words": 2,
        "n_words": 0,
        "n_repeat_words": 20,
        "n_symbols": 1,
        "n_capitals": 1,
        "word_chars": 1,
    }
    outcomes = {
        ("too_short", "shouting"): 30,
        ("repetitive",): 100,
        ("many_symbols",): 10,
        (): 860,
    }
    profile = RuleProfile(
        seconds | {"n_lines": 1, "n_dup_lines": 5},
        {frozenset(names): n for names, n in outcomes.items()},
    )
    names = [rule.name for rule in order_rules(RULES, profile)]
    assert names == [
        "too_short",
        "many_symbols",
        "repetitive",
        "odd_word_length",
        "shouting",
        "repeated_lines",
    ]


def test_profiling_identifies_slow_rule(documents):
    slow = Rule(
        "slow", ("text",), lambda text: F.levenshtein(text, F.reverse(text)) >= 0
    )
    quick = Rule("quick", ("text",), lambda text: F.length(text) > 0)
    profile = profile_rules(
        documents(*(prose(700, seed) for seed in range(20))), [slow, quick], 100
    )
    assert profile.outcomes == {frozenset({"slow", "quick"}): 20}
    assert order_rules([slow, quick], profile) == [quick, slow]


def test_handles_edge_case_rows(odd_documents, documents):
    actual = assert_preserves_edge_case_rows(
        apply_quality_rules(odd_documents, report=REPORT_COLUMNS), "kept"
    )
    assert all(
        tuple(row[name] for name in REPORT_COLUMNS) == measured(row["text"])
        for row in actual
    )
    assert all(row["kept"] == (row["n_words"] >= 50) for row in actual)
    valid_df = drop_rejected(odd_documents)
    assert valid_df.columns == odd_documents.columns and valid_df.count() == 6
    assert apply_quality_rules(documents()).isEmpty()
