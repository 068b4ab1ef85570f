import math
import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from loanhouse.llm import queries
from loanhouse.llm.suffix_tree import SuffixTreeScorer
from tests.compare import to_sorted_tuples
from tests.llm.samples import EDGE_CASE_ROWS, tokenize_lowercase, prose, records

END = " "


class ReferenceSuffixTree:
    """Dictionary-based reference implementation of the suffix tree language model."""

    def __init__(self, texts, settings: SuffixTreeScorer):
        self.settings = settings
        self.followers = defaultdict(Counter)
        for text in texts:
            for history, token in self.events(text):
                for depth in range(len(history) + 1):
                    self.followers[history[depth:]][token] += 1
        self.root = self.followers[()]
        self.totals = {
            context: counts.total() for context, counts in self.followers.items()
        }
        self.retained = {
            context for context in self.totals if context and self.passes(context)
        }

    def events(self, text):
        tokens = END, *tokenize_lowercase(text), END
        return [
            (tokens[max(i - self.settings.max_depth, 0) : i], tokens[i])
            for i in range(1, len(tokens))
        ]

    def passes(self, context) -> bool:
        counts = self.followers[context]
        parent_counts = self.followers[context[1:]]
        scale = self.totals[context[1:]] / self.totals[context]
        gain = sum(
            count * math.log(scale * count / parent_counts[token])
            for token, count in counts.items()
        )
        penalty = (
            math.log(self.totals[()]) / 2
            if self.settings.penalty is None
            else self.settings.penalty
        )
        return self.totals[
            context
        ] >= self.settings.min_count and gain >= penalty * len(counts)

    def chance(self, history, token) -> float:
        probability = (self.root[token] + 1) / (self.totals[()] + len(self.root) + 1)
        discount = self.settings.discount
        for context in (history[-depth:] for depth in range(1, len(history) + 1)):
            if context in self.retained:
                counts = self.followers[context]
                discounted_count = max(counts[token] - discount, 0)
                probability = (
                    discounted_count + discount * len(counts) * probability
                ) / self.totals[context]
        return probability

    def scores(self, text) -> tuple:
        events = self.events(text)
        n_known = sum(token in self.root for _, token in events)
        base_score = sum(math.log10(self.chance((), token)) for _, token in events)
        score = sum(math.log10(self.chance(*event)) for event in events)
        return len(events), n_known, self.totals[()], base_score, score


def scores_of(row: dict) -> tuple:
    return (
        row["n_tokens"],
        row["n_known"],
        row["train_tokens"],
        row["base_score"],
        row["score"],
    )


def generate_phrase_text(seed: int) -> str:
    """Generate text from fixed phrases, so some words are predictable only from a two- or three-word context."""
    phrases = [
        "the red fox ran",
        "a red hen sat",
        "The red sun set",
        "so the red fox hid",
        "the",
        prose(1, seed),
    ]
    return " ".join(random.Random(seed).choices(phrases, k=seed % 20))


def test_scores_match_reference_across_blocks_and_shards(documents, as_if_large):
    texts = [generate_phrase_text(seed) for seed in range(300)]
    scorer = SuffixTreeScorer(min_count=4, penalty=1.5, block_tokens=500)
    reference = ReferenceSuffixTree(texts[:250], scorer)
    assert {len(context) for context in reference.retained} == {1, 2, 3}
    assert ("a", "red") in reference.retained and (
        "a",
        "red",
        "hen",
    ) not in reference.retained
    probabilities = [
        reference.chance(("so", "the", "red"), token)
        for token in [*reference.root, "unknown"]
    ]
    assert sum(probabilities) == pytest.approx(1)

    actual = records(scorer.score(documents(*texts), F.col("doc_id") < 250))
    assert len(actual) == 300
    for row in actual:
        assert scores_of(row) == pytest.approx(reference.scores(texts[row["doc_id"]]))
    held_out = [row for row in actual if row["held_out"]]
    assert len(held_out) == 50
    assert sum(row["score"] for row in held_out) > 0.5 * sum(
        row["base_score"] for row in held_out
    )


def test_sample_corpus_scores_match_reference(spark, sample_dir, sample_texts):
    held_out = {
        doc_id for doc_id in sample_texts if zlib.crc32(b"%d" % doc_id) % 7 == 2
    }
    reference = ReferenceSuffixTree(
        (sample_texts[doc_id] for doc_id in sample_texts.keys() - held_out),
        SuffixTreeScorer(),
    )
    actual = records(queries.language_model_scores(spark, sample_dir))
    assert {row["doc_id"]: row["held_out"] for row in actual} == {
        doc_id: doc_id in held_out for doc_id in sample_texts
    }
    for row in actual:
        assert scores_of(row) == pytest.approx(
            reference.scores(sample_texts[row["doc_id"]])
        )
    assert (
        sum(row["score"] - row["base_score"] for row in actual if row["held_out"]) > 0
    )


@pytest.mark.parametrize("discount", [SuffixTreeScorer.discount, 1])
def test_handles_edge_case_rows(odd_documents, discount):
    scorer = SuffixTreeScorer(min_count=2, penalty=0.1, discount=discount)
    reference = ReferenceSuffixTree(
        [text for _, text, source in EDGE_CASE_ROWS if source == "b"], scorer
    )
    actual = records(scorer.score(odd_documents, F.col("source") == "b"))
    assert Counter((row["doc_id"], row["held_out"]) for row in actual) == Counter(
        (doc_id, source != "b") for doc_id, _, source in EDGE_CASE_ROWS
    )
    for scores, expected in zip(
        sorted(map(scores_of, actual)),
        sorted(reference.scores(text) for _, text, _ in EDGE_CASE_ROWS),
    ):
        assert scores == pytest.approx(expected)


def test_handles_empty_training_set(documents):
    scorer = SuffixTreeScorer(max_depth=1)
    assert to_sorted_tuples(scorer.score(documents("a b"), F.lit(False))) == [
        (0, True, 3, 0, 0, 0.0, 0.0, 0.0)
    ]
    assert scorer.score(documents(), F.lit(True)).isEmpty()
