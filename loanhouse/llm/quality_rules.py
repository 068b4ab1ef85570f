"""Rule-based document quality filtering, with rules ordered by rejections per unit of cost.

All rules run as Spark SQL expressions, so no text is serialized to Python.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanhouse.functions.text import quoted
from loanhouse.llm.frames import sanitize_text, words_of
from loanhouse.scratch import materialize, scratch_scope


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once and only if this expression is reached."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return _let(lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by trigrams that occur more than once, in O(n log n) time."""

    def get_trigram(start: Column) -> list[Column]:
        return [F.get(words, start), F.get(words, start + 1), F.get(words, start + 2)]

    def count_covered_words(starts: Column) -> Column:
        # Each trigram contributes only the words not covered by the previous one.
        increments = F.transform(
            starts, lambda start, i: F.least(F.lit(3), start - F.get(starts, i - 1))
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    # Pack each trigram's hash (high bits) and position (low bits) into one long for sorting.
    # Only the few candidates with equal hashes then need their words compared.
    starts = F.sequence(F.lit(0), F.size(words) - 3)
    packed = F.transform(
        starts,
        lambda pos: F.shiftleft(F.xxhash64(*get_trigram(pos)), 32).bitwiseOR(pos),
    )
    candidates = _find_duplicate_entries(
        packed, lambda left, right: F.shiftright(left.bitwiseXOR(right), 32) == 0
    )
    trigrams = F.transform(
        F.transform(candidates, lambda entry: entry.bitwiseAND(0xFFFFFFFF).cast("int")),
        lambda pos: F.struct(
            F.concat_ws(" ", *get_trigram(pos)).alias("window"), pos.alias("start")
        ),
    )
    repeated_starts = _find_duplicate_entries(
        trigrams, lambda left, right: left["window"] == right["window"]
    )["start"]
    return F.when(
        F.size(words) > 3, _let(F.sort_array(repeated_starts), count_covered_words)
    ).otherwise(0)


def _find_duplicate_entries(
    entries: Column, is_equal: Callable[[Column, Column], Column]
) -> Column:
    """Sort ``entries`` and return those that match an adjacent entry according to ``is_equal``."""

    def keep_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return is_equal(entry, F.get(sorted_entries, index - 1)) | is_equal(
                entry, F.get(sorted_entries, index + 1)
            )

        return F.filter(sorted_entries, is_duplicate)

    return _let(F.sort_array(entries), keep_duplicates)


@dataclass(frozen=True)
class Measure:
    """A value computed from the dependencies in ``needs``: ``text`` or other measures."""

    needs: tuple[str, ...]
    compute: Callable[..., Column]


@dataclass(frozen=True)
class Rule:
    """A named predicate that rejects documents based on the measures listed in ``needs``."""

    name: str
    needs: tuple[str, ...]
    rejects: Callable[..., Column]


MEASURES = {
    "words": Measure(("text",), words_of),
    "n_words": Measure(("words",), lambda words: F.size(words).cast("long")),
    "word_chars": Measure(
        ("words",), lambda words: F.length(F.concat_ws("", words)).cast("long")
    ),
    "n_symbols": Measure(
        ("text",), lambda text: F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long")
    ),
    "n_capitals": Measure(
        ("text",), lambda text: F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long")
    ),
    "n_lines": Measure(
        ("text",), lambda text: F.size(F.split(text, "\n")).cast("long")
    ),
    "n_dup_lines": Measure(
        ("text",), lambda text: _count_duplicate_lines(text).cast("long")
    ),
    "n_repeat_words": Measure(
        ("words",), lambda words: _count_repeated_words(words).cast("long")
    ),
}

TOO_SHORT = Rule("too_short", ("n_words",), lambda n_words: n_words < 50)
REPETITIVE = Rule(
    "repetitive",
    ("n_repeat_words", "n_words"),
    lambda n_repeated, n_words: 2 * n_repeated > n_words,
)
RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule(
        "many_symbols",
        ("n_symbols", "n_words"),
        lambda n_symbols, n_words: 4 * n_symbols > n_words,
    ),
    Rule(
        "shouting",
        ("n_capitals", "word_chars"),
        lambda n_capitals, n_chars: 5 * n_capitals > 2 * n_chars,
    ),
    Rule(
        "repeated_lines",
        ("n_dup_lines", "n_lines"),
        lambda n_repeated, n_lines: 3 * n_repeated > 2 * n_lines,
    ),
    Rule(
        "odd_word_length",
        ("word_chars", "n_words"),
        lambda n_chars, n_words: ~n_chars.between(2 * n_words, 15 * n_words),
    ),
)


@dataclass(frozen=True)
class RuleProfile:
    """Profiling results from a sample: each step's runtime in ``seconds``, and document counts per outcome.

    A step is a measure or a rule, excluding its dependencies. An outcome is the set of rules that reject a document.
    """

    seconds: Mapping[str, float]
    outcomes: Mapping[frozenset[str], int]


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    report: Sequence[str] = (),
    sample_rows: int = 1000,
) -> DataFrame:
    """Add a ``kept`` flag, ``rejected_by`` (the first rejecting rule), and the measures listed in ``report``.

    Rules are ordered by profiling about ``sample_rows`` documents, then applied to the full input.
    Evaluation short-circuits at the first rejection, skipping the remaining rules and their measures.
    The order affects only performance and ``rejected_by``: a document is kept if no rule rejects it.

    All rows are preserved, including duplicates, and only ``text`` is read. Null or empty text has
    length 0 and is rejected as too short. Long texts are not truncated. Output columns replace
    existing columns of the same name. Empty input produces an empty result.
    """
    return run_cascade(
        docs,
        order_rules(rules, profile_rules(docs, rules, sample_rows), report),
        report,
    )


def drop_rejected(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the rows that pass `apply_quality_rules`, with their original columns unchanged."""
    labelled = apply_quality_rules(
        docs.select("text", F.struct("*").alias("row")), rules
    )
    return labelled.filter("kept").select("row.*")


def profile_rules(
    docs: DataFrame, rules: Sequence[Rule], sample_rows: int
) -> RuleProfile:
    """Time each step and count the rules' rejections on a sample."""
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    dependencies = [dep for rule in rules for dep in rule.needs]
    steps = {name: MEASURES[name] for name in _resolve_dependencies(dependencies)}
    # Rules that only compare numbers aren't timed, as their cost is negligible next to their measures.
    text_rules = [rule for rule in rules if {"text", "words"} & set(rule.needs)]
    steps |= {rule.name: Measure(rule.needs, rule.rejects) for rule in text_rules}
    with scratch_scope():
        sampled_texts = docs.sample(fraction, seed=0).select(
            sanitize_text().alias("text")
        )
        sample = materialize(sampled_texts.hint("rebalance"))
        base_bindings = {"text": F.col("text")}

        def time_step(step: Measure) -> float:
            value = _bind_measures(
                step.needs,
                base_bindings,
                lambda bindings: step.compute(*map(bindings.get, step.needs)),
            )
            query = sample.select(value)
            start_time = time.perf_counter()
            query.write.format("noop").mode("append").save()
            return time.perf_counter() - start_time

        def get_failed_rules(bindings: Mapping[str, Column]) -> Column:
            return F.array(
                *(F.when(_evaluate_rule(rule, bindings), rule.name) for rule in rules)
            )

        failed_rules = _bind_measures(dependencies, base_bindings, get_failed_rules)
        outcomes = (
            sample.select(failed_rules.alias("rules"))
            .groupBy("rules")
            .count()
            .collect()
        )
        scan_time = time_step(Measure(("text",), F.octet_length))
        timings = {}
        for name, step in steps.items():
            timings[name] = max(
                time_step(step)
                - scan_time
                - sum(map(timings.get, _resolve_dependencies(step.needs))),
                0.0,
            )
    return RuleProfile(
        timings, {frozenset(filter(None, names)): n_docs for names, n_docs in outcomes}
    )


def order_rules(
    rules: Sequence[Rule], profile: RuleProfile, report: Sequence[str] = ()
) -> list[Rule]:
    """Order rules greedily by marginal rejections per second.

    A rule's score excludes documents rejected by earlier rules, and the cost of measures already
    required by those rules or by ``report``.
    """
    ordered, remaining = [], list(rules)

    def score_rule(rule: Rule) -> tuple[float, float]:
        prior_names = {prior.name for prior in ordered}
        computed = _resolve_dependencies(
            [*report, *(dep for prior in ordered for dep in prior.needs)]
        )
        steps = {rule.name, *_resolve_dependencies(rule.needs)}.difference(computed)
        cost = sum(profile.seconds.get(step, 0.0) for step in steps) + 1e-6
        remaining_outcomes = {
            names: n for names, n in profile.outcomes.items() if not names & prior_names
        }
        n_rejected = sum(
            n for names, n in remaining_outcomes.items() if rule.name in names
        )
        return n_rejected / cost, -cost

    while remaining:
        ordered.append(max(remaining, key=score_rule))
        remaining.remove(ordered[-1])
    return ordered


def run_cascade(
    docs: DataFrame, rules: Sequence[Rule], report: Sequence[str] = ()
) -> DataFrame:
    """Apply ``rules`` in the given order, adding the same columns as `apply_quality_rules`."""

    def find_first_rejection(
        remaining: Sequence[Rule], bindings: Mapping[str, Column]
    ) -> Column:
        if not remaining:
            return F.lit(None).cast("string")
        rule, *rest = remaining

        def apply_rule(resolved: Mapping[str, Column]) -> Column:
            return F.when(_evaluate_rule(rule, resolved), rule.name).otherwise(
                find_first_rejection(rest, resolved)
            )

        return _bind_measures(rule.needs, bindings, apply_rule)

    def build_result(bindings: Mapping[str, Column]) -> Column:
        report_columns = (bindings[name].alias(name) for name in report)
        return F.struct(
            *report_columns, find_first_rejection(rules, bindings).alias("rejected_by")
        )

    # Use a generator to evaluate once: unlike a projection, it is never inlined into downstream filters and columns.
    result = F.inline(
        F.array(
            _let(
                sanitize_text(),
                lambda text: _bind_measures(report, {"text": text}, build_result),
            )
        )
    )
    passthrough_columns = [
        quoted(name)
        for name in docs.columns
        if name.lower() not in (*report, "rejected_by", "kept")
    ]
    return docs.select(*passthrough_columns, result).withColumn(
        "kept", F.col("rejected_by").isNull()
    )


def _evaluate_rule(rule: Rule, bindings: Mapping[str, Column]) -> Column:
    return rule.rejects(*(bindings[dep] for dep in rule.needs))


def _bind_measures(
    names: Sequence[str],
    bindings: Mapping[str, Column],
    body: Callable[[Mapping], Column],
) -> Column:
    """Call ``body`` with ``bindings`` extended by the named measures, computing each measure once."""
    missing = next(
        (name for name in _resolve_dependencies(names) if name not in bindings), None
    )
    if missing is None:
        return body(bindings)
    measure = MEASURES[missing]
    value = measure.compute(*(bindings[dep] for dep in measure.needs))
    return _let(
        value, lambda bound: _bind_measures(names, {**bindings, missing: bound}, body)
    )


def _resolve_dependencies(names: Sequence[str]) -> list[str]:
    """Return the named measures and their transitive dependencies in topological order."""
    resolved = []
    for name in names:
        if name != "text":
            resolved += [*_resolve_dependencies(MEASURES[name].needs), name]
    return list(dict.fromkeys(resolved))
