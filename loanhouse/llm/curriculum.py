"""Data mixing: interleave sources into one training order, with weights that vary during training.

A schedule gives a source's weight at evenly spaced knots from the start of training to the end,
with linear interpolation between them. Its integral determines how many words the source
contributes, and its cumulative integral how many it should have contributed by any point. Each
document is positioned where its middle word is scheduled.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanhouse.llm.frames import (
    annotate,
    join_lookup_table,
    nested_column_paths,
    nest_columns,
    row_key,
    sanitize_text,
    words_of,
)
from loanhouse.operators.joins import lookup_join
from loanhouse.operators.running import with_running_aggregates
from loanhouse.scratch import materialize

Weights = float | Sequence[float]
# Returns a source's schedule, given its name and zero-based index in name order (nulls last).
ScheduleFn = Callable[[Column, Column], Column]


def schedules_by_name(
    weights: Mapping[str | None, Weights], default: Weights = 0
) -> ScheduleFn:
    """Assign schedules by source name. A single number is a constant weight."""

    def select_schedule(source: Column, index: Column) -> Column:
        cases = (
            F.when(source.eqNullSafe(name), _build_schedule(knots))
            for name, knots in weights.items()
        )
        return F.coalesce(*cases, _build_schedule(default))

    return select_schedule


def round_robin_schedules(*weights: Weights) -> ScheduleFn:
    """Assign schedules to sources round-robin, in source name order."""
    return lambda source, index: F.get(
        F.array(*map(_build_schedule, weights)), (index % len(weights)).cast("int")
    )


@dataclass(frozen=True)
class Curriculum:
    """Samples ``volume`` times the corpus's word count, using each document at most ``max_epochs`` times.

    The word budget is split between sources by their integrated weights. Each target is capped at
    ``max_epochs`` times the source's size, and the excess is redistributed by weight. Each source is
    cycled through in an order fixed by ``seed`` while whole documents fit its target, and the document
    that best fills the remainder is sampled last. Large sources are distributed across many tasks.

    A null source is treated as a separate source. Null or empty text has no words and is never sampled,
    and text is never truncated. Ids may be null or duplicated. Rows with the same id, source and text
    are each counted and share the same positions. Empty input produces an empty result.
    """

    schedules: ScheduleFn
    volume: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def label(self, docs_df: DataFrame) -> DataFrame:
        """Add each row's ``size``, its ``source_size`` and ``target``, and its ``positions`` from 0 to 1.

        All rows are preserved. Existing columns with these names are replaced.
        """
        return annotate(docs_df, _document_key(), self._plan(docs_df))

    def mix(self, docs_df: DataFrame, position: str | None = "position") -> DataFrame:
        """Return the rows in training order, repeated as often as sampled, in evenly sized range partitions.

        The column named by ``position`` is added or replaced. Pass ``None`` to omit it.
        """
        plan_df = (
            self._plan(docs_df)
            .filter(F.size("positions") > 0)
            .select("key", "positions")
        )
        # The plan has a row per document, so it is not a broadcast candidate at any size.
        sampled_df = lookup_join(
            nest_columns(docs_df, _document_key()), plan_df, "key"
        ).withColumn("at", F.explode("positions"))
        extra_cols = [position] if position else []
        return sampled_df.orderBy("at", "key").select(
            *nested_column_paths(docs_df, extra_cols),
            *map(F.col("at").alias, extra_cols),
        )

    def _plan(self, docs_df: DataFrame) -> DataFrame:
        word_count = F.size(words_of(sanitize_text())).cast("long")
        word_counts_df = materialize(
            docs_df.select(
                _document_key().alias("key"),
                F.col("source").cast("string"),
                word_count.alias("size"),
            )
            .groupBy("key", "source", "size")
            .agg(F.sum("size").alias("words"))
            # Wrap the source in a struct to make the join key null-safe.
            .withColumn("source", F.struct(F.col("source").alias("name")))
        )
        sources_df = self._targets(
            word_counts_df.groupBy("source").agg(F.sum("words").alias("source_size"))
        )
        order = [F.xxhash64(F.lit(self.seed), "key"), "key"]
        offsets_df = materialize(
            with_running_aggregates(
                word_counts_df, ["source"], order, sums={"end": F.col("words")}
            )
        )

        words, end, source_size, target = map(
            F.col, ("words", "end", "source_size", "target")
        )
        epochs = F.floor(target / F.greatest(source_size, F.lit(1)))
        remainder = target - epochs * source_size
        filled_words = F.max(F.when(end <= remainder, end).otherwise(0)).alias("filled")
        sources_df = materialize(
            join_lookup_table(offsets_df, sources_df, "source")
            .groupBy(*sources_df.columns)
            .agg(filled_words)
        )
        joined_df = join_lookup_table(offsets_df, sources_df, "source")
        gap = remainder - F.col("filled")
        fillers_df = materialize(
            joined_df.filter((end > remainder) & (F.abs(words - gap) < gap))
            .groupBy("source")
            .agg(F.min(F.struct(F.abs(words - gap), "end"))["end"].alias("filler"))
        )

        full_epoch_starts = F.transform(
            F.array_repeat(end - words, epochs.cast("int")),
            lambda start, epoch: start + epoch * source_size,
        )
        partial_epoch_start = F.when(end <= remainder, end - words).when(
            end == F.col("filler"), F.col("filled")
        )
        starts = F.array_append(
            full_epoch_starts, partial_epoch_start + epochs * source_size
        )
        starts = F.filter(starts, lambda start: start.isNotNull() & (words > 0))
        positions = F.transform(
            starts, lambda start: _inverse_cdf((start + words / 2) / target)
        )
        plan_df = join_lookup_table(joined_df, fillers_df, "source", "left").withColumn(
            "positions", positions
        )
        return materialize(
            plan_df.select("key", "size", "source_size", "target", "positions")
        )

    def _targets(self, sources_df: DataFrame) -> DataFrame:
        """Add each source's ``schedule``, its cumulative integral as ``areas``, and its ``target``."""
        name_order = [F.asc_nulls_last("source.name")]
        ranked_df = with_running_aggregates(
            materialize(sources_df), [], name_order, sums={"rank": F.lit(1)}
        )
        weighted_df = materialize(
            ranked_df.withColumn(
                "schedule", self.schedules(F.col("source.name"), F.col("rank") - 1)
            )
            .withColumn("areas", _integrate(F.col("schedule")))
            .withColumns(
                {
                    "weight": F.element_at("areas", -1),
                    "cap": F.col("source_size") * self.max_epochs,
                }
            )
        )
        weight, cap = F.col("weight"), F.col("cap")
        active_df = weighted_df.filter(weight > 0)
        total_words, total_cap = weighted_df.agg(
            F.sum("source_size"), F.sum(F.when(weight > 0, cap))
        ).first()

        # Water-filling: the sources with the highest cap-to-weight ratios stay below their caps. Each
        # candidate number of uncapped sources implies a words-per-weight rate, and the largest is correct.
        cap_ratio_order = [(cap / weight).desc(), "rank"]
        candidates_df = with_running_aggregates(
            active_df, [], cap_ratio_order, sums={"weights": weight, "caps": cap}
        )
        uncapped_budget = (
            self.volume * (total_words or 0) - (total_cap or 0) + F.col("caps")
        )
        words_per_weight = (
            candidates_df.agg(F.max(uncapped_budget / F.col("weights"))).first()[0]
            or 0.0
        )
        target = F.least(cap.cast("double"), weight * words_per_weight)
        return weighted_df.select(
            "source", "source_size", "schedule", "areas", target.alias("target")
        )


def _document_key() -> Column:
    return row_key(F.col("source"))


def _build_schedule(weights: Weights) -> Column:
    knots = [
        float(weight)
        for weight in (weights if isinstance(weights, Sequence) else [weights])
    ]
    if not knots or not all(0 <= knot < float("inf") for knot in knots):
        raise ValueError(
            "A schedule needs weights, which must be finite and not negative"
        )
    return F.lit(knots if len(knots) > 1 else 2 * knots)


def _integrate(schedule: Column) -> Column:
    """Return the cumulative integral of ``schedule`` at each knot, using the trapezoidal rule."""
    num_segments = F.size(schedule) - 1
    left_weights = F.slice(schedule, 1, num_segments)
    right_weights = F.slice(schedule, 2, num_segments)
    segment_areas = F.zip_with(
        left_weights,
        right_weights,
        lambda left, right: (left + right) / 2 / num_segments,
    )
    return F.aggregate(
        segment_areas,
        F.lit([0.0]),
        lambda acc, area: F.array_append(acc, F.element_at(acc, -1) + area),
    )


def _inverse_cdf(fraction: Column) -> Column:
    """Return the training position, from 0 to 1, by which ``fraction`` of a source's words is scheduled."""
    num_segments = F.size("schedule") - 1
    target_area = F.least(fraction, F.lit(1.0)) * F.element_at("areas", -1)
    segment = F.size(F.filter("areas", lambda area: area < target_area)) - 1
    left = F.get("schedule", segment)
    right = F.get("schedule", segment + 1)
    residual = (target_area - F.get("areas", segment)) * num_segments
    # Solve left * x + (right - left) * x^2 / 2 = residual, in a form that also holds when left = right.
    weight_at_root = F.sqrt(
        F.greatest(left * left + 2 * (right - left) * residual, F.lit(0.0))
    )
    return (segment + 2 * residual / (left + weight_at_root)) / num_segments
