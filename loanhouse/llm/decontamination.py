"""Benchmark decontamination: detect items in documents, even with changed numbers, names or units.

Items and documents are converted to templates and joined on the hashes of their token windows.
Windows that match at the same relative offset form an alignment. An alignment counts only if its
slot bindings are consistent: values repeated in the item are repeated in the document, and
distinct names remain distinct.

Document windows are prefiltered with a Bloom filter of the benchmark's windows before the join.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanhouse.llm.frames import (
    KEY_TYPE,
    annotate,
    join_lookup_table,
    row_key,
    sanitize_text,
    exclude_keys,
)
from loanhouse.llm.tasks import Batches, map_batches, pieces
from loanhouse.llm.templates import LITERAL, NAME, TokenView, build_token_views
from loanhouse.scratch import materialize

# The Bloom filter has 64 bits per window, up to 16 MiB. Saturation adds false positives, never false negatives.
_MAX_FILTER_BITS = 1 << 27
_PROBE_SHIFTS = (1, 13, 25, 37)


@dataclass(frozen=True)
class Decontaminator:
    """Checks documents against a ``benchmark`` with ``item_id`` and ``text`` columns.

    A document is contaminated if consistent matches of ``window`` tokens cover at least ``min_tokens``
    or ``min_share`` of one item. Items shorter than ``window`` must match in full. Items with fewer
    than ``shortest_item`` tokens, including null or empty ones, are too short to indicate
    contamination and never match.

    Null or empty documents are clean, and long documents are searched in full. Rows with null or
    duplicate ids are each evaluated on their own text. With an empty benchmark all documents are
    clean. Empty input produces an empty result.
    """

    benchmark: DataFrame
    window: int = 8
    min_tokens: int = 13
    min_share: float = 0.6
    shortest_item: int = 5

    def label(self, docs_df: DataFrame) -> DataFrame:
        """Add ``contaminated``, and the best match's ``item_id``, ``matched_tokens`` and ``verbatim``.

        The best match has the highest item coverage; ties prefer a verbatim match, then the smallest
        item id. All rows are preserved. Existing columns with these names are replaced.
        """
        defaults = {"contaminated": F.lit(False), "matched_tokens": F.lit(0)}
        return annotate(docs_df, row_key(), self._leaks(docs_df), defaults)

    def drop(self, docs_df: DataFrame) -> DataFrame:
        """Return the uncontaminated rows, with all their columns."""
        return exclude_keys(docs_df, row_key(), self._leaks(docs_df))

    def _leaks(self, docs_df: DataFrame) -> DataFrame:
        item_windows_df = materialize(
            _item_windows(self.benchmark, self.window, self.shortest_item)
        )
        matches_df = join_lookup_table(
            materialize(_candidate_windows(docs_df, item_windows_df)),
            item_windows_df,
            "window",
        )

        bindings = F.array_distinct(
            F.flatten(F.collect_set(F.arrays_zip("variables", "values")))
        )
        name_bindings = F.filter("bindings", lambda binding: binding["variables"] < 0)
        consistent_df = (
            matches_df.groupBy(
                "key", "item", (F.col("at") - F.col("item_at")).alias("shift")
            )
            .agg(F.collect_set("item_at").alias("starts"), bindings.alias("bindings"))
            .filter(
                _all_distinct(F.col("bindings.variables"))
                & _all_distinct(name_bindings["values"])
            )
        )

        spans = F.transform(
            "starts", lambda start: F.sequence(start, start + F.col("item.width") - 1)
        )
        coverage = F.col("matched_tokens") / F.col("item.length")
        contaminated_df = (
            consistent_df.select("key", "item", F.explode("starts").alias("start"))
            .groupBy("key", "item")
            .agg(F.collect_set("start").alias("starts"))
            .withColumn("matched_tokens", F.size(F.array_distinct(F.flatten(spans))))
            .filter(
                (F.col("matched_tokens") >= self.min_tokens)
                | (coverage >= self.min_share)
            )
        )
        sort_key = F.struct(
            -coverage,
            ~F.col("item.verbatim"),
            "item.item_id",
            "matched_tokens",
            "item.verbatim",
        )
        best_match_df = contaminated_df.groupBy("key").agg(
            F.lit(True).alias("contaminated"), F.min(sort_key).alias("best")
        )
        match_cols = "best.item_id", "best.matched_tokens", "best.verbatim"
        return materialize(best_match_df.select("key", "contaminated", *match_cols))


def _all_distinct(values: Column) -> Column:
    return F.size(F.array_distinct(values)) == F.size(values)


def _item_windows(
    benchmark_df: DataFrame, window_size: int, min_item_tokens: int
) -> DataFrame:
    """Return the windows of each distinct item template, keeping the smallest item id per template."""

    def extract_windows(batches: Batches):
        for item in (row for batch in batches for row in batch.to_pylist()):
            for view in build_token_views([item["text"]]):
                length = len(view.values)
                if length < min_item_tokens:
                    continue
                width = min(window_size, length)
                variables = _variable_ids(view)
                template_hash = xxhash.xxh3_128_digest(
                    view.symbols().tobytes() + variables.tobytes()
                )
                starts = view.telling(np.arange(length - width + 1), width)
                offsets, slots = view.slots(starts, width)
                metadata = item["item_id"], template_hash, view.verbatim, length, width
                metadata_cols = ([value] * len(starts) for value in metadata)
                hashes = view.windows(width)[starts].view(np.int64)
                yield *metadata_cols, starts, hashes, pa.ListArray.from_arrays(
                    offsets, variables[slots]
                )

    windows_df = map_batches(
        benchmark_df.select(
            F.col("item_id").cast("long"), sanitize_text().alias("text")
        ).hint("rebalance"),
        extract_windows,
        "item_id long, form binary, verbatim boolean, length int, width int,"
        " item_at long, window long, variables array<long>",
    )
    item = F.struct(
        "form", "verbatim", "length", "width", F.min("item_id").alias("item_id")
    )
    deduplicated_df = windows_df.groupBy(*windows_df.drop("item_id").columns).agg(
        item.alias("item")
    )
    return deduplicated_df.select("window", "item", "item_at", "variables")


def _variable_ids(view: TokenView) -> np.ndarray:
    """Assign each slot a variable id shared by all slots with the same value. Names get negative ids."""
    _, first_indices, inverse = np.unique(
        view.values, return_index=True, return_inverse=True
    )
    return np.where(view.types == NAME, -1, view.types != LITERAL) * (
        first_indices[inverse] + 1
    )


def _build_bloom_filter(windows_df: DataFrame, num_windows: int) -> np.ndarray:
    """Build a Bloom filter of the ``num_windows`` hashes in the ``window`` column, as 64-bit words."""
    num_bits = min(1 << (64 * num_windows + 64).bit_length(), _MAX_FILTER_BITS)
    probes = F.array(
        *(
            F.shiftrightunsigned("window", shift).bitwiseAND(num_bits - 1)
            for shift in _PROBE_SHIFTS
        )
    )
    words_df = (
        windows_df.select(F.explode(probes).alias("bit"))
        .groupBy(F.shiftright("bit", 6))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))"))
    )
    word_indices, word_values = (
        column.to_numpy() for column in words_df.toArrow().columns
    )
    bloom = np.zeros(num_bits // 64, np.uint64)
    bloom[word_indices] = word_values.view(np.uint64)
    return bloom


def _probe_bloom_filter(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the ``hashes`` that may be in the Bloom filter."""
    indices = np.arange(len(hashes))
    for shift in _PROBE_SHIFTS:
        bit_indices = (hashes >> shift) & (64 * len(bloom) - 1)
        hits = np.flatnonzero(
            (bloom[(bit_indices >> 6).view(np.int64)] >> (bit_indices & 63)) & 1 == 1
        )
        indices, hashes = indices[hits], hashes[hits]
    return indices


def _candidate_windows(docs_df: DataFrame, item_windows_df: DataFrame) -> DataFrame:
    """Return the document windows that may be in ``item_windows_df``, with their slot values."""
    num_windows, widths = item_windows_df.agg(
        F.count("*"), F.collect_set("item.width")
    ).first()
    bloom = _build_bloom_filter(item_windows_df, num_windows)

    def extract_candidates(batches: Batches):
        for batch in pieces(batches):
            for view in build_token_views(batch["text"].to_pylist()):
                for width in widths:
                    hashes = view.windows(width)
                    starts = view.telling(_probe_bloom_filter(bloom, hashes), width)
                    row_indices = np.searchsorted(view.offsets, starts, "right") - 1
                    offsets, slots = view.slots(starts, width)
                    values = pa.ListArray.from_arrays(
                        offsets, view.values[slots].view(np.int64)
                    )
                    positions = starts - view.offsets[row_indices]
                    yield batch["key"].take(row_indices), positions, hashes[
                        starts
                    ].view(np.int64), values

    texts_df = docs_df.select(row_key().alias("key"), sanitize_text().alias("text"))
    return map_batches(
        texts_df,
        extract_candidates,
        f"key {KEY_TYPE}, at long, window long, values array<long>",
    )
