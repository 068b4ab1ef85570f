"""Near-duplicate document detection with HyperMinHash.

Two documents match if the Jaccard similarity of their word shingle sets meets a threshold.
Duplicate groups are the connected components of the resulting graph.

1. Sketch each document, and keep one representative per distinct shingle set.
2. Assign sketches that agree on a band of registers to the same LSH bucket.
3. Within buckets, use the collision-corrected estimate to link likely pairs into candidate clusters.
4. Within clusters, verify matches on the full sets. Only these documents' texts are shuffled.

Bucket and cluster sizes are not capped; `group_links` distributes large ones across tasks.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanhouse.llm.arrays import extend, hash_windows, hash_words, lengths_to_offsets
from loanhouse.llm.blocks import KEYS_PER_BLOCK, BlockStore, BlockRequest
from loanhouse.llm.frames import (
    KEY_TYPE,
    annotate,
    join_lookup_table,
    deduplicate_by_key,
    row_key,
    sanitize_text,
)
from loanhouse.llm.group_links import build_group_edges
from loanhouse.llm.hyperminhash import (
    BUCKETS,
    Sketches,
    band_keys,
    band_width,
    sketch_sets,
)
from loanhouse.llm.overlaps import OverlapIndex
from loanhouse.llm.tasks import (
    Batches,
    by_shard,
    pack_by_shard,
    coalesce_batches,
    map_batches,
    pieces,
    group_consecutive_rows,
)
from loanhouse.operators.graph import connected_components
from loanhouse.operators.sizes import get_shuffle_partitions
from loanhouse.scratch import materialize, working_folder

# For a pair exactly at the threshold: the allowed probability of sharing no band, and how many standard
# errors its estimate may fall short. The combined false negative rate is about one in a million, and
# much lower above the threshold.
_MISS_RATE = 1e-7
_STANDARD_ERRORS = 5.0

# A document occupies one extra slot in its block per this many bytes of text.
_TEXT_BYTES_PER_SLOT = 4096

_SKETCH_SCHEMA = f"key {KEY_TYPE}, n_shingles long, sketch binary"
_BANDED_SCHEMA = f"{_SKETCH_SCHEMA}, node long, centrality long, quiet array<long>, crowded array<long>"


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes. A text under ``width`` words is one shingle."""
    word_hashes, offsets = hash_words(texts)
    window_hashes = hash_windows(word_hashes, width)
    sets = []
    for start, end in pairwise(offsets.tolist()):
        if end - start < width:
            sets.append(hash_windows(word_hashes[start:end], max(end - start, 1)))
        else:
            sorted_hashes = np.sort(window_hashes[start : end - width + 1])
            sets.append(
                np.append(
                    sorted_hashes[:-1][sorted_hashes[:-1] != sorted_hashes[1:]],
                    sorted_hashes[-1],
                )
            )
    return sets


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Finds groups of near-duplicates, comparing about ``block_size`` documents at a time.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A text with fewer words than
    ``shingle_words`` forms a single shingle. Null or empty text has no shingles and never matches.
    Long texts are not truncated.

    Null ids sort last, and a hash of the text breaks ties between equal ids. Rows with the same id
    and text are treated as one document. Empty input produces an empty result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    block_size: int = 1000

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must lie above 0 and up to 1"
            )

    def label(self, docs: DataFrame) -> DataFrame:
        """Add ``n_shingles``, ``component_id`` (the group's smallest id) and a ``kept`` flag.

        No rows are dropped, and duplicate rows get the same labels. Existing columns with these names are replaced.
        """
        return annotate(docs, row_key(), self._census(docs).drop("copies"))

    def drop(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to exactly one row per group, the one with the smallest id, preserving all columns."""
        return deduplicate_by_key(
            docs, row_key(), self._census(docs).withColumnRenamed("kept", "wanted")
        )

    def _census(self, docs: DataFrame) -> DataFrame:
        texts = docs.select(row_key().alias("key"), sanitize_text().alias("text"))
        sketches = _with_representatives(self._sketch(texts))
        candidates = self._candidates(
            sketches.filter("n_shingles > 0 AND node = deputy")
        )
        candidate_edges = build_group_edges(
            self._bucket_members(candidates, texts), self._screen
        )
        cluster_members = self._family_members(
            connected_components(candidate_edges), candidates, texts
        )
        return _with_group_labels(
            sketches,
            connected_components(build_group_edges(cluster_members, self._confirm)),
        )

    def _sketch(self, texts: DataFrame) -> DataFrame:
        def sketch_partition(batches: Batches):
            for chunk in pieces(batches):
                sets = shingle_sets(chunk["text"], self.shingle_words)
                digests = list(map(xxhash.xxh3_128_digest, sets))
                yield chunk["key"], list(map(len, sets)), sketch_sets(sets), digests

        sketches = map_batches(
            texts, sketch_partition, f"{_SKETCH_SCHEMA}, digest binary"
        )
        return materialize(sketches.withColumn("node", F.monotonically_increasing_id()))

    def _candidates(self, sketches: DataFrame) -> DataFrame:
        """Find documents that share an LSH bucket, listing their small (``quiet``) and oversized (``crowded``) buckets."""
        width = band_width(self.threshold, _MISS_RATE)
        n_bands = BUCKETS // width

        def split_into_blocks(batches: Batches):
            for batch in coalesce_batches(batches, KEYS_PER_BLOCK // n_bands // 2):
                yield len(batch) * n_bands, [pa.table(batch)]

        def build_request(tables: list[pa.Table]) -> BlockRequest:
            (block,) = tables[0].combine_chunks().to_batches()
            nodes = np.repeat(block["node"].to_numpy(), n_bands)

            def handle_response(totals: np.ndarray, _):
                sizes, node_sums = totals.T.reshape(2, -1, n_bands)
                # Near-duplicates produce many buckets with the same members; this id deduplicates them.
                bucket_ids = extend(
                    sizes.view(np.uint64), node_sums.view(np.uint64)
                ).view(np.int64)
                is_oversized = sizes > self.block_size
                candidate_rows = np.flatnonzero(sizes.max(axis=1) > 1)
                buckets = (
                    pa.ListArray.from_arrays(
                        lengths_to_offsets(mask.sum(axis=1)[candidate_rows]),
                        bucket_ids[mask],
                    )
                    for mask in ((sizes > 1) & ~is_oversized, is_oversized)
                )
                return (
                    *block.take(candidate_rows).columns,
                    sizes.sum(axis=1)[candidate_rows],
                    *buckets,
                )

            return BlockRequest(
                band_keys(block["sketch"], width).ravel(),
                [np.ones_like(nodes), nodes],
                handle_response,
            )

        def get_shared_totals(totals: np.ndarray, indices: np.ndarray) -> np.ndarray:
            return (totals * (totals[:, :1] > 1))[indices]

        with working_folder(sketches.sparkSession, "bands") as folder:
            store = BlockStore(
                sketches.select("key", "n_shingles", "sketch", "node"),
                folder,
                split_into_blocks,
            )
            return materialize(
                store.answer(build_request, get_shared_totals, _BANDED_SCHEMA)
            )

    def _bucket_members(self, candidates: DataFrame, texts: DataFrame) -> DataFrame:
        oversized_members = candidates.filter(F.size("crowded") > 0)
        buckets = F.concat("quiet", "crowded")
        if total_shingles := oversized_members.agg(F.sum("n_shingles")).first()[0]:
            isolated = self._loners(
                _with_texts(oversized_members.select("key", "node"), texts),
                oversized_members,
                total_shingles,
            )
            candidates = join_lookup_table(candidates, isolated, "node", "left")
            buckets = F.when(F.col("loner"), F.col("quiet")).otherwise(buckets)
        weight = F.lit(1 / self.block_size).alias("weight")
        group = F.explode(F.array_distinct(buckets))
        member_columns = "node", "centrality", "n_shingles", "sketch"
        return materialize(
            candidates.select(*member_columns, weight, group.alias("group"))
        )

    def _loners(
        self, texts: DataFrame, oversized_members: DataFrame, total_shingles: int
    ) -> DataFrame:
        """Find documents in oversized buckets that have too many unshared shingles to match there.

        A widely quoted passage fills buckets with documents that have nothing else in common.
        Counting unshared shingles prunes them without false negatives or pairwise comparisons.
        """
        n_shards = max(
            get_shuffle_partitions(texts.sparkSession), total_shingles // KEYS_PER_BLOCK
        )

        def find_unique_owners(
            hashes: np.ndarray, nodes: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            distinct_hashes, first_indices, counts = np.unique(
                hashes, return_index=True, return_counts=True
            )
            return distinct_hashes, np.where(counts == 1, nodes[first_indices], -1)

        def shard_shingles(batches: Batches):
            for chunk in pieces(batches, 4 << 20):
                sets = shingle_sets(chunk["text"], self.shingle_words)
                nodes = np.repeat(chunk["node"].to_numpy(), list(map(len, sets)))
                yield pack_by_shard(
                    n_shards, *find_unique_owners(np.concatenate(sets), nodes)
                )

        def count_unshared_shingles(batches: Batches):
            for shard in group_consecutive_rows(batches, "shard"):
                nodes = find_unique_owners(
                    *(shard[name].flatten().to_numpy() for name in ("hashes", "nodes"))
                )[1]
                yield np.unique(nodes[nodes >= 0], return_counts=True)

        sharded = map_batches(
            texts, shard_shingles, "shard int, hashes array<long>, nodes array<long>"
        )
        n_shingles = F.col("n_shingles")
        threshold = self._share
        return materialize(
            map_batches(
                by_shard(sharded), count_unshared_shingles, "node long, own long"
            )
            .groupBy("node")
            .agg(F.sum("own").alias("own"))
            .join(oversized_members, "node")
            .filter(
                (n_shingles - F.col("own")) * threshold.denominator
                < n_shingles * threshold.numerator
            )
            .select("node", F.lit(True).alias("loner"))
        )

    def _family_members(
        self, clusters: DataFrame, candidates: DataFrame, texts: DataFrame
    ) -> DataFrame:
        roots = clusters.select(
            F.col("component").alias("node"), "component"
        ).distinct()
        members = clusters.unionByName(roots).join(
            candidates.select("node", "key", "centrality"), "node"
        )
        slots = 1 + F.octet_length("text") / _TEXT_BYTES_PER_SLOT
        weight = F.least(slots / self.block_size, F.lit(0.5))
        members = _with_texts(members.withColumnRenamed("component", "group"), texts)
        return materialize(members.withColumn("weight", weight))

    def _screen(self, tile: pa.RecordBatch):
        """Build a comparator that accepts pairs whose sizes and sketches could meet the threshold."""
        sizes = tile["n_shingles"].to_numpy()
        threshold = self.threshold - 1e-9
        sketches = Sketches(tile["sketch"], sizes)

        def may_match(index: int, others: np.ndarray) -> np.ndarray:
            estimate, n_buckets, n_mismatches = sketches.compare(index, others)
            std_error = np.sqrt(max(threshold * (1 - threshold), 0.01) / n_buckets)
            min_difference = np.maximum(
                n_mismatches, np.abs(sizes[others] - sizes[index])
            )
            allowed_difference = (
                (sizes[others] + sizes[index]) * (1 - threshold) / (1 + threshold)
            )
            return (estimate + _STANDARD_ERRORS * std_error >= threshold) & (
                min_difference <= allowed_difference
            )

        return may_match

    def _confirm(self, tile: pa.RecordBatch):
        """Build a comparator that checks exact Jaccard similarity against the threshold in integer arithmetic."""
        width = self.shingle_words
        sets = [
            shingles
            for chunk in pieces([tile])
            for shingles in shingle_sets(chunk["text"], width)
        ]
        # Jaccard(A, B) >= t is equivalent to |A & B| >= t / (1 + t) * (|A| + |B|).
        overlaps = OverlapIndex(sets)
        min_ratio = self._share / (1 + self._share)

        def is_match(index: int, others: np.ndarray) -> np.ndarray:
            size_sums = overlaps.sizes[index] + overlaps.sizes[others]
            return overlaps.reach(
                index,
                others,
                -(-size_sums * min_ratio.numerator // min_ratio.denominator),
            )

        return is_match

    @property
    def _share(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)


def _with_representatives(sketches: DataFrame) -> DataFrame:
    """Add ``deputy``, the representative node for all documents with the same shingle set."""
    representatives = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("node").alias("deputy"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    return join_lookup_table(sketches, representatives, "digest", "left").withColumn(
        "deputy", F.coalesce("deputy", "node")
    )


def _with_group_labels(sketches: DataFrame, components: DataFrame) -> DataFrame:
    """Compute each key's labels and row count (``copies``) from the representatives' ``components``."""
    nodes = sketches.select("key", "n_shingles", F.col("deputy").alias("node"))
    assignments = materialize(
        join_lookup_table(nodes, components, "node", "left")
        .groupBy("key", "n_shingles")
        .agg(
            F.min(F.coalesce("component", "node")).alias("component"),
            F.count("*").alias("copies"),
        )
    )
    min_key = F.min(F.struct(F.isnull("key.doc_id"), "key"))["key"]
    canonical_keys = assignments.groupBy("component").agg(
        min_key.alias("leader"), F.count("*").alias("size")
    )
    joined = join_lookup_table(
        assignments, materialize(canonical_keys.filter("size > 1")), "component", "left"
    )
    canonical_key = F.coalesce("leader", "key")
    labels = canonical_key["doc_id"].alias("component_id"), (
        canonical_key == F.col("key")
    ).alias("kept")
    return materialize(joined.select("key", "n_shingles", *labels, "copies"))


def _with_texts(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    return (
        join_lookup_table(texts, materialize(nodes), "key")
        .drop("key")
        .dropDuplicates(["node"])
    )
