"""Find the connected members of each group without enumerating all pairs.

Each task compares a tile of bounded size. It skips pairs that are already connected and emits at
most one edge per member. Most groups fit in one tile. Larger groups take two passes:

1. The group is hash-partitioned into blocks, and its most central member, the pivot, is replicated
   to each. Members connected to the pivot are marked ``settled``. In a group of near-duplicates,
   this covers almost all members at linear cost.
2. Unsettled members are compared with every other member, two blocks per tile, so no edge is missed.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanhouse.llm.frames import join_lookup_table
from loanhouse.llm.tasks import Batches, map_batches, group_consecutive_rows
from loanhouse.operators.sizes import get_shuffle_partitions
from loanhouse.scratch import materialize

# Builds a tile's comparator, which maps one member's index and an array of other indices to a match mask.
ComparatorFactory = Callable[[pa.RecordBatch], Callable[[int, np.ndarray], np.ndarray]]

_LINKS_PER_BATCH = 10_000


def build_group_edges(
    members: DataFrame, make_comparator: ComparatorFactory
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all matching pairs within each group.

    ``members`` must be materialized and contain ``group``, ``node``, ``centrality``, ``weight`` (the
    fraction of a block that a member occupies), and any columns the comparator needs.
    """
    large_groups = materialize(
        members.groupBy("group")
        .agg(
            F.ceil(F.sum("weight")).alias("blocks"),
            F.max_by("node", "centrality").alias("pivot"),
        )
        .filter("blocks > 1")
    )
    is_pivot = F.col("node").eqNullSafe(F.col("pivot"))
    n_blocks = F.coalesce("blocks", F.lit(1))
    block_ids = F.when(is_pivot, F.sequence(F.lit(0), n_blocks - 1)).otherwise(
        F.array(_hash_bucket(n_blocks))
    )
    tiled = join_lookup_table(members, large_groups, "group", "left").select(
        *members.columns, is_pivot.alias("settled"), F.explode(block_ids).alias("tile")
    )
    edges = materialize(_link_tiles(tiled, make_comparator))
    if not large_groups.isEmpty():
        settled = materialize(
            edges.filter("settled").select("group", "node", "settled").distinct()
        )
        large_group_members = join_lookup_table(
            join_lookup_table(members, large_groups, "group", "left_semi"),
            settled,
            ["group", "node"],
            "left",
        )
        edges = edges.unionByName(
            _link_tiles(
                _assign_tiles(large_group_members.fillna({"settled": False})),
                make_comparator,
            )
        )
    return edges.select(F.col("node").alias("a"), F.col("least").alias("b"))


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Replicate members to one ``tile`` per pair of blocks, skipping pairs where both blocks are settled."""

    def count_blocks(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, F.col("weight")).otherwise(0)))

    settled = F.col("settled")
    n_unsettled_blocks = F.col("loose")
    n_blocks = F.col("blocks")
    block_counts = materialize(
        members.groupBy("group")
        .agg(
            count_blocks(~settled).alias("loose"),
            (count_blocks(~settled) + count_blocks(settled)).alias("blocks"),
        )
        .filter(n_unsettled_blocks > 0)
    )
    block_id = F.when(
        settled, n_unsettled_blocks + _hash_bucket(n_blocks - n_unsettled_blocks)
    ).otherwise(_hash_bucket(n_unsettled_blocks))
    other_block_ids = F.sequence(
        F.lit(0), F.when(settled, n_unsettled_blocks).otherwise(n_blocks) - 1
    )
    tile_id = F.least("own", "other") * n_blocks + F.greatest("own", "other")
    return (
        join_lookup_table(members, block_counts, "group")
        .withColumns({"own": block_id, "other": F.explode(other_block_ids)})
        .filter((F.col("own") != F.col("other")) | (n_blocks == 1))
        .select(*members.columns, tile_id.alias("tile"))
    )


def _hash_bucket(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), n_blocks)


def _link_tiles(tiled: DataFrame, make_comparator: ComparatorFactory) -> DataFrame:
    """Map each settled or linked member to the smallest node (``least``) of its component within the tile."""

    def find_edges(tile: pa.RecordBatch) -> np.ndarray:
        nodes = tile["node"].to_numpy()
        settled = tile["settled"].to_numpy(zero_copy_only=False)
        labels = _label_components(make_comparator(tile), settled)
        min_nodes = np.full(labels.max() + 1, nodes.max())
        np.minimum.at(min_nodes, labels, nodes)
        edges = np.stack(
            [tile["group"].to_numpy(), nodes, min_nodes[labels], labels == 0]
        )
        return edges[:, (labels == 0) | (nodes != min_nodes[labels])]

    def process_partition(batches: Batches):
        buffer, n_rows = [], 0
        for edges in map(find_edges, group_consecutive_rows(batches, "group", "tile")):
            buffer.append(edges)
            n_rows += edges.shape[1] + 1
            if n_rows >= _LINKS_PER_BATCH:
                yield to_columns(buffer)
                buffer, n_rows = [], 0
        if buffer:
            yield to_columns(buffer)

    def to_columns(buffer: list[np.ndarray]) -> list[np.ndarray]:
        *id_columns, settled = np.hstack(buffer)
        return [*id_columns, settled.astype(bool)]

    partitioned = tiled.repartition(
        get_shuffle_partitions(tiled.sparkSession), "group", "tile"
    )
    sorted_members = partitioned.sortWithinPartitions(
        "group", "tile", F.desc("centrality")
    )
    return map_batches(
        sorted_members,
        process_partition,
        "group long, node long, least long, settled boolean",
    )


def _label_components(
    comparator: Callable[[int, np.ndarray], np.ndarray], settled: np.ndarray
) -> np.ndarray:
    """Label connected components. All ``settled`` members, and any connected to them, get label 0."""
    labels = np.zeros(len(settled), np.int64)
    label = 0
    frontier = np.flatnonzero(settled)[::-1].tolist()
    unvisited = np.flatnonzero(~settled)
    while len(unvisited):
        if frontier:
            reached = comparator(frontier.pop(), unvisited)
        else:
            reached = np.arange(len(unvisited)) == 0
            label = label + 1
        labels[unvisited[reached]] = label
        frontier += unvisited[reached].tolist()
        unvisited = unvisited[~reached]
    return labels
