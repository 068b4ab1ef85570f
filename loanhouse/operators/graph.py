"""Graph algorithms that traverse paths of any length in a logarithmic number of iterations.

Each iteration is materialized to shared storage, so losing an executor costs at most one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanhouse.operators.joins import lookup_join
from loanhouse.scratch import materialize


def trace_roots(nodes_df: DataFrame) -> DataFrame:
    """Resolve each ``node`` to its ``root`` (the node with a null ``parent``) by pointer jumping.

    Nodes must be unique, every parent must be a node, and ``weight`` must not be null. Returns
    ``node``, ``root``, the number of ``steps`` between them, and the total path ``weight``
    including both endpoints. Nodes in or leading into a cycle have no root and are excluded.
    """
    # A path covers `steps` + 1 nodes, from `node` to `root`; `parent` is the next node to append.
    paths_df = materialize(
        nodes_df.select(
            "node",
            "parent",
            F.col("node").alias("root"),
            F.lit(0).cast("long").alias("steps"),
            "weight",
        )
    )
    is_unresolved = F.col("parent").isNotNull()
    resolved_df = paths_df.filter(~is_unresolved)
    unresolved_count = paths_df.filter(is_unresolved).count()
    previous_count = None
    # Each iteration doubles every unresolved path. If any can reach a root, the closest one does,
    # so an iteration that resolves nothing means all remaining paths lead into cycles.
    while unresolved_count not in (0, previous_count):
        unresolved_df = paths_df.filter(is_unresolved)
        parent_paths_df = unresolved_df.unionByName(resolved_df).select(
            F.col("node").alias("parent"),
            F.struct("parent", "root", "steps", "weight").alias("onward"),
        )
        paths_df = materialize(
            lookup_join(unresolved_df, parent_paths_df, "parent").select(
                "node",
                "onward.parent",
                "onward.root",
                (F.col("steps") + F.col("onward.steps") + 1).alias("steps"),
                (F.col("weight") + F.col("onward.weight")).alias("weight"),
            )
        )
        resolved_df = resolved_df.unionByName(paths_df.filter(~is_unresolved))
        unresolved_count, previous_count = (
            paths_df.filter(is_unresolved).count(),
            unresolved_count,
        )
    return resolved_df.drop("parent")


def connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Label each node of the undirected edges ``(a, b)`` with the smallest node in its component.

    Returns ``node`` and ``component``, omitting the smallest node of each component. Uses the
    alternating star algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), in which the edge count never exceeds that of the input.
    """
    edges_df = materialize(
        input_edges_df.filter(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .distinct()
    )
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)))
    return edges_df.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour, if that is smaller than the node."""
    min_neighbours_df = edges_df.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("smallest")
    )
    joined_df = lookup_join(edges_df, min_neighbours_df, "low", "left")
    return joined_df.select("high", F.coalesce("smallest", "low").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours_df = edges_df.groupBy("high").agg(F.min("low").alias("smallest"))
    source_node = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined_df = lookup_join(edges_df, min_neighbours_df, "high")
    return joined_df.select(
        source_node.alias("high"), F.col("smallest").alias("low")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("high", "low")).alias("end", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.count("*").alias("edges"), F.min("end").alias("end")
    )
    return degrees_df.filter((F.col("end") == 0) & (F.col("edges") > 1)).isEmpty()
