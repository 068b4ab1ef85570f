"""Test that skew-aware operators match their plain equivalents and produce balanced partitions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from loanhouse.operators.graph import connected_components, trace_roots
from loanhouse.operators.joins import (
    KeyedFrame,
    broadcast_if_small,
    fan_out_join,
    lookup_join,
    not_in,
    range_join,
)
from loanhouse.operators.merge import AmbiguousMatchError, latest_per_key, upsert
from loanhouse.operators.running import with_line_numbers, with_running_aggregates
from tests.compare import to_sorted_tuples

pytestmark = pytest.mark.usefixtures("as_if_large")


def make_skewed_rows(num_rows: int, hot_keys: list, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (rng.choice([*hot_keys, rng.randrange(200)]), row_id)
        for row_id in range(num_rows)
    ]


def get_largest_partition_share(df) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(frame, how):
    df = frame("k bigint, n int", *make_skewed_rows(2000, [2, 3, None], 1))
    lookup_df = frame(
        "k bigint, label string",
        (None, "none"),
        *((k, str(k)) for k in range(0, 200, 2)),
    )
    assert to_sorted_tuples(lookup_join(df, lookup_df, "k", how)) == to_sorted_tuples(
        df.join(lookup_df, "k", how)
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_fan_out_join_matches_plain_join(frame, how):
    left = frame("k bigint, a int", *make_skewed_rows(300, [1, 500, None], 1))
    right = frame("k bigint, b int", *make_skewed_rows(300, [1, 7, None], 2))
    assert to_sorted_tuples(fan_out_join(left, right, "k", how)) == to_sorted_tuples(
        left.join(right, "k", how)
    )


def test_hot_key_is_distributed_across_partitions(spark, configure):
    configure({"spark.sql.shuffle.partitions": "32"})
    skewed_df = spark.range(60_000).selectExpr("if(id % 3 = 0, 0, id) AS k", "id")
    lookup_df = spark.range(60_000).selectExpr("id AS k").groupBy("k").count()
    assert get_largest_partition_share(skewed_df.join(lookup_df, "k")) > 0.33
    assert get_largest_partition_share(lookup_join(skewed_df, lookup_df, "k")) < 0.07
    assert (
        get_largest_partition_share(fan_out_join(lookup_df, skewed_df, "k", "left"))
        < 0.07
    )


def test_chained_join_handles_skew_from_previous_join(spark, configure):
    configure({"spark.sql.shuffle.partitions": "32"})
    keys_df = spark.range(60_000).toDF("k")
    skewed_df = spark.range(60_000).selectExpr("if(id % 3 = 0, 0, id) AS k", "id")
    joined_df = (
        KeyedFrame.by(keys_df, "k")
        .fan_out(skewed_df)
        .lookup(keys_df.groupBy("k").count())
        .rows
    )
    assert joined_df.count() == 60_000 and get_largest_partition_share(joined_df) < 0.07


def test_duplicate_rows_are_distributed_across_partitions(spark, configure):
    configure({"spark.sql.shuffle.partitions": "32"})
    duplicates_df = spark.range(0, 60_000, 1, 60).selectExpr(
        "if(id % 3 = 0, 0, id) AS k"
    )
    assert (
        get_largest_partition_share(
            lookup_join(duplicates_df, spark.range(60_000).toDF("k"), "k")
        )
        < 0.12
    )


def test_broadcasts_only_when_estimated_size_is_small(spark):
    def adds_broadcast_hint(df) -> bool:
        return broadcast_if_small(df) is not df

    assert adds_broadcast_hint(spark.range(100))
    assert not adds_broadcast_hint(spark.range(10**9).filter("id < 5"))


@pytest.mark.parametrize("others", [[], [1], [1, None], [None]])
def test_not_in_follows_sql_null_semantics(spark, frame, others):
    df = frame("k bigint", 1, 2, 2, None)
    others = frame("k bigint", *others)
    expected_df = spark.sql(
        "SELECT * FROM {a} WHERE k NOT IN (SELECT k FROM {b})", a=df, b=others
    )
    assert to_sorted_tuples(not_in(df, others, "k")) == to_sorted_tuples(expected_df)


def test_range_join_matches_nested_loop_join(frame):
    bounds = [
        None,
        -float("inf"),
        -5.0,
        0.0,
        0.5,
        1.0,
        2.0,
        7.9,
        8.0,
        2.0**29,
        1e30,
        float("inf"),
    ]
    ranges_df = frame(
        "low double, high double", *((low, high) for low in bounds for high in bounds)
    )
    df = frame("v bigint", None, -9, -5, 0, 1, 2, 7, 8, 9, 2**29, 2**63 - 1)
    expected_df = df.join(ranges_df, F.expr("v BETWEEN low AND high"), "left")
    assert to_sorted_tuples(
        range_join(df, "v", ranges_df, "low", "high", "left")
    ) == to_sorted_tuples(expected_df)


def test_upsert_follows_sql_merge_semantics(frame):
    schema = "v string, id bigint"
    target_df = frame(schema, ("a", 1), ("b", 1), ("kept", 2), ("keyless", None))
    source_df = frame(
        schema, (None, 1), ("new", 3), ("new", 3), ("x", None), ("y", None)
    )
    assert to_sorted_tuples(upsert(target_df, source_df, ["id"])) == [
        *[(None, 1)] * 2,
        ("kept", 2),
        ("keyless", None),
        *[("new", 3)] * 2,
        ("x", None),
        ("y", None),
    ]
    with pytest.raises(AmbiguousMatchError, match="'id': 2"):
        upsert(target_df, frame(schema, ("same", 2), ("same", 2)), ["id"])


def test_small_upsert_batch_filters_target_keys_before_shuffle(
    spark, frame, configure, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "2k"})
    target_df = spark.range(0, 1000, 1, 2).selectExpr("id", "'old' AS v")
    merged_df = upsert(
        target_df,
        frame("id bigint, v string", (5, "new"), (-1, "new"), (None, "new")),
        ["id"],
    )
    merged_df.explain()
    assert "LeftSemi, BuildRight" in capsys.readouterr().out
    expected_existing_rows = [
        (row_id, "new" if row_id == 5 else "old") for row_id in range(1000)
    ]
    assert to_sorted_tuples(merged_df) == [
        (None, "new"),
        (-1, "new"),
        *expected_existing_rows,
    ]


def test_latest_per_key_orders_nulls_first_and_preserves_null_values(frame):
    df = frame(
        "k int, at int, v string",
        (1, None, "a"),
        (1, 2, None),
        (1, 1, "b"),
        (None, None, "c"),
    )
    assert to_sorted_tuples(latest_per_key(df, ["k"], ["at"])) == [
        (None, None, "c"),
        (1, 2, None),
    ]


@pytest.mark.parametrize("keys", [["k"], []])
def test_running_aggregates_match_window_functions(frame, configure, keys):
    configure({"spark.sql.shuffle.partitions": "13"})
    df = frame("k bigint, n int", *make_skewed_rows(1500, [50, None], 3))
    amount = F.when(F.col("n") % 7 == 0, F.hash("n") % 100)
    window = Window.partitionBy(*keys).orderBy(F.desc("n"))
    expected_df = df.select(
        "*",
        F.coalesce(F.sum(amount).over(window), F.lit(0)),
        F.max(amount).over(window),
    )
    actual_df = with_running_aggregates(
        df, keys, [F.desc("n")], sums={"sum": amount}, maxima={"max": amount}
    )
    assert to_sorted_tuples(actual_df) == to_sorted_tuples(expected_df)


def test_running_aggregates_distribute_single_key_across_partitions(spark, configure):
    configure({"spark.sql.shuffle.partitions": "8"})
    df = spark.range(40_000).withColumn("k", F.lit(1))
    assert (
        get_largest_partition_share(
            with_running_aggregates(df, ["k"], ["id"], sums={"sum": F.col("id")})
        )
        < 0.2
    )


def test_line_numbers_are_consecutive_across_partitions(frame):
    values = random.Random(4).sample(range(10_000), 700)
    numbered_df = with_line_numbers(frame("v int", *values), ["v"], "line")
    assert [tuple(row) for row in numbered_df.collect()] == list(
        enumerate(sorted(values), start=1)
    )
    assert get_largest_partition_share(numbered_df) < 0.4


def test_trace_roots_handles_long_chains_high_fan_out_and_cycles(frame):
    parents = {
        0: None,
        **{n: n - 1 for n in range(1, 70)},
        **dict.fromkeys(range(100, 160), 3),
    }
    parents |= {200: 200, 201: 202, 202: 203, 203: 201, 204: 201}
    expected = []
    for node in parents:
        path = [node]
        while parents[path[-1]] is not None and len(path) <= len(parents):
            path.append(parents[path[-1]])
        if len(path) <= len(parents):
            expected.append((node, path[-1], len(path) - 1, sum(path)))
    nodes_df = frame(
        "node bigint, parent bigint, weight bigint",
        *((n, p, n) for n, p in parents.items()),
    )
    assert to_sorted_tuples(trace_roots(nodes_df)) == expected


def test_connected_components_match_in_memory_reference(frame):
    rng = random.Random(5)
    nodes = rng.sample(range(-500, 500), 400)
    edges = list(zip(nodes[:90], nodes[1:90]))
    edges += [(nodes[90], neighbour) for neighbour in nodes[90:200]]
    edges += [tuple(rng.choices(nodes[200:], k=2)) for _ in range(110)]
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        to_sorted_tuples(
            connected_components(frame("a bigint, b bigint", *edges, (1, None)))
        )
        == expected
    )
