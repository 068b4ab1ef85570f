import tracemalloc
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loanhouse.llm import blocks
from loanhouse.llm.arrays import mix
from loanhouse.llm.blocks import BlockStore, BlockRequest


@pytest.fixture
def count_in_blocks(tmp_path, monkeypatch):
    """Provide a function that returns each row with its occurrence count, plus the shuffled key bytes."""
    by_shard_spy = Mock(wraps=blocks.by_shard)
    monkeypatch.setattr(blocks, "by_shard", by_shard_spy)

    def to_blocks(batches):
        return ((len(batch), [pa.table(batch)]) for batch in batches)

    def build_request(tables):
        columns = np.stack([column.to_numpy() for column in tables[0].columns])
        ones = np.ones_like(columns[0])
        return BlockRequest(
            columns.view(np.uint64), [ones], lambda totals, _: (*columns, totals[:, 0])
        )

    def count_occurrences(df, shards: int) -> tuple[list[tuple], int]:
        store = BlockStore(df, str(tmp_path), to_blocks)
        store.shards = shards
        counts_df = store.answer(
            build_request,
            lambda totals, idx: totals[idx],
            f"{df.schema.toDDL()}, total long",
        )
        key_bytes = (
            by_shard_spy.call_args.args[0].agg(F.sum(F.length("keys"))).first()[0]
        )
        return sorted(map(tuple, counts_df.collect())), key_bytes

    return count_occurrences


def test_shuffled_key_bytes_do_not_grow_with_shard_count(spark, count_in_blocks):
    df = spark.range(20_000, numPartitions=2).selectExpr(
        "pmod(hash(id), 100000L) AS a", "id % 100 AS b"
    )
    (base_counts, base_bytes), (scaled_counts, scaled_bytes) = (
        count_in_blocks(df, shards) for shards in (2, 200)
    )
    assert base_counts == scaled_counts
    assert scaled_bytes <= 1.02 * base_bytes


@pytest.mark.parametrize("width, shards", [(1, 7), (2, 1), (3, 12)])
def test_counts_adjacent_and_hot_keys_separately(spark, count_in_blocks, width, shards):
    columns = [
        f"if(id % 5 = 0, 0, id % {modulus}) AS of_{modulus}"
        for modulus in (31, 3, 2)[:width]
    ]
    df = spark.range(1000, numPartitions=3).selectExpr(*columns)
    totals = Counter(map(tuple, df.collect()))
    assert count_in_blocks(df, shards)[0] == sorted(
        (*key, totals[key]) for key in totals.elements()
    )


@pytest.mark.parametrize(
    "keys", [[], [0], [(1 << 64) - 1, 0, 1 << 63, (1 << 64) - 2, 0, (1 << 64) - 1]]
)
def test_factorizes_keys_in_order_of_first_appearance(keys):
    hashes, codes, is_first = blocks._factorize_keys(np.array(keys, np.uint64))
    assert (
        hashes.tolist() == list(dict.fromkeys(keys)) and hashes[codes].tolist() == keys
    )
    assert is_first.tolist() == [key not in keys[:i] for i, key in enumerate(keys)]


def test_factorize_memory_grows_slowly_with_key_cardinality():
    def measure_allocated_bytes(cardinality: int) -> int:
        keys = mix(np.arange(600_000, dtype=np.uint64) % cardinality)
        pool = pa.default_memory_pool()
        bytes_before = pool.total_bytes_allocated()
        tracemalloc.start()
        try:
            blocks._factorize_keys(keys)
            return (
                tracemalloc.get_traced_memory()[1]
                + pool.total_bytes_allocated()
                - bytes_before
            )
        finally:
            tracemalloc.stop()

    assert measure_allocated_bytes(500_000) < 1.5 * measure_allocated_bytes(100_000)
