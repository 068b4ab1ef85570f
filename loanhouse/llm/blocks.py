"""Corpus-wide aggregation by key, with the totals joined back to each block of the corpus.

The corpus is split into blocks. In each pass, a block sends its distinct keys to the shards that
own them and receives their totals. Keys are pre-aggregated within each block, so hot keys do not
skew the shards, and the blocks themselves are never shuffled.

A block is stored as a few Parquet files in the shared folder, so losing an executor only requires
recomputing part of one pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import partial, reduce
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanhouse.llm import blobs
from loanhouse.llm.arrays import extend, utf8_bytes
from loanhouse.llm.tasks import (
    Batches,
    by_shard,
    argsort_by_shard,
    map_batches,
    group_consecutive_rows,
)
from loanhouse.llm.varints import (
    to_binary_array,
    delta_decode,
    pack,
    delta_encode,
    unpack,
    zigzag_decode,
    zigzag_encode,
)
from loanhouse.operators.sizes import get_shuffle_partitions
from loanhouse.scratch import materialize, working_folder

KEYS_PER_BLOCK = 1 << 20

_MANIFEST_SCHEMA = "block long, files array<string>"
_REQUEST_SCHEMA = (
    "block long, shard int, size long, hashed boolean, keys binary, amounts binary"
)
_RESPONSE_SCHEMA = "block long, shard int, size long, replies binary"
# Integers use byte stream split encoding. Large pages keep high and low bytes apart, which compresses better.
_PARQUET_WRITE_OPTIONS = dict(
    compression="zstd",
    use_dictionary=False,
    data_page_size=1 << 24,
    max_rows_per_page=2 * KEYS_PER_BLOCK,
)


class BlockRequest(NamedTuple):
    """One block's ``keys``, the ``amounts`` columns to sum, and a callback for the responses.

    Keys are 64-bit hashes, or an array of columns of small unsigned integers, which shuffle in fewer bytes.
    ``use`` receives the response for each key and a mask of each key's first occurrence in the block.
    """

    keys: np.ndarray
    amounts: Sequence[np.ndarray]
    use: Callable[[np.ndarray, np.ndarray], Any]


SplitFn = Callable[[Batches], Iterable[tuple[int, list[pa.Table]]]]
RequestFn = Callable[[list[pa.Table]], BlockRequest]
# Computes a shard's response for each received key, from a row of totals per distinct key and each key's row index.
ResponseFn = Callable[[np.ndarray, np.ndarray], np.ndarray]


class BlockStore:
    """Stores blocks in an existing ``folder``. ``split_fn`` yields each block's key count and tables.

    If ``staging_folder`` is given, each block's last table is written there. That folder is no
    longer needed once a pass has replaced the table.
    """

    def __init__(
        self,
        rows: DataFrame,
        folder: str,
        split_fn: SplitFn,
        staging_folder: str | None = None,
    ):
        self._folder = folder = blobs.resolve_url(rows.sparkSession, folder)
        last_folder = (
            blobs.resolve_url(rows.sparkSession, staging_folder)
            if staging_folder
            else folder
        )

        def write_blocks(batches: Batches):
            for block_index, (key_count, (*tables, last_table)) in enumerate(
                split_fn(batches)
            ):
                files = [
                    _write(folder, block_index, *indexed_table)
                    for indexed_table in enumerate(tables)
                ]
                yield [
                    [*files, _write(last_folder, block_index, len(files), last_table)]
                ], [key_count]

        manifest_df = map_batches(rows, write_blocks, "files array<string>, keys long")
        self._listed = materialize(
            manifest_df.withColumn("block", F.monotonically_increasing_id())
        )
        self._partitions = get_shuffle_partitions(rows.sparkSession)
        total_keys = self._listed.agg(F.sum("keys")).first()[0] or 0
        self.shards = self._partitions * max(
            1, round(total_keys / KEYS_PER_BLOCK / self._partitions)
        )

    def answer(
        self, request_fn: RequestFn, response_fn: ResponseFn, schema: str
    ) -> DataFrame:
        """Run a pass whose request callbacks return lists of columns matching ``schema``."""
        return self._receive(
            request_fn,
            self._replies(request_fn, response_fn),
            lambda entry, result: result,
            schema,
        )

    def extend(
        self,
        request_fn: RequestFn,
        response_fn: ResponseFn,
        *,
        replace_last: bool = False,
    ) -> list[int]:
        """Run a pass whose request callbacks return a new table for the block and counters to sum."""
        folder = self._folder
        spark = self._listed.sparkSession

        def append_table(entry: dict, result: tuple[pa.Table, list[int]]):
            retained_files = entry["files"][:-1] if replace_last else entry["files"]
            new_file = _write(folder, entry["block"], len(retained_files), result[0])
            return [entry["block"]], [[*retained_files, new_file]], [result[1]]

        # Persist the responses so the larger key shuffle can be released before the new tables are written.
        with working_folder(spark, "replies") as responses_folder:
            self._replies(request_fn, response_fn).write.parquet(
                responses_folder, mode="append"
            )
            responses_df = spark.read.schema(_RESPONSE_SCHEMA).parquet(responses_folder)
            self._listed = materialize(
                self._receive(
                    request_fn,
                    responses_df,
                    append_table,
                    f"{_MANIFEST_SCHEMA}, numbers array<long>",
                )
            )
        totals_df = (
            self._listed.select(F.posexplode("numbers")).groupBy("pos").sum("col")
        )
        return [total for _, total in sorted(totals_df.collect())]

    def _replies(self, request_fn: RequestFn, response_fn: ResponseFn) -> DataFrame:
        num_shards = self.shards

        def build_requests(batches: Batches):
            for entry in (row for batch in batches for row in batch.to_pylist()):
                request = request_fn(list(map(_read_parquet, entry["files"])))
                hashes, codes, is_first = _factorize_keys(request.keys)
                order = _shuffle_order(num_shards, hashes, request.keys, is_first)
                shard_ids, sizes = np.unique(
                    hashes[order] % num_shards, return_counts=True
                )
                keys = request.keys.take(np.flatnonzero(is_first)[order], axis=-1)
                sums = _sum_by_code(codes, len(hashes), request.amounts).take(
                    order, axis=1
                )
                yield (
                    np.full(len(sizes), entry["block"]),
                    shard_ids.astype(np.int32),
                    sizes,
                    *_pack_keys(_to_shard_local_keys(num_shards, keys), sizes),
                    pack(zigzag_encode(sums), sizes),
                )

        def aggregate_shards(batches: Batches):
            for requests in group_consecutive_rows(batches, "shard"):
                sizes = requests["size"].to_numpy()
                hashes, codes, _ = _factorize_keys(_unpack_keys(requests))
                totals = _sum_by_code(
                    codes,
                    len(hashes),
                    zigzag_decode(unpack(requests["amounts"], sizes)),
                )
                responses = response_fn(totals.T, codes).reshape(len(codes), -1)
                yield requests["block"], requests["shard"], sizes, pack(
                    zigzag_encode(responses.T), sizes
                )

        blocks_df = self._listed.select("block", "files").repartitionByRange(
            self._partitions, "block"
        )
        # Sort each shard's requests so that a retried task produces the same responses.
        return map_batches(
            by_shard(map_batches(blocks_df, build_requests, _REQUEST_SCHEMA), "block"),
            aggregate_shards,
            _RESPONSE_SCHEMA,
        )

    def _receive(
        self,
        request_fn: RequestFn,
        responses_df: DataFrame,
        finalize_fn: Callable[..., Sequence],
        schema: str,
    ) -> DataFrame:
        num_shards = self.shards

        def bind_callback(
            entry: dict, response_rows: pa.RecordBatch
        ) -> Callable[[], Any]:
            """Bind the block's ``use`` callback to its responses, so the keys are freed before it runs."""
            request = request_fn(list(map(_read_parquet, entry["files"])))
            hashes, codes, is_first = _factorize_keys(request.keys)
            inverse_order = np.empty(len(hashes), np.int64)
            inverse_order[
                _shuffle_order(num_shards, hashes, request.keys, is_first)
            ] = np.arange(len(hashes))
            responses = _unpack_responses(response_rows).take(
                inverse_order.take(codes), axis=1
            )
            return partial(request.use, responses.T, is_first)

        def apply_responses(batches: Batches):
            for block_rows in group_consecutive_rows(batches, "block"):
                (entry,) = block_rows[:1].to_pylist()
                yield finalize_fn(entry, bind_callback(entry, block_rows[1:])())

        blocks_df = self._listed.select("block", "files")
        combined_df = responses_df.unionByName(blocks_df, allowMissingColumns=True)
        partitioned_df = combined_df.repartition(self._partitions, "block")
        manifest_first_df = partitioned_df.sortWithinPartitions(
            "block", F.asc_nulls_first("shard")
        )
        return map_batches(manifest_first_df, apply_responses, schema)


def first_occurrence_mask(codes: np.ndarray) -> np.ndarray:
    """Return a mask of each code's first occurrence. ``codes`` must be numbered in order of first appearance."""
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


def _factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct hashes in order of appearance, each key's index into them, and `first_occurrence_mask`."""
    hashes = (
        keys if keys.ndim == 1 else keys[0] + reduce(extend, keys[1:], np.uint64(0))
    )
    # Unlike Arrow's dictionary encoding, this sizes its hash table once instead of rehashing as it grows.
    codes, distinct_hashes = pd.factorize(hashes)
    return distinct_hashes, codes, first_occurrence_mask(codes)


def _shuffle_order(
    num_shards: int, hashes: np.ndarray, keys: np.ndarray, is_first: np.ndarray
) -> np.ndarray:
    """Return the indices that sort the distinct keys by shard, then by first column for composite keys."""
    if keys.ndim == 1:
        return argsort_by_shard(num_shards, hashes)
    # Sorting with the index in the low bits is several times faster than a stable argsort.
    index_bits = len(hashes).bit_length()
    indexed_keys = np.compress(is_first, keys[0]) << index_bits | np.arange(
        len(hashes), dtype=np.uint64
    )
    order = (np.sort(indexed_keys) & (1 << index_bits) - 1).view(np.int64)
    return order.take(argsort_by_shard(num_shards, hashes.take(order)))


def _to_shard_local_keys(num_shards: int, keys: np.ndarray) -> np.ndarray:
    """Strip the part of each key implied by its shard, so encoded keys do not grow with the shard count.

    A key's hash is its first column plus the hash of the other columns. Where those are equal, first
    columns within a shard have the same remainder modulo ``num_shards``, so the quotient identifies them.
    """
    return keys if keys.ndim == 1 else np.vstack([keys[0] // num_shards, keys[1:]])


def _pack_keys(keys: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    if keys.ndim == 1:
        return np.full(len(sizes), True), to_binary_array(keys, 8 * sizes)
    return np.full(len(sizes), False), pack(
        np.vstack([delta_encode(keys[0], sizes), keys[1:]]), sizes
    )


def _unpack_keys(batch: pa.RecordBatch) -> np.ndarray:
    if batch["hashed"][0].as_py():
        return utf8_bytes(batch["keys"])[0].view(np.uint64)
    sizes = batch["size"].to_numpy()
    keys = unpack(batch["keys"], sizes)
    keys[0] = delta_decode(keys[0], sizes)
    return keys


def _unpack_responses(batch: pa.RecordBatch) -> np.ndarray:
    if not len(batch):
        return np.empty((1, 0), np.int64)
    return zigzag_decode(unpack(batch["replies"], batch["size"].to_numpy()))


def _sum_by_code(
    codes: np.ndarray, count: int, amounts: Sequence[np.ndarray]
) -> np.ndarray:
    sums = np.zeros((len(amounts), count), np.int64)
    for total, amount in zip(sums, amounts):
        np.add.at(total, codes, amount.astype(np.int64))
    return sums


def _write(folder: str, block_id: int, number: int, table: pa.Table) -> str:
    url = f"{folder}/{blobs.attempt_file_name(block_id, f'-{number}.parquet')}"
    encodings = {
        field.name: "BYTE_STREAM_SPLIT"
        for field in table.schema
        if pa.types.is_integer(field.type)
    }
    with blobs.create(url) as out:
        pq.write_table(
            table,
            out,
            max(len(table), 1),
            column_encoding=encodings,
            **_PARQUET_WRITE_OPTIONS,
        )
    return url


def _read_parquet(url: str) -> pa.Table:
    with blobs.open_for_reading(url) as file:
        return pq.ParquetFile(file).read(use_threads=False)
