"""Run NumPy and Arrow code inside Spark tasks, on chunks of bounded size."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanhouse.llm.arrays import lengths_to_offsets
from loanhouse.operators.sizes import get_shuffle_partitions
from loanhouse.scratch import new_scratch_path
from loanhouse.sources.files import Location

Batches = Iterator[pa.RecordBatch]

# Small enough that the arrays derived from a chunk fit in the CPU cache.
PIECE_BYTES = 1 << 19
# Per-row overhead added to the text size, so that chunks of empty texts are also bounded.
_ROW_BYTES = 256

_shipped_to = weakref.WeakSet()
_shipping_lock = threading.Lock()

# Python worker state: values cached across tasks, and the keys used by the current task.
_worker_cache: dict[Hashable, Any] = {}
_used_cache_keys: set[Hashable] = set()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema_ddl: str
) -> DataFrame:
    """Apply ``func`` to each partition. It must yield sequences of columns (arrays or lists) matching ``schema_ddl``."""
    ship_library(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batch for batch in batches if batch.num_rows):
            if len(columns) and len(columns[0]):
                yield pa.record_batch(list(columns), schema=arrow_schema)
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def get_or_build_cached(key: Hashable, build: Callable[[], Any]) -> Any:
    """Return the worker's cached value for ``key``, calling ``build`` on a miss.

    The entry is evicted when a task on this worker finishes without using it.
    """
    _used_cache_keys.add(key)
    if key not in _worker_cache:
        _worker_cache[key] = build()
    return _worker_cache[key]


def pieces(
    batches: Batches, max_bytes: int = PIECE_BYTES, column: str = "text"
) -> Batches:
    """Split batches into chunks of up to ``max_bytes`` of text. An oversized row gets its own chunk."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).to_numpy() + _ROW_BYTES
        for start, end in split_by_size(lengths, max_bytes):
            yield batch.slice(start, end - start)


def split_by_size(lengths: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges whose ``lengths`` sum to at most ``max_size``, or that hold one item."""
    cumulative, start = np.cumsum(lengths), 0
    while start < len(cumulative):
        end = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative, cumulative[start] - lengths[start] + max_size, "right"
                )
            ),
        )
        yield start, end
        start = end


def coalesce_batches(batches: Batches, min_rows: int) -> Batches:
    """Concatenate consecutive batches so that all but the last have at least ``min_rows`` rows."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def group_consecutive_rows(batches: Batches, *keys: str) -> Batches:
    """Yield one batch per run of rows with equal ``keys``. Key columns must be numeric and non-null."""
    buffer, current_key = [], None
    for batch in batches:
        values = np.column_stack([batch[key].to_numpy() for key in keys])
        boundaries = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(values)]):
            key = values[start].tolist()
            if buffer and key != current_key:
                yield pa.concat_batches(buffer)
                buffer = []
            buffer.append(batch.slice(start, end - start))
            current_key = key
    if buffer:
        yield pa.concat_batches(buffer)


def pack_by_shard(
    n_shards: int, hashes: np.ndarray, *values: np.ndarray
) -> list[pa.Array]:
    """Pack ``hashes`` and their ``values`` into one row of list columns per non-empty shard.

    Shuffling packed rows is much cheaper than shuffling one row per hash.
    """
    order = argsort_by_shard(n_shards, hashes)
    shard_ids, sizes = np.unique(hashes[order] % n_shards, return_counts=True)

    def pack_column(column: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(
            lengths_to_offsets(sizes) * column[:1].size, column[order].ravel()
        )

    return [
        pa.array(shard_ids.astype(np.int32)),
        *map(pack_column, (hashes.view(np.int64), *values)),
    ]


def argsort_by_shard(n_shards: int, hashes: np.ndarray) -> np.ndarray:
    """Return the indices that sort ``hashes`` by shard, in the order used by `pack_by_shard`."""
    return np.argsort(
        (hashes % n_shards).astype(np.min_scalar_type(n_shards)), kind="stable"
    )


def by_shard(cells: DataFrame, *order: str) -> DataFrame:
    """Distribute shards evenly across partitions and sort each partition by ``shard``, then ``order``."""
    partitioned = cells.repartitionById(
        get_shuffle_partitions(cells.sparkSession), F.col("shard")
    )
    return partitioned.sortWithinPartitions("shard", *order)


def ship_library(spark: SparkSession) -> None:
    """Make this library importable in the executors' Python workers, even if not installed there."""
    context = spark.sparkContext
    with _shipping_lock:
        if context in _shipped_to:
            return
        package = Path(__file__).parents[1]
        zip_buffer = io.BytesIO()
        # If the library was imported from an archive, --py-files has already distributed it.
        if package.is_dir():
            with zipfile.ZipFile(zip_buffer, "w") as archive:
                for source in package.rglob("*.py"):
                    archive.writestr(
                        source.relative_to(package.parent).as_posix(),
                        source.read_bytes(),
                    )
            target = Location(spark, new_scratch_path(spark, "code") + ".zip")
            stream = target.file_system.create(target.path, False)
            try:
                stream.write(zip_buffer.getvalue())
            finally:
                stream.close()
            target.file_system.deleteOnExit(target.path)
            context.addPyFile(target.url)
        _shipped_to.add(context)


def _release_memory() -> None:
    """Evict unused cache entries and release unused Arrow memory.

    Workers are reused across tasks and would otherwise retain the peak memory of all operators at once.
    """
    for key in _worker_cache.keys() - _used_cache_keys:
        del _worker_cache[key]
    _used_cache_keys.clear()
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
