"""Store a corpus as token ids in shard files that can be read, counted and searched in place.

A shard contains whole documents, each followed by an end token id. Its file has three sections:

1. the bit planes of the token ids' wavelet matrix (see `wavelet`);
2. one Zstandard frame of little-endian 64-bit integers: the bit plane directory, followed by the
   document ids, their null flags and the per-document token counts;
3. a footer: the level count, the document count, the size of section 2 in bytes, and the magic bytes.

A Parquet manifest lists the shards in order, each with its starting token offset.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanhouse.llm import blobs
from loanhouse.llm.arrays import lengths_to_offsets
from loanhouse.llm.encoder import Tokenizer
from loanhouse.llm.frames import document_id, sanitize_text
from loanhouse.llm.tasks import PIECE_BYTES, Batches, map_batches, pieces, split_by_size
from loanhouse.llm.wavelet import WaveletMatrix, write_planes
from loanhouse.operators.running import with_running_aggregates
from loanhouse.operators.sizes import get_shuffle_partitions
from loanhouse.scratch import materialize, scratch_scope

_MAGIC = b"WAVELET1"
_FOOTER = struct.Struct("<3q8s")
_MANIFEST_SCHEMA = "file string, n_documents long, n_tokens long"
_TOKENS_PER_BATCH = 1 << 20


def write_shard(
    out: BinaryIO, doc_ids: pa.Array, lengths: np.ndarray, token_ids: np.ndarray
) -> None:
    directory = write_planes(token_ids, out)
    is_null = doc_ids.is_null().to_numpy(zero_copy_only=False)
    metadata = np.concatenate(
        [directory.ravel(), doc_ids.fill_null(0).to_numpy(), is_null, lengths]
    )
    metadata_size = out.write(
        zstandard.ZstdCompressor(write_checksum=True).compress(metadata.astype("<i8"))
    )
    out.write(_FOOTER.pack(directory.shape[1], len(doc_ids), metadata_size, _MAGIC))


class Shard:
    """An open shard file, exposing its ``doc_ids``, document boundary ``offsets`` and ``tokens``."""

    def __init__(self, file: pa.NativeFile):
        footer_start = file.size() - _FOOTER.size
        n_levels, n_documents, metadata_size, magic = _FOOTER.unpack(
            file.read_at(_FOOTER.size, footer_start)
        )
        if magic != _MAGIC:
            raise ValueError("This is not a whole token shard")
        metadata = np.frombuffer(
            zstandard.decompress(
                file.read_at(metadata_size, footer_start - metadata_size)
            ),
            "<i8",
        )
        doc_ids, is_null, lengths = metadata[-3 * n_documents :].reshape(3, -1)
        self.doc_ids = pa.array(doc_ids, mask=is_null.astype(bool))
        self.offsets = lengths_to_offsets(lengths)
        directory = metadata[: -3 * n_documents].reshape(2, n_levels, -1)
        self.tokens = WaveletMatrix(file.read_at, int(self.offsets[-1]), directory)

    def documents_at(self, positions: np.ndarray) -> pa.Array:
        return self.doc_ids.take(np.searchsorted(self.offsets, positions, "right") - 1)


class TokenShards:
    """Reads and writes the shards in ``folder``. Positions are token offsets from the start of the corpus."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = blobs.resolve_url(spark, folder)

    def write(
        self,
        docs: DataFrame,
        tokenizer: Tokenizer,
        *,
        end_id: int = 0,
        order: Column | None = None,
        shard_tokens: int = 1 << 24,
    ) -> TokenShards:
        """Encode ``docs`` and write them sorted by ascending ``order``, which defaults to ``doc_id``.

        Documents are range-partitioned, and each task closes a shard once it reaches ``shard_tokens``.
        The manifest is written last, so a folder without one is incomplete.

        All rows are written, including duplicates. Null ids sort last, and ties are broken by a hash of
        the id and text. A null or empty text is stored as just ``end_id``, and a long text enlarges its
        shard. Empty input produces no shards. Other columns are not stored.
        """
        folder = self.folder
        blobs.create_output_folder(self.spark, folder)
        sort_key = F.col("doc_id") if order is None else order
        texts = docs.select(
            sort_key.alias("rank"), document_id(), sanitize_text().alias("text")
        )
        sort_columns = [F.asc_nulls_last("rank"), F.xxhash64("doc_id", "text")]
        # Include the source partition id so that identical rows, whose order is irrelevant, can span ranges.
        sorted_docs = (
            texts.withColumn("origin", F.spark_partition_id())
            .repartitionByRange(
                get_shuffle_partitions(self.spark), *sort_columns, "origin"
            )
            .sortWithinPartitions(*sort_columns)
        )

        def write_partition(batches: Batches):
            shard_data = _filled(batches, tokenizer, end_id, shard_tokens)
            for shard_index, (doc_ids, lengths, token_ids) in enumerate(shard_data):
                name = blobs.attempt_file_name(shard_index, ".wavelet")
                with blobs.create(f"{folder}/{name}") as out:
                    write_shard(out, doc_ids, lengths, token_ids)
                yield [name], [len(doc_ids)], [len(token_ids)]

        with scratch_scope():
            shards = materialize(
                map_batches(
                    sorted_docs.select("doc_id", "text"),
                    write_partition,
                    _MANIFEST_SCHEMA,
                )
            )
            with_offsets = with_running_aggregates(
                shards, [], ["file"], sums={"end": F.col("n_tokens")}
            )
            start = F.col("end") - F.col("n_tokens")
            with_offsets.withColumn("start", start).hint("rebalance").write.parquet(
                f"{folder}/manifest"
            )
        return self

    def manifest(self) -> DataFrame:
        return self.spark.read.schema(
            f"{_MANIFEST_SCHEMA}, start long, end long"
        ).parquet(f"{self.folder}/manifest")

    def documents(self) -> DataFrame:
        """Return each document's ``start``, ``n_tokens`` and token ``ids`` (packed as little-endian uint32)."""

        def read_shard(shard: Shard, shard_start: int):
            token_ids = shard.tokens.decode()
            lengths = np.diff(shard.offsets)
            for start, end in split_by_size(lengths, _TOKENS_PER_BATCH):
                offsets = shard.offsets[start : end + 1]
                data = pa.py_buffer(token_ids[offsets[0] : offsets[-1]].astype("<u4"))
                byte_offsets = pa.py_buffer(4 * (offsets - offsets[0]).astype(np.int32))
                packed = pa.Array.from_buffers(
                    pa.binary(), end - start, [None, byte_offsets, data]
                )
                yield shard.doc_ids[start:end], shard_start + offsets[:-1], lengths[
                    start:end
                ], packed

        return self._visit(
            self.manifest(),
            read_shard,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def between(self, start: int, stop: int) -> DataFrame:
        """Return the ``token`` and ``doc_id`` at each ``position`` in ``[start, stop)``, reading only overlapping shards."""

        def read_shard(shard: Shard, shard_start: int):
            local_stop = min(stop - shard_start, shard.tokens.length)
            for batch_start in range(
                max(start - shard_start, 0), local_stop, _TOKENS_PER_BATCH
            ):
                positions = np.arange(
                    batch_start, min(batch_start + _TOKENS_PER_BATCH, local_stop)
                )
                yield shard_start + positions, shard.tokens.access(
                    positions
                ), shard.documents_at(positions)

        overlapping_shards = self.manifest().filter(
            (F.col("start") < stop) & (F.col("end") > start)
        )
        return self._visit(
            overlapping_shards, read_shard, "position long, token long, doc_id long"
        )

    def count(self, tokens: Iterable[int]) -> DataFrame:
        """Count the ``occurrences`` of each ``token``, using two rank queries per bit plane in each shard."""
        tokens = sorted(set(tokens))

        def read_shard(shard: Shard, shard_start: int):
            yield tokens, [shard.tokens.count(token) for token in tokens]

        counts = self._visit(
            self.manifest(), read_shard, "token long, occurrences long"
        )
        return counts.groupBy("token").agg(F.sum("occurrences").alias("occurrences"))

    def occurrences(self, token: int) -> DataFrame:
        """Return the ``position`` and ``doc_id`` of every occurrence of ``token``."""

        def read_shard(shard: Shard, shard_start: int):
            positions = shard.tokens.occurrences(token)
            yield shard_start + positions, shard.documents_at(positions)

        return self._visit(self.manifest(), read_shard, "position long, doc_id long")

    def _visit(
        self,
        shards: DataFrame,
        read_shard: Callable[[Shard, int], Iterable[Sequence]],
        schema_ddl: str,
    ) -> DataFrame:
        folder = self.folder

        def read_partition(batches: Batches):
            for batch in batches:
                for entry in batch.to_pylist():
                    with blobs.open_for_reading(f"{folder}/{entry['file']}") as file:
                        yield from read_shard(Shard(file), entry["start"])

        partitioned = shards.select("file", "start").repartitionByRange(
            get_shuffle_partitions(self.spark), "file"
        )
        return map_batches(partitioned, read_partition, schema_ddl)


def _filled(
    batches: Batches, tokenizer: Tokenizer, end_id: int, shard_tokens: int
) -> Iterator[tuple]:
    """Tokenize ``batches`` and yield the document ids, document lengths and token ids of each shard."""
    buffer, n_tokens = [], 0

    def flush() -> tuple:
        doc_ids, lengths, token_ids = zip(*buffer)
        buffer.clear()
        return (
            pa.concat_arrays(doc_ids),
            np.concatenate(lengths),
            np.concatenate(token_ids),
        )

    for chunk in pieces(batches, min(shard_tokens, PIECE_BYTES)):
        token_ids, offsets = tokenizer.encode(chunk["text"])
        token_ids = token_ids.astype(
            np.promote_types(token_ids.dtype, np.min_scalar_type(end_id)), copy=False
        )
        # Copy the document ids so that the source batch, including its texts, can be freed.
        doc_ids = pa.concat_arrays([chunk["doc_id"]])
        buffer.append(
            (doc_ids, np.diff(offsets) + 1, np.insert(token_ids, offsets[1:], end_id))
        )
        n_tokens += len(token_ids) + len(doc_ids)
        if n_tokens >= shard_tokens:
            yield flush()
            n_tokens = 0
    if buffer:
        yield flush()
