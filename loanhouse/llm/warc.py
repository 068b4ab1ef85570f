"""Store web pages as WARC 1.1 records in Zstandard bundles that support random access to individual records."""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import batched, chain, count, groupby
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanhouse.llm import blobs
from loanhouse.llm.frames import join_lookup_table, sanitize_text
from loanhouse.llm.seekable import FrameReader, FrameWriter
from loanhouse.llm.tasks import Batches, map_batches, pieces
from loanhouse.operators.sizes import get_shuffle_partitions
from loanhouse.scratch import materialize, scratch_scope

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BLANK_LINE = b"\r\n\r\n"
_NO_URL = "about:blank"

_INDEX_SCHEMA = "record_id string, page_id long, record_type string, file string, frame int, offset int"
_RECORD_SCHEMA = (
    "record_id string, page_id long, url string, record_type string, payload_digest string,"
    " original_id string, payload binary"
)


class Record(NamedTuple):
    """A ``response`` record with its ``payload``, or a ``revisit`` record that references ``original_id``."""

    record_id: str
    page_id: int | None
    url: str | None
    record_type: str
    payload_digest: str
    original_id: str | None
    payload: bytes | None


class WarcArchive:
    """A ``folder`` of WARC bundles with an index that maps record IDs to their file, frame and offset."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = blobs.resolve_url(spark, folder)

    def write(
        self,
        pages_df: DataFrame,
        captured_at: datetime,
        *,
        revisit_from_bytes: int = 0,
        frame_bytes: int = 1 << 19,
        bundle_bytes: int = 1 << 28,
    ) -> WarcArchive:
        """Write one record per row of ``pages_df`` (``page_id``, ``url``, ``html``).

        Payloads of at least ``revisit_from_bytes`` are deduplicated: the page with the largest ID
        becomes the response and the others become revisits. Pages with unique payloads are written
        without a shuffle; for duplicates, only one copy of the payload per task is shuffled. The
        index is written last, so an archive without an index is incomplete.

        Null ``html`` is stored as an empty payload, and an oversized payload enlarges its frame.
        Null IDs sort first. Tied IDs and duplicate rows still produce one record per row, with a
        single response among them. A null or empty ``url`` is read back as null; in other URLs,
        spaces, control characters and non-ASCII characters are percent-encoded. Empty input
        produces no bundles. Other columns are not stored.
        """
        folder = self.folder
        date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        blobs.create_output_folder(self.spark, folder)

        def write_partition(batches: Batches):
            captures = (
                row
                for chunk in pieces(batches, column="payload")
                for row in chunk.to_pylist()
            )
            for index_rows in batched(
                _write_bundles(captures, folder, date, frame_bytes, bundle_bytes),
                10_000,
            ):
                yield list(zip(*index_rows))

        with scratch_scope():
            map_batches(
                _build_captures(pages_df, revisit_from_bytes),
                write_partition,
                _INDEX_SCHEMA,
            ).write.parquet(f"{folder}/index")
        return self

    def index(self) -> DataFrame:
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.folder}/index")

    def records(self, payloads: bool = True) -> DataFrame:
        """Read every `Record` from the bundles, verifying digests and adding a ``payload_bytes`` column."""
        folder = self.folder

        def read_partition(batches: Batches):
            for file_name in chain.from_iterable(
                batch["file"].to_pylist() for batch in batches
            ):
                with blobs.open_for_reading(f"{folder}/{file_name}") as file:
                    for frame in FrameReader(file):
                        *fields, contents = zip(*parse_records(frame))
                        sizes = [
                            None if content is None else len(content)
                            for content in contents
                        ]
                        yield *fields, (
                            contents if payloads else [None] * len(sizes)
                        ), sizes

        files_df = (
            self.index()
            .select("file")
            .distinct()
            .repartition(get_shuffle_partitions(self.spark), "file")
        )
        return map_batches(
            files_df, read_partition, f"{_RECORD_SCHEMA}, payload_bytes long"
        )

    def pages(self, payloads: bool = True) -> DataFrame:
        """Return `records` with each revisit resolved to its response's payload and page ID (``refers_to``)."""
        records_df = materialize(self.records(payloads))
        revisits_df = records_df.filter(F.col("record_type") == "revisit").drop(
            "payload", "payload_bytes"
        )
        responses_df = records_df.filter(F.col("record_type") == "response")
        referenced_ids_df = materialize(
            revisits_df.select(F.col("original_id").alias("record_id")).distinct()
        )
        originals_df = join_lookup_table(
            responses_df, referenced_ids_df, "record_id"
        ).selectExpr(
            "record_id AS original_id",
            "page_id AS refers_to",
            "payload",
            "payload_bytes",
        )
        resolved_df = join_lookup_table(
            revisits_df, materialize(originals_df), "original_id", "left"
        )
        return responses_df.unionByName(resolved_df, allowMissingColumns=True)

    def fetch(self, record_ids_df: DataFrame) -> DataFrame:
        """Fetch the `Record` for each ``record_id`` found in the index, decompressing only the frames needed."""
        folder = self.folder

        def read_partition(batches: Batches):
            entries = chain.from_iterable(batch.to_pylist() for batch in batches)
            for file_name, file_entries in groupby(entries, itemgetter("file")):
                with blobs.open_for_reading(f"{folder}/{file_name}") as file:
                    reader = FrameReader(file)
                    for frame_index, frame_entries in groupby(
                        file_entries, itemgetter("frame")
                    ):
                        frame = reader[frame_index]
                        yield list(
                            zip(
                                *(
                                    next(parse_records(frame, entry["offset"]))
                                    for entry in frame_entries
                                )
                            )
                        )

        entries_df = (
            self.index()
            .join(record_ids_df, "record_id", "left_semi")
            .select("file", "frame", "offset")
        )
        partitioned_df = entries_df.repartition(
            get_shuffle_partitions(self.spark), "file"
        )
        return map_batches(
            partitioned_df.sortWithinPartitions("file", "frame"),
            read_partition,
            _RECORD_SCHEMA,
        )


def parse_records(data: bytes, offset: int = 0) -> Iterator[Record]:
    """Parse the records in ``data``, starting at ``offset``. Raises `ValueError` on a payload digest mismatch."""
    while offset < len(data):
        start = data.index(_BLANK_LINE, offset) + len(_BLANK_LINE)
        version, *lines = data[offset:start].decode().splitlines()[:-1]
        if not version.startswith("WARC/"):
            raise ValueError(f"No WARC record starts at byte {offset}")
        header = dict(line.split(": ", 1) for line in lines)
        end = start + int(header["Content-Length"])
        record_id = header["WARC-Record-ID"]
        digest = header["WARC-Payload-Digest"].removeprefix("sha1:")
        page_id = header.get("Page-ID")
        url = header["WARC-Target-URI"]
        payload = None
        if header["WARC-Type"] == "response":
            payload = data[data.index(_BLANK_LINE, start) + len(_BLANK_LINE) : end]
            if _base32(hashlib.sha1(payload).digest()) != digest:
                raise ValueError(
                    f"The payload of {record_id} does not match its digest"
                )
        yield Record(
            record_id,
            None if page_id is None else int(page_id),
            None if url == _NO_URL else url,
            header["WARC-Type"],
            digest,
            header.get("WARC-Refers-To"),
            payload,
        )
        offset = end + len(_BLANK_LINE)


def _build_captures(pages_df: DataFrame, revisit_from_bytes: int) -> DataFrame:
    """Build one row per record, with its ``page`` and either a ``payload`` or the ``original`` it revisits."""
    payload = sanitize_text("html").cast("binary")
    # The serial number keeps record IDs unique across duplicate rows.
    page = F.struct(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        F.monotonically_increasing_id().alias("serial"),
    )
    # WARC readers expect SHA-1, but deduplication needs the collision resistance of SHA-256.
    content = F.struct(
        F.unhex(F.sha2(payload, 256)).alias("sha256"),
        F.unhex(F.sha1(payload)).alias("sha1"),
        F.length(payload).alias("size"),
    ).cast("struct<sha256: binary, sha1: binary, size: int>")
    captures_df = pages_df.select(
        page.alias("page"), content.alias("content"), payload.alias("payload")
    )

    metadata_df = materialize(captures_df.drop("payload"))
    duplicates_df = materialize(
        metadata_df.filter(F.col("content.size") >= revisit_from_bytes)
        .groupBy("content")
        .agg(F.max("page").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    if duplicates_df.isEmpty():
        return captures_df
    responses_df = join_lookup_table(
        captures_df.drop("page"), duplicates_df, "content"
    ).dropDuplicates(["content"])
    revisits_df = join_lookup_table(metadata_df, duplicates_df, "content").filter(
        F.col("page") != F.col("original")
    )
    return (
        join_lookup_table(captures_df, duplicates_df, "content", "left_anti")
        .unionByName(responses_df.withColumnRenamed("original", "page"))
        .unionByName(
            revisits_df.withColumn("payload", F.lit(b"")), allowMissingColumns=True
        )
    )


def _write_bundles(
    captures: Iterable[dict],
    folder: str,
    date: str,
    frame_bytes: int,
    bundle_bytes: int,
):
    """Write ``captures`` to bundles, rolling over at ``bundle_bytes``, and yield one index row per record."""
    captures = iter(captures)
    for bundle_index, first_capture in zip(count(), captures):
        file_name = blobs.attempt_file_name(bundle_index, ".warc.zst")
        with blobs.create(f"{folder}/{file_name}") as out:
            writer = FrameWriter(out, frame_bytes)
            for capture in chain([first_capture], captures):
                header, record = _serialize_record(date, **capture)
                frame_index, offset = writer.add(record)
                yield header["WARC-Record-ID"], header["Page-ID"], header[
                    "WARC-Type"
                ], file_name, frame_index, offset
                if writer.size >= bundle_bytes:
                    break
            writer.finish()


def _serialize_record(
    date: str, page: dict, content: dict, payload: bytes, original: dict | None = None
):
    """Return a record's header fields and serialized bytes. A revisit's block holds only the HTTP headers."""
    block = _HTTP_HEAD % content["size"] + payload
    header = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(date, page, content),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{_base32(content['sha1'])}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        header |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(date, original, content),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
        }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in header.items() if value is not None),
    ]
    return header, "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def _record_id(date: str, page: dict, content: dict) -> str:
    name = f"{date} {_target_uri(page)} {page['page_id']} {page['serial']} {content['sha256'].hex()}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target_uri(page: dict) -> str:
    return quote(page["url"] or _NO_URL, safe=string.punctuation)


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()
