import base64
import hashlib
import struct

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark.sql import functions as F

from loanhouse.llm import queries
from loanhouse.llm.queries import CRAWL_TIME
from loanhouse.llm.seekable import FrameReader, FrameWriter
from loanhouse.llm.warc import WarcArchive, parse_records
from tests.compare import to_sorted_tuples
from tests.llm.samples import CONFLICTING_COLUMN_NAMES, LONG_TEXT, prose, records

PAGES_SCHEMA = "page_id long, url string, html string"


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def decompress_zstd(data: bytes) -> bytes:
    return (
        zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True).read()
    )


@pytest.fixture
def archive(spark, tmp_path) -> WarcArchive:
    return WarcArchive(spark, str(tmp_path / "archive"))


def test_frames_follow_zstd_seekable_format():
    out = pa.BufferOutputStream()
    writer = FrameWriter(out, frame_bytes=5)
    assert list(map(writer.add, (b"ab", b"cde", b"fghijkl", b"m"))) == [
        (0, 0),
        (0, 2),
        (1, 0),
        (2, 0),
    ]
    writer.finish()
    data = out.getvalue().to_pybytes()

    magic, size, *sizes, count, flags, footer_magic = struct.unpack(
        "<8IIBI", data[-41:]
    )
    assert (magic, size, sizes[1::2], count, flags, footer_magic) == (
        0x184D2A5E,
        33,
        [5, 7, 1],
        3,
        0,
        0x8F92EAB1,
    )
    assert (
        sum(sizes[::2]) == len(data) - 41 and decompress_zstd(data) == b"abcdefghijklm"
    )
    assert list(FrameReader(pa.BufferReader(data))) == [b"abcde", b"fghijkl", b"m"]
    with pytest.raises(ValueError, match="seek table"):
        FrameReader(pa.BufferReader(data[:-1]))


def test_sample_pages_round_trip(spark, sample_dir):
    pages = sorted(
        (row["page_id"], row["html"])
        for row in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    )
    max_id_by_html = {html: page_id for page_id, html in pages}
    assert to_sorted_tuples(queries.warc_bundles(spark, sample_dir)) == [
        (
            page_id,
            len(html.encode()),
            digest(html),
            *(
                ("response", None)
                if max_id_by_html[html] == page_id
                else ("revisit", max_id_by_html[html])
            ),
        )
        for page_id, html in pages
    ]


def test_duplicate_payloads_become_revisit_records_of_max_page_id(
    frame, archive, tmp_path, as_if_large
):
    htmls = [
        "<p>popular</p>" if n % 3 == 0 else "tiny" if n % 10 == 1 else prose(40, n)
        for n in range(150)
    ]
    pages = frame(
        PAGES_SCHEMA,
        *((n, f"https://example.com/{n}", html) for n, html in enumerate(htmls)),
    )
    archive.write(
        pages, CRAWL_TIME, revisit_from_bytes=5, frame_bytes=2000, bundle_bytes=2000
    )

    expected = [
        (n, html.encode(), 147 if n % 3 == 0 and n != 147 else None)
        for n, html in enumerate(htmls)
    ]
    assert (
        to_sorted_tuples(archive.pages().select("page_id", "payload", "refers_to"))
        == expected
    )
    bundles = [
        decompress_zstd(path.read_bytes())
        for path in (tmp_path / "archive").glob("*.warc.zst")
    ]
    assert len(bundles) > 12 and b"".join(bundles).count(b"popular") == 1

    record_ids_df = archive.index().filter("page_id % 7 = 0").select("record_id")
    assert to_sorted_tuples(archive.fetch(record_ids_df)) == to_sorted_tuples(
        archive.records().filter("page_id % 7 = 0").drop("payload_bytes")
    )
    # This payload is corrupted on purpose.
    with pytest.raises(ValueError, match="digest"):
        list(parse_records(b"".join(bundles).replace(b"popular", b"altered")))


def test_handles_edge_case_rows(frame, archive):
    # The third page deliberately mimics the start of another WARC record.
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "http://é/a b\r\nWARC-Type: x", "\r\n\r\nWARC/1.1\r\n😀"),
    ]
    rows += [
        (None, "u", "same"),
        (4, "u", "same"),
        (4, "u", "same"),
        (4, "v", LONG_TEXT),
        (None, None, "alone"),
    ]
    archive.write(
        frame(PAGES_SCHEMA, *rows).withColumns(
            dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit(0))
        ),
        CRAWL_TIME,
    )
    actual = records(archive.pages())
    assert len({row["record_id"] for row in actual}) == len(rows)
    assert all(
        row["payload_digest"] == digest(row["payload"].decode()) for row in actual
    )
    assert to_sorted_tuples(
        archive.pages().select(
            "page_id", "url", "record_type", "refers_to", "payload_bytes"
        )
    ) == [
        (None, None, "response", None, 5),
        (None, "u", "revisit", 4, 4),
        (1, None, "revisit", 2, 0),
        (2, None, "response", None, 0),
        (3, "http://%C3%A9/a%20b%0D%0AWARC-Type:%20x", "response", None, 18),
        (4, "u", "response", None, 4),
        (4, "u", "revisit", 4, 4),
        (4, "v", "response", None, len(LONG_TEXT.encode())),
    ]


def test_writes_empty_archive_and_rejects_overwrite(frame, archive):
    assert archive.write(frame(PAGES_SCHEMA), CRAWL_TIME).pages().isEmpty()
    with pytest.raises(FileExistsError):
        archive.write(frame(PAGES_SCHEMA), CRAWL_TIME)
