import hashlib
import random
import re

from pyspark.sql import functions as F

from loanhouse.llm import queries
from loanhouse.llm.secret_scan import scan_secrets
from tests.llm.samples import LONG_TEXT, assert_preserves_edge_case_rows, records

SECRET_KINDS = ["assign", "access", "hex"]


def make_fake_secret(
    length: int, seed: int = 0, alphabet: str = "ABCDEFGHJKLMNPQRSTUVWXYZ23456789"
) -> str:
    """Generate a deterministic fake secret. All credentials in these tests, including inline ones, are fake."""
    return "".join(random.Random(seed).choices(alphabet, k=length))


def find_reference_spans(text: str) -> list[str]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        (match.start(), 0, match.end())
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) >= 6
    ]
    for rank, pattern, min_length in ((1, "AKIA[A-Z0-9]+", 20), (2, "[0-9a-f]+", 24)):
        spans += [
            (match.start(), rank, match.end())
            for match in re.finditer(pattern, text)
            if len(match[0]) >= min_length
        ]
    return [f"{SECRET_KINDS[rank]}:{start}:{end}" for start, rank, end in sorted(spans)]


def collect_findings(docs) -> dict[int, list[dict]]:
    return {
        row["doc_id"]: row["findings"]
        for row in records(scan_secrets(docs, F.col("source"), F.col("doc_id")))
    }


def test_spans_match_reference_regex_search(spark, documents, sample_texts, tmp_path):
    parts = [
        "PassWord",
        "api_key",
        "toKen",
        "toKen",
        "ſecret",
        "=",
        ": ",
        "'",
        " ",
        "😀",
        "abc",
        "AKIA",
        make_fake_secret(9),
    ]
    parts += [make_fake_secret(12, alphabet="0123456789abcdef"), "\n"]
    rng = random.Random(0)
    texts = [
        *sample_texts.values(),
        None,
        *("".join(rng.choices(parts, k=80)) for _ in range(300)),
    ]
    documents(*texts).write.parquet(str(tmp_path / "documents.parquet"))

    actual = records(queries.secret_spans(spark, str(tmp_path)))
    assert len(actual) == len(texts) and any("live:" in row["spans"] for row in actual)
    for row in actual:
        expected, spans = find_reference_spans(texts[row["doc_id"]] or ""), list(
            filter(None, row["spans"].split(","))
        )
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in SECRET_KINDS] == [
            sum(span.startswith(kind) for span in expected) for kind in SECRET_KINDS
        ]
        assert [span for span in spans if not span.startswith("live:")] == expected
        assert spans == sorted(spans, key=lambda span: int(span.split(":")[1]))


def test_assignment_span_covers_full_match_and_live_span_covers_value(
    spark, documents, tmp_path
):
    # These credentials are fake.
    texts = [
        f'😀 Token = "{make_fake_secret(24, alphabet="0123456789abcdef")}"',
        "passwd=aaaaa secret:aaaaaa",
    ]
    documents(*texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows_by_id = {
        row["doc_id"]: row
        for row in records(queries.secret_spans(spark, str(tmp_path)))
    }
    assert [rows_by_id[n]["spans"] for n in (0, 1)] == [
        "assign:2:35,hex:11:35,live:11:35",
        "assign:13:26",
    ]
    assert (
        rows_by_id[0]["base_sha256"]
        == hashlib.sha256(b"assign:2:35,hex:11:35").hexdigest()
    )


def test_ownership_distinguishes_examples_from_live_credentials(documents, as_if_large):
    tutorial, forked, leaked, shared = (
        f"key AKIA{make_fake_secret(16, seed)}" for seed in range(4)
    )
    rows = [(n, tutorial, f"owner{n % 3}") for n in range(3)]
    rows += [(n, forked, f"owner{n % 2}") for n in range(10, 20)]
    rows += [(n, leaked, "owner0") for n in range(100, 200)]
    rows += [(30, shared, "owner0"), (31, shared, None)] * 6
    rows += [
        (40, "password=aaaaaaaaaa", "owner0"),
        (41, "token: YOUR_TOKEN_HERE", "owner0"),
    ]
    findings = collect_findings(documents(*rows))
    assert [
        [(f["verdict"], f["owners"], f["repositories"]) for f in findings[n]]
        for n in (0, 10, 100, 31, 40, 41)
    ] == [
        [("example", 3, 3)],
        [("example", 2, 10)],
        [("live", 1, 100)],
        [("live", 2, 2)],
        [("weak", 1, 1)],
        [("weak", 1, 1)],
    ]


def test_detects_additional_secret_kinds_at_any_offset(documents):
    cases = {
        "vendor": ("😀 ", f"ghp_{make_fake_secret(36)}", "."),
        "web_token": (
            "",
            f"eyJ{make_fake_secret(12)}.eyJ{make_fake_secret(20)}.{make_fake_secret(30)}",
            "",
        ),
        "bearer": (f"{LONG_TEXT} Bearer ", make_fake_secret(30), ""),
        "url_password": ("postgres://ann:", make_fake_secret(10), "@db.example.com"),
        "private_key": (
            "-----BEGIN RSA PRIVATE KEY-----",
            f"\n{make_fake_secret(64)}\n",
            "-----END RSA PRIVATE KEY-----",
        ),
    }
    findings = collect_findings(documents(*map("".join, cases.values())))
    for doc_id, (kind, (prefix, value, _)) in enumerate(cases.items()):
        assert [(f["kind"], f["start"], f["end"]) for f in findings[doc_id]] == [
            (kind, len(prefix), len(prefix + value))
        ]


def test_handles_edge_case_rows(odd_documents, documents):
    actual = assert_preserves_edge_case_rows(
        scan_secrets(odd_documents, F.col("source"), F.col("doc_id")), "findings"
    )
    assert all(row["findings"] == [] for row in actual)
    assert (
        len(
            collect_findings(documents((None, f"AKIA{make_fake_secret(16)}", None)))[
                None
            ]
        )
        == 1
    )
    assert collect_findings(documents()) == {}
