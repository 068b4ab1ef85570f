"""Detect credentials and classify them as live or example values by how widely they are shared.

An example key from a tutorial appears under many owners, while a leaked key appears under only one.
Tasks emit the offsets and SHA-256 digests of candidates, never the raw values.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanhouse.llm.frames import (
    KEY_TYPE,
    annotate,
    join_lookup_table,
    row_key,
    sanitize_text,
)
from loanhouse.llm.tasks import Batches, map_batches, pieces
from loanhouse.scratch import materialize


@dataclass(frozen=True)
class Detector:
    """A regex rule for detecting secrets. ``pattern`` must be valid in both Python and RE2.

    The candidate is the last capture group, or the whole match if there are no groups. Matches are
    leftmost and non-overlapping. Candidates with fewer than ``shortest`` characters are dropped.
    """

    kind: str
    pattern: str
    shortest: int = 1


_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
_VENDOR_PREFIXES = "gh[opsur]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|AIza"

BASE_DETECTORS = (
    Detector("assign", _ASSIGNMENT, 6),
    Detector("access", r"AKIA[A-Z0-9]+", 20),
    Detector("hex", r"[0-9a-f]{24,}"),
)
# Documented formats of common tokens.
DETECTORS = (
    *BASE_DETECTORS,
    Detector("vendor", rf"\b(?:{_VENDOR_PREFIXES})[A-Za-z0-9_-]{{20,}}"),
    Detector("web_token", r"(?:^|[^\w-])(eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{16,})"),
    Detector("bearer", r"\bBearer +([A-Za-z0-9._~+/=-]{20,})"),
    Detector("url_password", r"://[^\s:/@]+:([^\s/@]{6,})@"),
    Detector(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]{64,})-----END",
    ),
)

# Substrings that mark a value as a placeholder.
_PLACEHOLDERS = "example sample dummy placeholder changeme redacted your_ your- password xxxx 123456".split()
_LEAST_LENGTH, _LEAST_BITS_PER_CHARACTER = 8, 2.5

_FINDING_SCHEMA = """start long, rank int, end long, kind string, verdict string, owners long, repositories long,
    match_start long"""


def scan_secrets(
    docs: DataFrame,
    owner: Column,
    repository: Column,
    *,
    detectors: Sequence[Detector] = DETECTORS,
    example_owners: int = 3,
    example_repositories: int = 10,
) -> DataFrame:
    """Add a ``findings`` array to each document, sorted by ``start`` and then by detector ``rank``.

    Each finding has a ``kind``, the span of its value in code points (``end`` is exclusive), and the
    ``match_start`` of the whole match, which includes any prefix such as ``password=``. It also has the
    corpus-wide counts of distinct ``owners`` and ``repositories`` containing the value, and a ``verdict``:

    - ``example``: found under at least ``example_owners`` owners, or under multiple owners in at least
      ``example_repositories`` repositories;
    - ``weak``: below those thresholds, but short, low-entropy or marked as a placeholder;
    - ``live``: everything else.

    All rows are preserved. Duplicate rows get the same findings and are counted once. Null owners count
    as one owner, and an owner's null repositories as one repository. Null or empty texts have no findings,
    and long texts are scanned in full. An existing ``findings`` column is replaced. Empty input
    produces an empty result.
    """
    join_key = row_key(owner, repository)
    source_hashes = (
        F.xxhash64(owner, owner.isNull()).alias("owner"),
        F.xxhash64(repository, repository.isNull()).alias("repository"),
    )

    def scan_partition(batches: Batches):
        for chunk in pieces(batches, 4 << 20):
            for rank, detector in enumerate(detectors):
                matched_docs = chunk.filter(
                    pc.match_substring_regex(chunk["text"], detector.pattern)
                )
                texts = enumerate(matched_docs["text"].to_pylist())
                hits = [
                    (row, *match)
                    for row, text in texts
                    for match in _find_candidates(detector, text)
                ]
                if hits:
                    rows, *match_columns = zip(*hits)
                    key_columns = (
                        matched_docs.drop_columns("text").take(pa.array(rows)).columns
                    )
                    yield *key_columns, [rank] * len(rows), [detector.kind] * len(
                        rows
                    ), *match_columns

    candidates = materialize(
        map_batches(
            docs.select(
                join_key.alias("key"), *source_hashes, sanitize_text().alias("text")
            ),
            scan_partition,
            f"key {KEY_TYPE}, owner long, repository long, rank int, kind string,"
            " match_start long, start long, end long, digest binary, plausible boolean",
        ).distinct()
    )
    shared_digests = materialize(
        candidates.groupBy("digest", "owner")
        .agg(F.count_distinct("repository").alias("repositories"))
        .groupBy("digest")
        .agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
        .filter("repositories > 1")
    )
    owners = F.col("owners")
    repositories = F.col("repositories")
    is_example = (owners >= example_owners) | (
        (owners > 1) & (repositories >= example_repositories)
    )
    verdict = (
        F.when(is_example, "example").when(F.col("plausible"), "live").otherwise("weak")
    )
    with_counts = join_lookup_table(
        candidates, shared_digests, "digest", "left"
    ).fillna(1, ["owners", "repositories"])
    classified = with_counts.withColumn("verdict", verdict)
    finding = F.struct(*(field.split()[0] for field in _FINDING_SCHEMA.split(",")))
    findings = materialize(
        classified.groupBy("key").agg(
            F.sort_array(F.collect_list(finding)).alias("findings")
        )
    )
    return annotate(
        docs,
        join_key,
        findings,
        {"findings": F.array().cast(f"array<struct<{_FINDING_SCHEMA}>>")},
    )


def _find_candidates(
    detector: Detector, text: str
) -> Iterator[tuple[int, int, int, bytes, bool]]:
    """Yield ``(match_start, start, end, digest, plausible)`` for each candidate secret in ``text``."""
    pattern = re.compile(detector.pattern, re.ASCII)
    for match in pattern.finditer(text):
        value = match[pattern.groups]
        if len(value) >= detector.shortest:
            digest = hashlib.sha256(value.encode()).digest()
            yield match.start(), *match.span(pattern.groups), digest, _is_plausible(
                value
            )


def _is_plausible(value: str) -> bool:
    char_probs = [count / len(value) for count in Counter(value).values()]
    entropy = -sum(prob * math.log2(prob) for prob in char_probs)
    is_placeholder = any(word in value.lower() for word in _PLACEHOLDERS)
    return (
        len(value) >= _LEAST_LENGTH
        and entropy >= _LEAST_BITS_PER_CHARACTER
        and not is_placeholder
    )
