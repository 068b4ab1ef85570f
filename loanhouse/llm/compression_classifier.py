"""Text quality scoring based on which of two Zstandard dictionaries compresses a text better."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanhouse.llm.frames import sanitize_text
from loanhouse.llm.tasks import ship_library
from loanhouse.scratch import materialize, scratch_scope
from loanhouse.session import create_local_df

_COMPRESSION_LEVEL = 3
_DICTIONARY_BYTES = 1 << 16
# A long text quickly becomes its own dictionary, so the full text is compressed in chunks of this size.
_CHUNK_BYTES = 1024
# Short texts give noisy margins, so each margin is smoothed with a prior of this many typical bytes.
_PRIOR_BYTES = 64


@dataclass(frozen=True)
class CompressionClassifier:
    """Dictionaries trained on ``good`` and ``bad`` text, and the logistic curve that calibrates their margin."""

    good: bytes = field(repr=False)
    bad: bytes = field(repr=False)
    typical_margin: float = 0.0
    slope: float = 0.0
    intercept: float = 0.0

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Add ``score``, the probability that a document is good, without a shuffle.

        All rows are preserved, including duplicates, and only ``text`` is read. Null or empty text
        gets the typical margin, and long text is not truncated. An existing ``score`` column is
        replaced. Empty input produces an empty result.
        """

        def predict_proba(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                margins = self.margins(text.as_py() for text in texts)
                yield pa.array(_logistic(self.slope * margins + self.intercept))

        ship_library(docs_df.sparkSession)
        return docs_df.withColumn(
            "score",
            F.arrow_udf(predict_proba, "double")(sanitize_text().cast("binary")),
        )

    def margins(self, texts: Iterable[bytes]) -> np.ndarray:
        """Return the bytes that the good dictionary saves over the bad one, per byte of each text."""
        compress_good, compress_bad = map(_make_compressor, (self.good, self.bad))

        def compute_margin(text: bytes) -> float:
            bytes_saved = sum(
                len(compress_bad(chunk)) - len(compress_good(chunk))
                for chunk in _split_chunks(text)
            )
            return (bytes_saved + _PRIOR_BYTES * self.typical_margin) / (
                len(text) + _PRIOR_BYTES
            )

        return np.fromiter(map(compute_margin, texts), float)


def train_classifier(
    docs_df: DataFrame,
    labels_df: DataFrame,
    *,
    sample_rows: int = 3000,
    sample_bytes: int = 12 << 20,
) -> CompressionClassifier:
    """Train on the documents whose ``doc_id`` has a ``label`` of 1 (good) or 0 (bad) in ``labels_df``.

    For each class, up to ``sample_rows`` distinct, untruncated texts totalling at most ``sample_bytes``
    are sampled by hash. Two thirds train the class's dictionary. The rest are held out to fit the
    calibration curve, weighted by the class proportions of all labelled rows.

    Null ids and null or invalid labels are ignored. A document with both labels counts for both
    classes. If there are too few examples to calibrate, every score is the smoothed fraction of
    good documents, or 0.5 if there are no examples.
    """
    text = sanitize_text().cast("binary")
    texts_df = docs_df.select(
        "doc_id", text.alias("text"), F.xxhash64(text).alias("hash")
    )
    valid_labels_df = (
        labels_df.select("doc_id", F.col("label").try_cast("int"))
        .filter("label IN (0, 1)")
        .distinct()
    )
    with scratch_scope():
        counts_df = materialize(
            texts_df.select("doc_id", "hash", F.length("text").alias("size"))
            .join(valid_labels_df, "doc_id")
            .groupBy("label", "hash", "size")
            .count()
        )
        class_counts = {0: 0, 1: 0} | dict(
            counts_df.groupBy("label").agg(F.sum("count")).collect()
        )
        sampled_hashes = [
            _sample_hashes(
                counts_df.filter(F.col("label") == label), sample_rows, sample_bytes
            )
            for label in (0, 1)
        ]
    sample_df = create_local_df(
        docs_df.sparkSession,
        [(key,) for key in {*sampled_hashes[0], *sampled_hashes[1]}],
        "hash long",
    )
    text_by_hash = dict(
        texts_df.join(F.broadcast(sample_df), "hash")
        .select("hash", "text")
        .distinct()
        .collect()
    )
    bad_texts, good_texts = (
        [text_by_hash[key] for key in keys] for keys in sampled_hashes
    )

    bad_holdout_size = len(bad_texts) // 3
    good_holdout_size = len(good_texts) // 3
    model = CompressionClassifier(
        _train_dictionary(good_texts[good_holdout_size:]),
        _train_dictionary(bad_texts[bad_holdout_size:]),
    )
    good_prior = (class_counts[1] + 1) / (class_counts[0] + class_counts[1] + 2)
    if not bad_holdout_size or not good_holdout_size:
        return replace(model, intercept=float(np.log(good_prior / (1 - good_prior))))
    good_texts = good_texts[:good_holdout_size]
    bad_texts = bad_texts[:bad_holdout_size]
    model = replace(
        model,
        typical_margin=float(
            np.median(model.margins(good_texts if good_prior >= 0.5 else bad_texts))
        ),
    )
    slope, intercept = _calibrate(
        model.margins(good_texts), model.margins(bad_texts), good_prior
    )
    return replace(model, slope=slope, intercept=intercept)


def _sample_hashes(df: DataFrame, max_rows: int, max_bytes: int) -> list[int]:
    """Return the lowest hashes whose texts fit within ``max_rows`` and ``max_bytes``."""
    rows = (
        df.filter(F.col("size") <= max_bytes).orderBy("hash").limit(max_rows).collect()
    )
    return [
        row.hash
        for row, total in zip(rows, accumulate(row.size for row in rows))
        if total <= max_bytes
    ]


def _split_chunks(text: bytes) -> Iterator[bytes]:
    num_chunks = -(-len(text) // _CHUNK_BYTES)
    return (
        text[len(text) * i // num_chunks : len(text) * (i + 1) // num_chunks]
        for i in range(num_chunks)
    )


def _train_dictionary(texts: Sequence[bytes]) -> bytes:
    """Train a dictionary, falling back to the raw texts if they already fit or training fails."""
    content = b"\n".join(texts)
    if len(content) <= _DICTIONARY_BYTES:
        return content
    chunks = [chunk for text in texts for chunk in _split_chunks(text)]
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, chunks, k=50, d=8, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return content[-_DICTIONARY_BYTES:]


def _make_compressor(dictionary: bytes):
    dict_data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL, dict_data=dict_data, write_dict_id=False
    ).compress


def _calibrate(
    good_margins: np.ndarray, bad_margins: np.ndarray, good_prior: float
) -> tuple[float, float]:
    """Fit Platt scaling: logistic regression on smoothed labels, solved with Newton's method."""
    margins = np.concatenate([good_margins, bad_margins])
    class_sizes = [len(good_margins), len(bad_margins)]
    targets = np.repeat(
        [(len(good_margins) + 1) / (len(good_margins) + 2), 1 / (len(bad_margins) + 2)],
        class_sizes,
    )
    weights = np.repeat(
        [good_prior / len(good_margins), (1 - good_prior) / len(bad_margins)],
        class_sizes,
    )
    scale = margins.std() or 1.0
    features = np.column_stack([margins / scale, np.ones(len(margins))])

    def log_loss(coefs: np.ndarray) -> float:
        return weights @ (
            np.logaddexp(0, features @ coefs) - targets * (features @ coefs)
        )

    coefs = np.zeros(2)
    while True:
        probs = _logistic(features @ coefs)
        hessian = (
            features.T * weights * probs * (1 - probs)
        ) @ features + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (weights * (targets - probs)))
        next_coefs = min(
            (coefs + step / 2**halvings for halvings in range(20)), key=log_loss
        )
        if not log_loss(next_coefs) < log_loss(coefs) - 1e-12:
            return float(coefs[0] / scale), float(coefs[1])
        coefs = next_coefs


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
