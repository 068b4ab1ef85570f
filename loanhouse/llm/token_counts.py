"""Count tokens, caching the results by content digest to avoid encoding the same text twice."""

from __future__ import annotations

import uuid
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanhouse.llm.encoder import Tokenizer
from loanhouse.llm.frames import annotate, deduplicate_by_key, sanitize_text
from loanhouse.llm.tasks import Batches, map_batches, pieces
from loanhouse.scratch import materialize
from loanhouse.session import create_local_df
from loanhouse.sources.files import Location

_CACHE_ENTRY_SCHEMA = "key binary, n_tokens long"


class TokenCountCache:
    """A Parquet cache of token counts for one tokenizer version, keyed by the content's SHA-256.

    Appends are atomic: each writes a folder and then publishes its name, so a failed append adds
    nothing. Concurrent appends are safe, and any duplicate entries they add are harmless.
    """

    def __init__(self, spark: SparkSession, folder: str, tokenizer: Tokenizer):
        self.spark = spark
        self._root = Location(spark, folder) / tokenizer.version

    def read(self) -> DataFrame:
        folders = [
            (self._root / name).url for name in (self._root / "published").names()
        ]
        if not folders:
            return create_local_df(self.spark, [], _CACHE_ENTRY_SCHEMA)
        return self.spark.read.schema(_CACHE_ENTRY_SCHEMA).parquet(*folders)

    def append(self, entries: DataFrame) -> DataFrame:
        """Write ``entries`` to the cache and return a DataFrame that reads them back."""
        name = uuid.uuid4().hex
        entries.hint("rebalance").write.parquet((self._root / name).url)
        (self._root / "published").publish(name, "")
        return self.spark.read.schema(_CACHE_ENTRY_SCHEMA).parquet(
            (self._root / name).url
        )


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    cache_folder: str,
    normalise: Callable[[Column], Column] = lambda text: text,
) -> DataFrame:
    """Add ``n_tokens`` and a ``cached`` flag that is true if the count was cached before this run.

    Each text is normalised (null to empty, valid UTF-8, then ``normalise``), hashed, and joined to
    the counts in ``cache_folder`` for this tokenizer version. Cache misses are deduplicated by digest
    and encoded, and their counts are appended to the cache. Counts refer to the normalised text, so
    the default normalisation changes nothing that could affect tokenization.

    All rows are preserved, including duplicates, and only ``text`` is read. Null and empty texts have
    no tokens, and long texts are never truncated. Existing ``n_tokens`` and ``cached`` columns are
    replaced. Empty input produces an empty result.
    """
    cache = TokenCountCache(docs.sparkSession, cache_folder, tokenizer)
    content = normalise(sanitize_text())
    digest = F.unhex(F.sha2(content, 256))

    key_stats = materialize(
        docs.select(digest.alias("key"))
        .groupBy("key")
        .agg(F.count("*").alias("copies"))
        .join(
            cache.read().groupBy("key").agg(F.max("n_tokens").alias("n_tokens")),
            "key",
            "left",
        )
        .withColumn("wanted", F.col("n_tokens").isNull())
    )
    counts = key_stats.filter(~F.col("wanted")).select(
        "key", "n_tokens", F.lit(True).alias("cached")
    )

    def encode(batches: Batches):
        for chunk in pieces(batches):
            yield chunk["key"], np.diff(tokenizer.encode(chunk["text"])[1])

    if not key_stats.filter("wanted").isEmpty():
        texts = docs.select(digest.alias("key"), content.alias("text"))
        new_counts = cache.append(
            map_batches(
                deduplicate_by_key(texts, F.col("key"), key_stats),
                encode,
                _CACHE_ENTRY_SCHEMA,
            )
        )
        counts = counts.unionByName(new_counts.withColumn("cached", F.lit(False)))
    return annotate(docs, digest, counts)
