"""Pipeline that turns raw documents into token shards in training order.

Each stage is materialized as Parquet in the shared folder and read back by the next, so losing an
executor recomputes at most part of one stage. Every stage except the last preserves its input
columns, regardless of their names.

The first stage drops null and empty texts, and the second drops duplicate rows. Null ids and sources
pass through. Long texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanhouse.llm.decontamination import Decontaminator
from loanhouse.llm.encoder import Tokenizer
from loanhouse.llm.near_duplicates import NearDuplicateDetector
from loanhouse.llm.quality_rules import drop_rejected
from loanhouse.llm.queries import CURRICULUM, TOKENIZER, describe_shards, read_table
from loanhouse.llm.token_shards import TokenShards
from loanhouse.scratch import materialize, new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass every quality rule. Null and empty texts are rejected as too short."""
    return drop_rejected(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per group of exact or near duplicates. Texts without words never match others."""
    return NearDuplicateDetector().drop(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return Decontaminator(read_table(spark, sf_dir, "benchmark")).drop(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training order, once per time sampled. Texts without words are dropped."""
    return CURRICULUM.mix(docs, position=None)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token shards, read them back, and return a per-document summary with the shard ``folder``.

    Shards preserve the order of the input files of ``docs``, which is the training order.
    A null or empty text is encoded as just the end-of-text token id.
    """
    file_name = F.substring_index(F.input_file_name(), "/", -1)
    sort_key = F.struct(
        F.length(file_name),
        file_name,
        F.input_file_block_start(),
        F.monotonically_increasing_id(),
    )
    shards = TokenShards(spark, new_scratch_path(spark, "tokens"))
    shards.write(docs, Tokenizer.load(TOKENIZER), order=sort_key)
    return describe_shards(shards).withColumn("folder", F.lit(shards.folder))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mix", mix_sources),
    ("token_shards", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the last stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
