"""Predefined queries that run each operator on a directory of corpus tables."""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanhouse.llm.compression_classifier import train_classifier
from loanhouse.llm.curriculum import Curriculum, round_robin_schedules
from loanhouse.llm.decontamination import Decontaminator
from loanhouse.llm.encoder import Tokenizer
from loanhouse.llm.frames import sanitize_text
from loanhouse.llm.near_duplicates import NearDuplicateDetector
from loanhouse.llm.quality_rules import REPETITIVE, TOO_SHORT, apply_quality_rules
from loanhouse.llm.secret_scan import BASE_DETECTORS, scan_secrets
from loanhouse.llm.suffix_tree import SuffixTreeScorer
from loanhouse.llm.token_counts import count_tokens
from loanhouse.llm.token_shards import TokenShards
from loanhouse.llm.warc import WarcArchive
from loanhouse.scratch import new_scratch_path

TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
CRAWL_TIME = datetime(2025, 1, 1, tzinfo=UTC)
GOOD_SCORE_THRESHOLD = 0.3
# Source weights average 5, 2 and 1. The highest decrease during training and the lowest increase.
CURRICULUM = Curriculum(
    round_robin_schedules((6, 4), (1.5, 2.5, 1.5), (0.25, 1.75)),
    volume=1.5,
    max_epochs=2,
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with its near-duplicate group, using four-word shingles."""
    labelled = NearDuplicateDetector(shingle_words=4).label(
        read_table(spark, data_dir, "documents")
    )
    return labelled.select("doc_id", "n_shingles", "component_id", "kept")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different numbers, names or units."""
    decontaminator = Decontaminator(read_table(spark, data_dir, "benchmark"))
    labelled = decontaminator.label(read_table(spark, data_dir, "documents"))
    return labelled.select(
        "doc_id", "contaminated", "matched_tokens", "item_id", "verbatim"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document, starting with an empty token count cache."""
    n_bytes = F.octet_length(sanitize_text()).cast("long")
    docs = read_table(spark, data_dir, "documents").withColumn("n_bytes", n_bytes)
    counts = count_tokens(
        docs, Tokenizer.load(TOKENIZER), new_scratch_path(spark, "token-counts")
    )
    over_limit = F.col("n_tokens") > TOKEN_LIMIT
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def warc_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive and read back each page's record metadata."""
    archive = WarcArchive(spark, new_scratch_path(spark, "warc"))
    archive.write(read_table(spark, data_dir, "pages"), CRAWL_TIME)
    return archive.pages(payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the curriculum samples from each document, in training order."""
    planned = CURRICULUM.label(read_table(spark, data_dir, "documents"))
    return planned.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.size("positions")).alias("taken"),
        F.array_min("positions").alias("first_position"),
        F.array_max("positions").alias("last_position"),
    ).orderBy(F.asc_nulls_last("first_position"), "doc_id")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on four of five folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(5) == 0
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .selectExpr("doc_id", "quality AS label")
    )
    predicted = (F.col("score") >= GOOD_SCORE_THRESHOLD).cast("int")
    scored = train_classifier(docs, labels).score(docs)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic quality measures and whether it passes the rule cascade."""
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    labelled = apply_quality_rules(
        read_table(spark, data_dir, "documents"), report=measures
    )
    too_short, repetitive = (
        rule.rejects(*map(F.col, rule.needs)) for rule in (TOO_SHORT, REPETITIVE)
    )
    return labelled.select(
        "doc_id", *measures, (too_short | repetitive).alias("base_failed"), "kept"
    )


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards, then read back and summarize each document's token ids."""
    shards = TokenShards(spark, new_scratch_path(spark, "tokens"))
    return describe_shards(
        shards.write(
            read_table(spark, data_dir, "documents"), Tokenizer.load(TOKENIZER)
        )
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a suffix tree model trained on six of seven folds."""
    return SuffixTreeScorer().score(
        read_table(spark, data_dir, "documents"), train=_assign_fold(7) != 2
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's spans for base detector matches and for secrets that appear ``live``.

    A base span covers the full match, including an assignment's variable name; a ``live`` span covers only the value.
    The corpus has no owner or repository metadata, so ``source`` and ``doc_id`` are used in their place, respectively.
    """
    scanned = scan_secrets(
        read_table(spark, data_dir, "documents"), F.col("source"), F.col("doc_id")
    )
    kinds = [detector.kind for detector in BASE_DETECTORS]

    def build_spans(
        predicate: Callable[[Column], Column],
        label_field: str,
        start_field: str,
        get_rank: Callable[[Column], Column],
    ) -> Column:
        return F.transform(
            F.filter("findings", predicate),
            lambda finding: F.struct(
                finding[start_field].alias("start"),
                get_rank(finding).alias("rank"),
                F.concat_ws(
                    ":", finding[label_field], finding[start_field], finding["end"]
                ).alias("text"),
            ),
        )

    def count_findings(kind: str) -> Column:
        findings = F.filter("findings", lambda finding: finding["kind"] == kind)
        return F.size(findings).cast("long").alias(f"n_{kind}")

    base_spans = F.sort_array(
        build_spans(
            lambda finding: finding["kind"].isin(kinds),
            "kind",
            "match_start",
            lambda finding: finding["rank"],
        )
    )
    live_spans = build_spans(
        lambda finding: finding["verdict"] == "live",
        "verdict",
        "start",
        lambda _: F.lit(len(kinds)),
    )
    return scanned.select(
        "doc_id",
        *map(count_findings, kinds),
        F.sha2(F.array_join(base_spans["text"], ","), 256).alias("base_sha256"),
        F.array_join(
            F.sort_array(F.array_union(base_spans, live_spans))["text"], ","
        ).alias("spans"),
    )


def describe_shards(shards: TokenShards) -> DataFrame:
    return shards.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
