"""Entry points that run each operator on a corpus folder and return per-document results."""

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    expr,
    lit,
    regexp_extract_all,
    sha2,
    when,
    xxhash64,
)

from loanloom.llm import quality_rules
from loanloom.llm.decontamination import find_contamination
from loanloom.llm.documents import store, text_or_empty
from loanloom.llm.line_dedup import dedup_lines
from loanloom.llm.near_dedup import SimilarityConfig, cluster_near_duplicates
from loanloom.llm.packing import pack_documents
from loanloom.llm.pseudonyms import pseudonymize
from loanloom.llm.quality_classifier import fit_line_model, score_documents
from loanloom.llm.substring_dedup import dedup_substrings
from loanloom.llm.suffix_dedup import dedup_byte_repeats
from loanloom.llm.words import WORD_PATTERN

# Spark redacts settings with "secret" in their name from its logs.
PSEUDONYM_KEY_SETTING = "spark.loanloom.pseudonymSecret"

# This key is public and provides no security. It only exists so sample data can be processed without configuration.
_SAMPLE_DATA_KEY = "a key for sample data only"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from a corpus folder: ``documents``, ``labels``, ``benchmark`` or ``conversations``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document chunk's position in packed 2,048-token sequences. Near-duplicates never share a sequence."""
    clustered = cluster_near_duplicates(read_table(spark, folder, "documents"))
    # Fallbacks are needed because a null cluster never conflicts, and duplicate texts with no words share no component.
    component = coalesce(col("component_id").cast("string"), lit("no id"))
    cluster_key = when(col("n_shingles") > 0, component).otherwise(
        xxhash64(text_or_empty()).cast("string")
    )
    return pack_documents(clustered, cluster=cluster_key)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's 13-gram overlap with the benchmark, with a count and hash of the matched items."""
    contamination = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS BIGINT) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS ARRAY<STRING>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using cutoffs calibrated per language."""
    metrics = store(
        quality_rules.compute_quality_metrics(
            read_table(spark, folder, "documents")
        ).drop("text"),
        "signals",
    )
    cutoffs = quality_rules.calibrate_cutoffs(
        metrics, read_table(spark, folder, "labels")
    )
    return quality_rules.apply_cutoffs(metrics, cutoffs).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
    )


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 20-word passages that occur earlier in the corpus, and return counts and a hash of the remaining words."""
    remaining_words = regexp_extract_all(text_or_empty(), lit(WORD_PATTERN), 0)
    return dedup_substrings(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(array_join(remaining_words, " "), 256).alias("kept_sha256"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that are exact or near-duplicates of earlier lines in the corpus."""
    deduplicated = dedup_lines(read_table(spark, folder, "documents"))
    return deduplicated.selectExpr(
        "doc_id", "n_lines", "CAST(size(removed_lines) AS BIGINT) AS n_removed", "text"
    )


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the PII in each document with pseudonyms. For real data, set ``spark.loanloom.pseudonymSecret``."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if key is None:
        warnings.warn(
            f"{PSEUDONYM_KEY_SETTING} is not set, so anyone can undo these pseudonyms",
            stacklevel=2,
        )
        key = _SAMPLE_DATA_KEY
    return pseudonymize(
        read_table(spark, folder, "documents"), key.encode()
    ).selectExpr(
        "doc_id",
        "CAST(size(pii_spans) AS BIGINT) AS n_replaced",
        "array_join(sort_array(array_distinct(pii_spans.kind)), ',') AS kinds",
        "text",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a quality classifier and score each document. A quarter of the ids are held out for evaluation."""
    is_holdout = expr("crc32(CAST(doc_id AS STRING)) % 4 <=> 2")
    docs = read_table(spark, folder, "documents")
    model = fit_line_model(
        docs, read_table(spark, folder, "labels").filter(~is_holdout)
    )
    predicted = (col("score") >= 0.7).cast("int").alias("predicted")
    return score_documents(docs, model).select(
        "doc_id", is_holdout.alias("held_out"), "score", predicted
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using four-word shingles."""
    clustered = cluster_near_duplicates(
        read_table(spark, folder, "documents"), SimilarityConfig(shingle_words=4)
    )
    return clustered.select("doc_id", "n_shingles", "component_id", "kept")


def deduplicated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 400-byte substrings that repeat in the corpus, and return counts and a hash of the remaining bytes."""
    return dedup_byte_repeats(read_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "CAST(size(removed_spans) AS BIGINT) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )
