"""Five-stage pipeline that converts raw documents into packed training sequences.

The corpus directory contains the ``documents``, ``labels`` and ``benchmark`` Parquet tables. Each stage consumes the
previous stage's output, and all but the last preserve the input columns, regardless of their names. Every stage
supports empty input, and long texts are never truncated.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, struct, when

from loanloom.llm.decontamination import decontaminate
from loanloom.llm.documents import store
from loanloom.llm.line_dedup import dedup_lines
from loanloom.llm.near_dedup import drop_near_duplicates
from loanloom.llm.packing import pack_documents
from loanloom.llm.quality_rules import drop_low_quality
from loanloom.llm.queries import read_table
from loanloom.llm.words import WORD_PATTERN
from loanloom.session import create_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the calibrated quality rules, including those with null or empty text.

    Duplicate rows are treated identically.
    """
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, update ``n_chars``, and drop documents left with no words.

    Documents with no removed lines pass through unchanged, even if their text is null or empty. Duplicate rows are
    treated identically.
    """
    # Nest the input columns in ``row`` so that output columns with the same name cannot overwrite them.
    deduped_df = dedup_lines(
        docs.select(
            "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
        )
    )
    row = col("row").withField("text", col("text"))
    is_modified = size("removed_lines") > 0
    if "n_chars" in docs.columns:
        text_length = length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_modified, text_length).otherwise(col("row.n_chars"))
        )
    return (
        deduped_df.filter(~is_modified | col("text").rlike(WORD_PATTERN))
        .select(row.alias("row"))
        .select("row.*")
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID (nulls last) in each group of exact or near duplicates.

    Documents with no words are retained.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents where at least 5% of the text overlaps with the benchmark.

    Documents with null text are retained. Duplicate rows are treated identically.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens into sequences, returning one row per chunk.

    Documents with null or empty text are not assigned to a sequence.
    """
    return pack_documents(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", keep_one_of_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        docs = store(stage_fn(spark, docs, sf_dir), stage_name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a corpus."
    )
    parser.add_argument(
        "corpus",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the packed sequences")
    arguments = parser.parse_args()
    run(create_session(), arguments.corpus).write.parquet(arguments.output)
