"""Queries that run the corpus operators with production settings on a directory of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tillhouse.llm.chat import render_perspectives
from tillhouse.llm.corpus import read_documents, read_table
from tillhouse.llm.decontamination import find_leaks
from tillhouse.llm.exact_dedup import find_exact_duplicates
from tillhouse.llm.line_dedup import drop_boilerplate
from tillhouse.llm.mixing import mix_sources
from tillhouse.llm.near_dedup import find_near_duplicates
from tillhouse.llm.quality import score_quality, train_quality_model
from tillhouse.llm.suffix_dedup import remove_duplicate_substrings
from tillhouse.llm.token_counts import Vocabulary, count_by_pattern


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as a training example from each participant's perspective, with a loss mask."""
    return render_perspectives(read_table(spark, data_dir, "conversations"))


def section_token_counts(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Count the tokens in the first sentence and in the remainder of each paragraph of each document."""
    return count_by_pattern(
        read_documents(spark, data_dir), Vocabulary.load(vocabulary_path)
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard threshold of 0.8."""
    return find_near_duplicates(read_documents(spark, data_dir), shingle_words=4)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that contain a benchmark item, with the item, match similarity and position."""
    return find_leaks(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).drop("row_key")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model and score each document. A deterministic 20% split is held out for evaluation."""
    docs = read_documents(spark, data_dir)
    model = train_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~_is_holdout())
    )
    return score_quality(docs, model).select(
        "doc_id", _is_holdout().alias("held_out"), "score", "predicted"
    )


def _is_holdout() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def mixed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one shuffled epoch, sampling each source in proportion to the square root of its size."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 100+ bytes; return per-document removal counts and a hash of the remaining text."""
    return remove_duplicate_substrings(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and flag the document to keep in each group."""
    return find_exact_duplicates(read_documents(spark, data_dir))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template recurs across documents, and count the lines dropped per document."""
    return drop_boilerplate(
        read_documents(spark, data_dir).select("doc_id", "text"),
        count_as="n_lines_dropped",
    )
