"""Pipeline stages that turn raw documents into a training mix, and a runner that persists each stage's output.

A stage takes ``(spark, docs, data_dir)``. It inherits the edge-case handling of its underlying operator,
passes through any extra columns, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tillhouse.llm.corpus import (
    alias_passthrough_columns,
    read_documents,
    read_table,
    eager_shuffle_cleanup,
    restore_passthrough_columns,
)
from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.line_dedup import drop_boilerplate
from tillhouse.llm.mixing import mix_sources
from tillhouse.llm.near_dedup import drop_near_duplicates
from tillhouse.llm.quality import drop_low_quality, train_quality_model
from tillhouse.sources.files import write_once
from tillhouse.workspace import generate_output_path, releasing_pins

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Filter documents with a quality classifier trained on the ``labels`` table. Keep all if there are no labels."""
    return drop_low_quality(
        docs, train_quality_model(docs, read_table(spark, data_dir, "labels"))
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove boilerplate lines, update ``n_chars``, and drop documents that contained only boilerplate.

    Each line template is retained in the first document that contains it. Otherwise a document with many
    near-duplicates, whose lines all recur, would be removed entirely instead of being kept once.
    """
    cleaned_df = drop_boilerplate(
        docs.select(*alias_passthrough_columns(docs), "doc_id", "text", "n_chars"),
        keep_first=True,
        count_as="dropped",
    )
    updated_columns = {
        "text": col("text"),
        "n_chars": expr("IF(dropped > 0, length(text), n_chars)"),
    }
    return cleaned_df.filter(r"dropped = 0 OR text RLIKE r'\S'").select(
        restore_passthrough_columns(docs, updated_columns)
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` in each near-duplicate cluster (five-word shingle similarity of at least 0.8)."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents contaminated with an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix_one_epoch(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample each source in proportion to the square root of its size, and shuffle the result."""
    return mix_sources(docs)


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the stages on the ``documents`` table, checkpointing each result as Parquet under ``output_dir``.

    Rerunning with the same ``output_dir`` resumes after the last fully written stage.
    """
    output_dir = output_dir or generate_output_path(spark, "corpus")
    docs = read_documents(spark, data_dir)
    for stage_number, (name, stage) in enumerate(stages, 1):
        with releasing_pins(), eager_shuffle_cleanup(spark):
            docs, _ = write_once(
                spark,
                f"{output_dir}/{stage_number}-{name}",
                partial(stage, spark, docs, data_dir),
            )
    return docs
