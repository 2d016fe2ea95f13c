"""Build a shuffled training mix from raw documents: filter, clean, deduplicate, decontaminate and mix.

spark-submit corpus_pipeline.py DATA_DIR OUT_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm import stages
from tillhouse.session import build_session

STAGES = [
    ("quality_classifier", stages.keep_good_documents),
    ("line_dedup", stages.strip_boilerplate),
    ("near_dedup", stages.keep_one_of_near_copies),
    ("decontamination", stages.drop_benchmark_leaks),
    ("source_mixing", stages.mix_one_epoch),
]


def run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``data_dir``, which also holds ``labels`` and ``benchmark``."""
    return stages.run_stages(spark, STAGES, data_dir, out_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "out_dir", help="where each stage is written; a second run resumes there"
    )
    arguments = parser.parse_args()
    print(
        f"{run(build_session('corpus-pipeline'), arguments.data_dir, arguments.out_dir).count()} documents in the mix"
    )
