"""Test that Poisson resampling meets the target weights, is deterministic and shuffles across all partitions."""

import math
from collections import Counter
from itertools import accumulate, count

import pytest
from pyspark.sql.functions import col, lit

from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.texts import CONFLICTING_COLUMNS, table, with_conflicting_columns
from tillhouse.llm.mixing import mix_sources, poisson_quantile, compute_sampling_rates
from tillhouse.llm.queries import mixed_corpus

SCHEMA = "doc_id long, text string, source string"


def test_poisson_quantile_inverts_cdf(spark):
    def reference_quantile(rate, probability):
        cdf = accumulate(
            math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) for k in count()
        )
        return next(
            k for k, cumulative_prob in enumerate(cdf) if cumulative_prob > probability
        )

    cases = [
        (rate, probability)
        for rate in (0.01, 0.7, 3.0, 95.0, 5000.0)
        for probability in (1e-6, 0.2, 0.5, 0.995, 0.999999)
    ]
    quantiles_df = table(
        spark, [*cases, (0.0, 0.999)], "rate double, p double"
    ).withColumn("n", poisson_quantile(col("rate"), col("p")))
    assert set(collect_rows(quantiles_df)) == {
        (*case, reference_quantile(*case)) for case in cases
    } | {(0.0, 0.999, 0)}


def test_computes_sampling_rates(spark):
    docs_df = table(
        spark, [(1, "x" * 900, "web"), (2, "é" * 50, None), (3, None, "blank")], SCHEMA
    )
    assert_rows_equal(
        compute_sampling_rates(docs_df),
        [("web", 900, 0.75, 750 / 900), (None, 100, 0.25, 2.5), ("blank", 0, 0.0, 0.0)],
    )
    weighted_rates_df = compute_sampling_rates(
        docs_df, {None: 3, "blank": 5, "absent": 1}, epochs=2
    )
    assert_rows_equal(
        weighted_rates_df,
        [("web", 900, 0.0, 0.0), (None, 100, 1.0, 20.0), ("blank", 0, 0.0, 0.0)],
    )
    with pytest.raises(ValueError):
        compute_sampling_rates(docs_df, {"web": -1})


def test_meets_target_weights_with_deterministic_global_shuffle(spark, as_if_large):
    rows = [
        (doc_id, "text", "web" if doc_id > 1000 else "books" if doc_id else "gem")
        for doc_id in range(10_000)
    ]
    docs_df = table(spark, rows, SCHEMA)
    weights = {"web": 4, "books": 5, "gem": 1}
    mixed = mix_sources(docs_df, weights).collect()
    assert Counter(row.source for row in mixed) == pytest.approx(
        {"web": 4000, "books": 5000, "gem": 1000}, abs=220
    )
    assert [row.shuffle_key for row in mixed] == sorted(
        {row.shuffle_key for row in mixed}
    )
    assert Counter(row.source for row in mixed[:1000]) == pytest.approx(
        {"web": 400, "books": 500, "gem": 100}, abs=60
    )
    copy_numbers = sorted(row.copy_no for row in mixed if row.source == "gem")
    assert copy_numbers == list(range(1, len(copy_numbers) + 1))
    assert len(
        {row.doc_id for row in mixed if row.source == "web"}
    ) / 8999 == pytest.approx(1 - math.exp(-4000 / 8999), abs=0.02)
    assert (
        mix_sources(docs_df.repartition(5), weights).collect()
        == mixed
        != mix_sources(docs_df, weights, seed=1).collect()
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "x" * 300_000, None),
        (2, None, None),
        (3, "", None),
        (None, "no id", None),
        (4, "twice", None),
        (4, "twice", None),
    ]
    docs_df = with_conflicting_columns(table(spark, rows, SCHEMA)).withColumn(
        "copy_no", lit("replaced")
    )
    mixed_df = mix_sources(docs_df, epochs=12)
    assert mixed_df.columns == [*docs_df.columns, "shuffle_key"]
    row_counts = Counter(row[:-1] for row in collect_rows(mixed_df))
    assert {
        row: row_counts[(*row, *CONFLICTING_COLUMNS, 1)] for row in rows
    } == Counter(rows)


def test_handles_empty_input(spark):
    assert mix_sources(table(spark, [], SCHEMA)).isEmpty()


def test_preserves_sample_corpus_size(spark, medium_dir):
    docs_df = spark.read.parquet(f"{medium_dir}/documents.parquet")
    mixed_df = mixed_corpus(spark, medium_dir)
    assert (
        mixed_df.count() == pytest.approx(docs_df.count(), rel=0.1)
        and mixed_df.select(docs_df.columns).subtract(docs_df).isEmpty()
    )
