"""Tests for secret scan match offsets and false positive filtering. All credentials here are synthetic."""

import random
import re
from hashlib import sha256

import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import col, expr

from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.texts import (
    TextGenerator,
    assert_native_plan,
    make_documents,
    read_parquet_rows,
    table,
    with_conflicting_columns,
)
from tillhouse.llm.secret_scan import (
    CANDIDATE_PATTERN,
    SecretModel,
    find_common_words,
    find_candidates,
    scan_secrets,
    train_secret_model,
    tree_to_sql,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
FINDINGS_SCHEMA = (
    "before string, value string, after string, path string, is_secret boolean"
)
WORDS = ["account", "default", "your", "token", "here", "service", "example", "name"]


def generate_findings(seed, count):
    """Yield labelled findings where each type of false positive differs from a secret in only one feature."""
    rng = random.Random(seed)
    for _ in range(count):
        key = "".join(
            rng.choices(
                rng.choice(["0123456789abcdef", "abcdefghijklmnopqrstuvwxyz"]),
                k=rng.randint(24, 48),
            )
        )
        yield rng.choice(
            [
                ('password = "', key, '" # rotate', "deploy/prod.env", True),
                ('checksum = "', key, '" # rotate', "deploy/prod.env", False),
                ('password = "', key, '" # rotate', "tests/login.py", False),
                (
                    'password = "',
                    "".join(rng.choices(WORDS, k=6)),
                    '" # rotate',
                    "deploy/prod.env",
                    False,
                ),
                ('password = "', key * 20, '" # rotate', "deploy/prod.env", False),
            ]
        )


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [(None, None, None, None, False), ("", "unlabelled", "", "", None)]
    return train_secret_model(
        with_conflicting_columns(
            table(spark, [*generate_findings(1, 600), *edge_case_rows], FINDINGS_SCHEMA)
        ),
        WORDS,
    )


def test_held_out_precision_and_recall(spark, model):
    findings = list(generate_findings(2, 400))
    docs = table(
        spark,
        [
            (doc_id, "".join(finding[:3]), finding[3])
            for doc_id, finding in enumerate(findings)
        ],
        DOCUMENTS_SCHEMA,
    )
    scanned_df = scan_secrets(docs, model)
    assert_native_plan(scanned_df)
    flagged_ids = {row.doc_id for row in scanned_df.collect() if row.is_secret}
    secret_ids = {doc_id for doc_id, finding in enumerate(findings) if finding[4]}
    assert len(flagged_ids & secret_ids) >= 0.97 * max(
        len(flagged_ids), len(secret_ids)
    )


def test_candidates_match_python_regex_on_sample_corpus(spark, medium_dir):
    expected = [
        (doc_id, source, *match.span(), match[0])
        for doc_id, text, source in read_parquet_rows(
            medium_dir, "documents", "doc_id", "text", "source"
        )
        for match in re.finditer(CANDIDATE_PATTERN, text, re.ASCII)
    ]
    assert_rows_equal(
        find_candidates(spark.read.parquet(f"{medium_dir}/documents.parquet")).drop(
            "before", "after"
        ),
        expected,
    )


def test_features_match_hand_computed_values(spark):
    model = SecretModel(
        ("token", "kens"), ("before key", "before far", "after now", "path tests")
    )
    finding_df = table(
        spark,
        [("far from my KEY:", "myTokens-99", " now", "tests/a.py", None)],
        FINDINGS_SCHEMA,
    )
    ratios = [count / 11 for count in (2, 1, 0, 1, 7, 1, 2, 6)]
    assert model.features(finding_df).first().features == pytest.approx(
        [11, *ratios, 1, 0, 1, 1]
    )


def test_tree_to_sql_matches_model_predictions(spark):
    df = spark.range(500).selectExpr(
        "array(sin(id), cos(7 * id) / 1e5) AS features",
        "int(sin(id) * cos(7 * id) > 0.1) AS label",
    )
    df = df.withColumn("vector", array_to_vector("features"))
    tree = DecisionTreeClassifier(featuresCol="vector", maxDepth=6).fit(df)
    assert (
        tree.depth > 3
        and tree.transform(df)
        .filter(expr(tree_to_sql(tree.toDebugString)) != col("prediction"))
        .isEmpty()
    )


def test_handles_edge_case_rows(spark, model):
    key = "9f2c41d07be8a35566f0c1d2e3a4b798"
    long_text = TextGenerator(1).words(150_000) + " 🍜 "
    line = f'password = "{key}" # rotate'
    rows = [
        (1, None, None),
        (2, "", "x"),
        (3, long_text + line, "deploy/prod.env"),
        (3, long_text + line, "deploy/prod.env"),
        (None, key, None),
    ]
    findings = {
        row[0]: row[1:]
        for row in collect_rows(
            scan_secrets(
                with_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA)), model
            )
        )
    }
    start = len(long_text) + 12
    digest = sha256(key.encode()).hexdigest()
    assert findings.keys() == {3, None} and findings[None][:5] == (
        None,
        0,
        32,
        "9f2c",
        digest,
    )
    assert (
        findings[3][:5] == ("deploy/prod.env", start, start + 32, "9f2c", digest)
        and findings[3][-1]
    )
    assert scan_secrets(table(spark, [], DOCUMENTS_SCHEMA), model).isEmpty()


def test_flags_all_candidates_when_trained_without_labels(spark):
    model = train_secret_model(table(spark, [], FINDINGS_SCHEMA), [])
    assert_rows_equal(
        scan_secrets(
            table(spark, [(1, "x" * 20, "a")], DOCUMENTS_SCHEMA), model
        ).select("score", "is_secret"),
        [(1.0, True)],
    )


def test_find_common_words_returns_most_frequent_lowercase_words(spark):
    docs = make_documents(
        spark,
        [
            (1, "the cat the dog of of of The The The x1y x1y x1y"),
            (2, "dog ant the"),
            (3, None),
        ],
    )
    assert find_common_words(docs, 3) == ["the", "dog", "ant"]
