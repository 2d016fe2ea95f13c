"""Test that the pipeline applies every stage, retains clean documents and resumes after a failed run."""

import pytest

import corpus_pipeline
from tests.comparing import assert_rows_equal
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    TextGenerator,
    table,
    with_conflicting_columns,
)
from tillhouse.llm.stages import run_stages

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = "Subscribe to our newsletter today"


def write_corpus(spark, data_dir, texts, labels, items):
    rows = [
        (doc_id, text, None, None if doc_id == 3 else "web", text and len(text) or 0)
        for doc_id, text in texts
    ]
    with_conflicting_columns(table(spark, rows, SCHEMA)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    table(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    table(spark, items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_applies_every_stage(spark, tmp_path):
    generator = TextGenerator(1)
    clean = {doc_id: generator.words(60) for doc_id in range(30)}
    item = generator.words(20)
    # Simulate low-quality documents by uppercasing normal text and adding exclamation marks.
    low_quality = {
        doc_id: generator.words(60).upper().replace(" ", "!! ")
        for doc_id in range(100, 120)
    }
    texts = [(doc_id, f"{text}\n{FOOTER}") for doc_id, text in clean.items()] + [
        *low_quality.items()
    ]
    texts += [
        (200, FOOTER),
        (201, clean[5] + " more"),
        (202, f"{generator.words(30)} {item}"),
    ]
    texts += [
        texts[7],
        (None, generator.words(60)),
        (300, generator.words(50_000)),
        (301, None),
        (302, ""),
    ]
    labels = [
        (doc_id, int(doc_id < 100)) for doc_id in (*range(20), *range(100, 115))
    ] + [(301, 1), (302, 1)]
    mixed_df = corpus_pipeline.run(
        spark,
        write_corpus(spark, tmp_path / "in", texts, labels, [(1, item)]),
        str(tmp_path / "out"),
    )

    stage_dfs = [
        spark.read.parquet(str(stage_dir))
        for stage_dir in sorted((tmp_path / "out").iterdir())
    ]
    assert all(
        df.columns
        == ["doc_id", "text", "lang", "source", "n_chars", *CONFLICTING_COLUMNS]
        for df in stage_dfs[:-1]
    )
    stage_rows = [df.collect() for df in stage_dfs]
    ids = [
        {doc_id for doc_id, _ in texts},
        *({row.doc_id for row in rows} for rows in stage_rows),
    ]
    assert [before - after for before, after in zip(ids[:4], ids[1:])] == [
        set(low_quality),
        {200},
        {201},
        {202},
    ]
    decontaminated = {row.doc_id: (row.text, row.n_chars) for row in stage_rows[3]}
    assert len(decontaminated) == len(stage_rows[3]) and decontaminated[0][0].endswith(
        FOOTER
    )
    assert all(
        decontaminated[doc_id] == (text, len(text))
        for doc_id, text in clean.items()
        if doc_id
    )
    assert ids[5] < ids[4] and mixed_df.filter("copy_no > 1").count() > 0


def test_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, [], [], [])
    ).isEmpty()


def test_rerun_resumes_after_last_completed_stage(spark, tmp_path):
    def fail(spark, docs_df, data_dir):
        return docs_df.filter("raise_error('the stage dies') IS NULL")

    def drop_first(spark, docs_df, data_dir):
        return docs_df.filter("doc_id > 1")

    data_dir = write_corpus(spark, tmp_path / "in", [(1, "one"), (2, "two")], [], [])
    out_dir = str(tmp_path / "out")
    with pytest.raises(Exception, match="the stage dies"):
        run_stages(spark, [("first", drop_first), ("second", fail)], data_dir, out_dir)
    assert_rows_equal(
        run_stages(
            spark, [("first", fail), ("second", drop_first)], data_dir, out_dir
        ).select("doc_id"),
        [(2,)],
    )
