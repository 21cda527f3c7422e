"""Every stage of the corpus pipeline on small tables, odd rows included."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int, quality_score string, n_lines_removed string, kept string"


def prose(seed: int, count: int = 40) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 7))) for _ in range(count))


@pytest.fixture
def table(spark):
    def make(texts: dict[int | None, str | None]):
        return spark.createDataFrame([(i, text, "en", "web", len(text or ""), "a", "b", "c") for i, text in texts.items()], COLUMNS)

    return make


@pytest.fixture
def folder(spark, table, tmp_path):
    """Labelled documents, of which every third is noise made up for the test, and one benchmark item."""
    texts = {i: prose(i) if i % 3 else (prose(i).upper() + "!! ### ") * 2 for i in range(150)}
    table(texts).write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in texts], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, prose(900, 20))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def kept(spark, stage, docs, folder) -> dict[int | None, str | None]:
    result = stage(spark, docs, folder)
    assert result.columns == docs.columns
    rows = result.collect()
    assert all((row.quality_score, row.n_lines_removed, row.kept) == ("a", "b", "c") for row in rows)
    return {row.doc_id: row.text for row in rows}


def test_only_good_documents_stay(spark, table, folder):
    docs = table({1: prose(501), 2: (prose(502).upper() + "!! ### ") * 2, None: prose(503)})
    assert kept(spark, corpus_pipeline.keep_good, docs, folder).keys() == {1, None}


def test_repeated_lines_and_what_they_leave_empty_go(spark, table, folder):
    first, other = prose(1), prose(2)
    docs = table({1: first, 2: f"{first}\n{other}", 3: first, 4: None, 5: ""})
    assert kept(spark, corpus_pipeline.drop_repeated_lines, docs, folder) == {1: first, 2: other, 4: None, 5: ""}


def test_one_of_each_group_stays(spark, table, folder):
    text = prose(1, 200)
    docs = table({1: text, 2: text + " end", 3: prose(2), 4: None, 5: "", None: prose(3)})
    assert kept(spark, corpus_pipeline.drop_near_duplicates, docs, folder).keys() == {1, 3, 4, 5, None}


def test_documents_with_benchmark_passages_go(spark, table, folder):
    docs = table({1: f"{prose(1)} {prose(900, 20)} {prose(2)}", 2: prose(3), 3: None, 4: "", None: prose(4)})
    assert kept(spark, corpus_pipeline.drop_benchmark_leaks, docs, folder).keys() == {2, 3, 4, None}


def test_every_stage_takes_an_empty_table(spark, table, folder):
    docs = table({1: "x"}).where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
