"""Every stage of the corpus pipeline on small made-up documents with odd rows."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, other_id int, lines string, row int, doc string"
LONG = "seven quiet lanterns stood along the old harbour wall that night while nobody came to light them again"


def table(spark, *rows):
    """Rows of id, text and language; the last columns clash with names that operators use."""
    rows = [(i, text, lang, "web", len(text or ""), 5, "own", 6, "own") for i, text, lang in rows]
    return spark.createDataFrame(rows, SCHEMA)


def texts(df):
    assert df.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    assert all((r["other_id"], r["lines"], r["row"], r["doc"]) == (5, "own", 6, "own") for r in df.collect())
    return sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=str)


def test_language_is_stored(spark):
    english, german = "the river and the stone were quiet", "der Fluss und die Steine waren still"
    docs = table(spark, (1, english, "en"), (2, german, "de"), (3, english + " again", None), (4, "12 !", "en"), (5, None, "de"), (None, german, None))
    kept = pipeline.known_language(spark, docs, "")
    assert {(r["doc_id"], r["lang"]) for r in kept.collect()} == {(1, "en"), (2, "de"), (3, "en"), (None, "de")}
    assert len(texts(kept)) == 4


def test_repeated_lines_go(spark):
    docs = table(spark, (1, "a shared line\nfirst", "en"), (2, "a shared line\nsecond", "en"), (3, "a shared line", "en"), (4, "", "en"))
    assert texts(pipeline.unique_lines(spark, docs, "")) == [(1, "a shared line\nfirst"), (2, "second"), (4, "")]


def test_one_document_of_each_group_stays(spark):
    other = "entirely different words about rivers and stones and maps"
    docs = table(spark, (7, LONG, "en"), (3, LONG, "en"), (3, LONG, "en"), (None, LONG, "en"), (None, other, "en"), (9, None, None))
    assert texts(pipeline.one_of_each_group(spark, docs, "")) == [(3, LONG), (9, None), (None, other)]


def test_benchmark_passages_go(spark, tmp_path):
    spark.createDataFrame([(1, LONG)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = table(spark, (1, "before " + LONG, "en"), (2, "clean text", "en"), (None, LONG, "en"), (None, "also clean", "en"), (3, None, None))
    assert texts(pipeline.no_benchmark_passages(spark, docs, str(tmp_path))) == [(2, "clean text"), (3, None), (None, "also clean")]


def test_whole_run_and_empty_tables(spark, tmp_path):
    pytest.importorskip("tokenizers")
    assert os.environ.get("TOKENIZER_DIR")
    spark.createDataFrame([(1, LONG)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = table(spark, (1, "a first clean document", "en"), (2, LONG, "en"), (3, "?", "en"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    kept = pipeline.run(spark, str(tmp_path)).collect()
    assert [r["doc_id"] for r in kept] == [1] and kept[0]["n_tokens"] == len(kept[0]["ids"]) // 4 > 0
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs.where(F.lit(False)), str(tmp_path)).count() == 0
