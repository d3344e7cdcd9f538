"""Every stage of the corpus pipeline on odd rows: repeated and null ids, equal rows, null texts, extra columns, empty tables."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, place string, mixed_copies int, copies int, row string, root long"


def _docs(spark, rows):
    return spark.createDataFrame([(i, text, "en", source, "p", 1, 2, "r", 3) for i, text, source in rows], SCHEMA)


def _text(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(80))


@pytest.fixture(params=["built", "read"])
def given(request, spark, scratch):
    """The same rows, built in the session or read from Parquet."""
    def make(rows):
        docs = _docs(spark, rows)
        if request.param == "built":
            return docs
        docs.write.parquet(f"{scratch}/docs")
        return spark.read.parquet(f"{scratch}/docs")
    return make


@pytest.mark.parametrize("stage", [pipeline.drop_exact_copies, pipeline.drop_near_copies])
def test_one_row_of_each_text_stays(spark, given, stage):
    a, b, c, d = map(_text, range(4))
    docs = given([(1, a, "x"), (1, a, "x"), (None, b, "x"), (None, c, "x"), (None, b, "y"), (1, d, None), (7, None, "x"), (8, None, "x")])
    got = stage(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted((r.text or "", r.doc_id or 0) for r in got.collect()) == sorted([(a, 1), (b, 0), (c, 0), (d, 1), ("", 7)])


def test_sources_are_mixed_by_row(spark, given):
    rows = [(None if i % 3 == 0 else i % 7, _text(i), "ab"[i % 2]) for i in range(120)]
    got = pipeline.balance_sources(spark, given(rows), "")
    taken = {r.source: r["count"] for r in got.groupBy("source").count().collect()}
    assert got.columns == _docs(spark, []).columns and taken == {"a": 40, "b": 80}
    assert max(r["count"] for r in got.groupBy("text").count().collect()) <= 3


def test_quality_and_encoding_keep_equal_rows(spark, scratch, given):
    """Texts that shout are marked as bad; all are made up."""
    rows = [(i, _text(i).upper() + "!!" if i % 4 == 0 else _text(i), "x") for i in range(200)] + [(1, _text(1), "x"), (None, _text(5), "x")]
    spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(200)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    docs = given(rows)
    got = pipeline.keep_good_texts(spark, docs, scratch)
    assert got.columns == docs.columns and got.count() == 152
    assert pipeline.encode_texts(spark, got, scratch).where("n_tokens > 0").count() == 152


@pytest.mark.parametrize("stage", [pipeline.drop_exact_copies, pipeline.drop_near_copies, pipeline.balance_sources, pipeline.encode_texts])
def test_empty_table(spark, stage):
    assert stage(spark, _docs(spark, []), "").count() == 0
