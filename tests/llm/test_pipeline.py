"""Each stage of the corpus pipeline on small documents with known results.

All texts and labels here are made up for the tests.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def _text(rng, letters, n):
    return " ".join("".join(rng.choices(letters, k=5)) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rng = random.Random(8)
    rows = [(i, _text(rng, "aeioulmn" if i % 2 else "krstxzug", 80), "xx" if i % 2 else "yy", "ab"[i % 4 > 1]) for i in range(120)]
    shared = _text(rng, "aeioulmn", 60)
    rows += [(200, rows[1][1], "xx", "a"), (201, f"{rows[3][1]} {shared}", "xx", "a"), (202, f"{rows[5][1][:200]} {shared}", "xx", "b"), (203, "12 34 !", "xx", None), (204, None, None, None)]
    spark.createDataFrame([(i, t, lang, s, len(t or "")) for i, t, lang, s in rows], COLUMNS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(0, 120, 3)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def _run(spark, folder, stage, docs=None):
    docs = spark.read.parquet(f"{folder}/documents.parquet") if docs is None else docs
    out = dict(corpus_pipeline.STAGES)[stage](spark, docs, folder)
    assert stage == "tokens" or out.columns == docs.columns
    return out


def test_texts_of_no_language_go(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("score", F.lit("own"))
    got = {r.doc_id: r for r in _run(spark, folder, "known_language", docs).collect()}
    assert set(got) == {*range(120), 200, 201, 202} and got[0].score == "own"


def test_one_of_each_group_stays(spark, folder):
    left = {r.doc_id for r in _run(spark, folder, "one_of_each_group").collect()}
    assert len(left & {1, 200}) == 1 and left | {1, 200} == {*range(120), *range(200, 205)}


def test_passages_stay_once(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id in (201, 202, 0)")
    got = {r.doc_id: r for r in _run(spark, folder, "passages_once", docs).collect()}
    before = {r.doc_id: r.text for r in docs.collect()}
    assert got[0].text == before[0] and got[201].text == before[201]
    assert got[202].text.split() == before[202].split()[:-60] and got[202].n_chars == len(got[202].text)


def test_sources_are_mixed(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id < 120")
    words = {r.source: r.n for r in _run(spark, folder, "mixed_sources", docs).groupBy("source").agg(F.sum(F.size(F.split("text", " "))).alias("n")).collect()}
    assert words["a"] == pytest.approx(9600 * 5 / 7, abs=80) and words["b"] == pytest.approx(9600 * 2 / 7, abs=80)


def test_all_stages_together(spark, folder):
    got = corpus_pipeline.run(spark, folder)
    assert got.columns == ["doc_id", "source", "ids", "n_tokens"]
    assert got.where("n_tokens <> size(ids) or n_tokens = 0").count() == 0 and got.count() > 100
