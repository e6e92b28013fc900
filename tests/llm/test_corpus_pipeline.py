"""The corpus pipeline on a small table with odd rows, made up for the test."""

import os

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_stages_keep_whole_rows(spark, folder):
    given = spark.read.parquet(f"{folder}/documents.parquet")
    good = [r.text for r in given.where("lang = 'en' and length(text) between 400 and 4000").orderBy("doc_id").limit(6).collect()]
    odd = [(-1, None), (-2, ""), (-3, " ½ ²"), (None, good[0] + " Call +1 (415) 555-0132."), (-4, good[1] + " end"), (-4, good[1] + " end"), (-5, good[2] * 40)]
    clash = given.selectExpr("doc_id", "text", "lang", "source", "n_chars", "'mine' as quality_score", "1 as component_id", "2 as fingerprint")
    rows = spark.createDataFrame([(i, t, None, "test", 0, "mine", 1, 2) for i, t in odd], clash.schema)
    docs = clash.unionByName(rows)
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, folder)
        assert kept.columns == docs.columns
        kept = spark.createDataFrame(kept.collect(), docs.schema)
        assert 0 < kept.count() <= before.count()
        assert kept.where("quality_score = 'mine'").count() == kept.count()
        if name == "near duplicates":
            assert kept.count() == kept.select("doc_id", "text").distinct().count()
    texts = {r.text for r in kept.collect()}
    assert not texts & {None, "", " ½ ²"} and not any("555-0132" in t for t in texts)
    packed = corpus_pipeline.packed_documents(spark, kept, folder)
    assert packed.where("piece = 0").count() == kept.count()


def test_kept_keys_are_not_broadcast(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.distinct_documents(spark, docs, folder)
    assert "Broadcast" not in kept._jdf.queryExecution().executedPlan().toString()


def test_empty_table(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0


def test_rows_without_an_id_and_with_a_shared_one(spark, folder):
    rows = [(None, "alpha beta gamma delta epsilon"), (None, "one two three four five six"), (None, "one two three four five six"), (7, None), (8, "")]
    kept = corpus_pipeline.distinct_documents(spark, spark.createDataFrame(rows, "doc_id long, text string"), folder)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], rows[1], rows[3]], key=str)
