"""The pipeline's decisions on a small corpus, and on none."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_each_stage_takes_effect(spark, medium):
    # Texts and the credential are made up for the test.
    docs = spark.read.parquet(f"{medium}/documents.parquet").where("doc_id < 300")
    benchmark = spark.read.parquet(f"{medium}/benchmark.parquet").where("length(text) > 150").first()["text"]
    plain = max((r["text"] for r in docs.where("length(text) between 800 and 3000 and lang = 'en'").collect()), key=len)
    words = plain.split()
    random.Random(3).shuffle(words)
    fresh = " ".join(words)
    added = [(5001, None), (5002, "1234 !!"), (5003, fresh + " password=hunter2hunter2"), (5004, fresh + " more"),
             (5005, " ".join(reversed(words)) + " " + benchmark)]
    extra = spark.createDataFrame(added, "doc_id long, text string").withColumns(
        {"lang": F.lit(None).cast("string"), "source": F.lit("test"), "n_chars": F.length("text").cast("long")})
    docs = docs.unionByName(extra).withColumn("root", F.lit("kept"))
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = corpus_pipeline.session.stored(stage(spark, docs, medium), "test")
        if name != "tokens":
            assert docs.columns == columns
        seen[name] = {r["doc_id"] for r in docs.select("doc_id").collect() if r["doc_id"] > 5000}
        if name == "secrets":
            assert docs.where("doc_id = 5003").first()["text"] == fresh + " [SECRET]"
    assert seen == {"language": {5003, 5004, 5005}, "near duplicates": {5003, 5005}, "benchmark passages": {5003},
                    "secrets": {5003}, "tokens": {5003}}


def test_texts_in_unknown_scripts_are_dropped(spark, medium):
    # The texts are made up for the test.
    texts = [("en", "the quick brown fox"), ("fr", "le renard brun saute"), (None, "敏捷的棕色狐狸跳过懒狗"), (None, "สุนัขจิ้งจอก"),
             (None, "狐狸 and the dog"), (None, "the lazy dog"), (None, "12 !")]
    docs = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "doc_id long, lang string, text string")
    kept = corpus_pipeline.known_language(spark, docs, medium)
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 4, 5]


def test_rows_without_an_own_id_are_judged_too(spark, medium):
    # The texts are made up for the test.
    benchmark = spark.read.parquet(f"{medium}/benchmark.parquet").where("length(text) > 150").first()["text"]
    text = "a quick brown fox jumps over one lazy dog while seven other animals watch from the hill"
    rows = [(None, "en", text), (None, "en", text), (7, "en", text), (7, "en", text), (None, None, "12 !"), (None, "en", benchmark)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = corpus_pipeline.session.stored(stage(spark, docs, medium), "test")
    assert [tuple(r) for r in docs.collect()] == [(7, "en", text)]


def test_no_documents(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.session.stored(stage(spark, docs, medium), "test")
    assert docs.count() == 0


def test_encoding_and_decoding_do_not_share_a_task(spark, medium):
    """Each step of a task keeps a Python worker with its tables in memory."""
    docs = spark.read.parquet(f"{medium}/documents.parquet").limit(5)
    plan = corpus_pipeline.token_ids(spark, docs, medium)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1
