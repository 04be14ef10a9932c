"""Language labels: held-out accuracy, mixed texts, scripts and odd rows."""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import functions as F

from hirescope.llm import language_id


def test_held_out_accuracy(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.learn(docs.where(~held))
    got = language_id.identify(docs.where(held), model).join(docs, "doc_id").where("lang is not null")
    right, n = got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 100 and right > 0.98


def test_mixed_texts_and_odd_rows(spark):
    rows = [("en", "the quick brown fox jumps over the lazy dog and then the other things"),
            ("fr", "le renard brun saute par-dessus le chien paresseux et puis les autres choses"),
            ("ru", "быстрая лиса прыгает через ленивую собаку и потом другие вещи"), (None, "x"), ("en", None)]
    model = language_id.learn(spark.createDataFrame(rows * 3, "lang string, text string"))
    assert model.languages == ["en", "fr", "ru"]
    en, fr, ru = (r[1] for r in rows[:3])
    texts = [None, "", "123 !?", f"{en}. {fr}", ru, "漢字", f"{en} {ru} {en}", "İ " + en]
    df = spark.createDataFrame([(i, t, "z") for i, t in enumerate(texts)], "doc_id int, text string, spans string")
    got = {r["doc_id"]: r for r in language_id.identify(df, model, penalty=4.0).collect()}
    assert [got[i]["lang_pred"] for i in (0, 1, 2)] == ["und"] * 3 and got[0]["score"] == 0
    assert [(s["lang"], texts[3][s["start"]:s["end"]]) for s in got[3]["spans"]] == [("en", en), ("fr", fr)]
    assert got[4]["lang_pred"] == "ru" and got[4]["score"] == 1 and got[5]["lang_pred"] in model.languages
    assert [s["lang"] for s in got[6]["spans"]] == ["en", "ru", "en"] and got[7]["lang_pred"] == "en"
    assert language_id.identify(df.limit(0), model).count() == 0
    empty = language_id.learn(spark.createDataFrame(rows, "lang string, text string").limit(0))
    assert {r["lang_pred"] for r in language_id.identify(df, empty).collect()} == {"und"}


def test_path_is_the_best_of_all():
    rng = np.random.default_rng(3)
    model = language_id.LanguageModel({x: (np.ones(language_id.BUCKETS), np.ones(len(language_id.SCRIPTS) + 2)) for x in "abc"})
    for _ in range(60):
        scores = rng.normal(0, 3, (6, 3))
        value = lambda p: sum(scores[i, x] for i, x in enumerate(p)) - 2.5 * sum(a != b for a, b in zip(p, p[1:]))
        best = max(map(value, itertools.product(range(3), repeat=6)))
        assert abs(value(model.label(scores, 2.5)) - best) < 1e-9


def test_rare_languages_are_learned_from_large_tables(spark):
    # The words are made up for the test.
    common = spark.range(20_000).selectExpr("concat('the common words ', id) as text", "'en' as lang")
    rare = spark.range(3).selectExpr("concat('слова редкие ', id) as text", "'ru' as lang")
    copies = spark.range(4000).selectExpr("'οι ίδιες λέξεις' as text", "'el' as lang")
    docs = common.unionByName(rare).unionByName(copies)
    model = language_id.learn(docs, sample_docs=20, language_docs=5)
    assert model.languages == ["el", "en", "ru"]
