"""From raw documents to token ids, in five stages.

Each stage is a function of the session, the documents that the stage before
it kept, and the folder of tables. Its result is written as Parquet and reread
for the next one, so a stage never repeats the work of those before it. All
but the last return the columns of ``documents``; columns of other names pass
through. A null or repeated id, a null text and an empty table are fine.

A stage's own intermediate tables are deleted when the next stage begins, as
its result has been written by then.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope import session
from hirescope.llm import bpe, decontamination, language_id, ngram_join, secret_scan

# Tells rows apart within a stage, whatever their ids.
KEY = "__row_key"

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_left_behind: list[str] = []


def _tidy(stage: Stage) -> Stage:
    """The stage, which first deletes what the one before it has left."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        session.clean_up(spark, _left_behind)
        session.release_shuffles(spark)
        with session.folders_made() as made:
            out = stage(spark, docs, sf_dir)
        _left_behind[:] = made
        return out

    return run_stage


@_tidy
def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without any text in a known language.

    The languages are those that the documents are labelled with. A text with
    no letter of a script that one of them uses is in none of them.
    """
    rows = _keyed(docs)
    found = language_id.identify(rows, language_id.learn(rows), doc_id=KEY)
    return _only(rows, found.where("known > 0"))


@_tidy
def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group: that of the smallest id, if any has one."""
    rows = _keyed(docs)
    groups = ngram_join.near_duplicates(rows, doc_id=KEY).select(F.col("doc_id").alias(KEY), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", KEY)
    first = groups.join(rows.select(KEY, "doc_id"), KEY).groupBy("component_id").agg(F.min(order).alias("first"))
    return _only(rows, first.select(F.col(f"first.{KEY}").alias("doc_id")))


@_tidy
def without_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    rows = _keyed(docs)
    return _only(rows, decontamination.benchmark_hits(rows, benchmark, doc_id=KEY).where("n_hit = 0"))


@_tidy
def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces passwords, keys and tokens in the texts by a mark; every document stays."""
    found = docs.select(F.struct("*").alias("doc"), F.col("text").alias("text"))
    found = secret_scan.find_secrets(found)
    clean = secret_scan.redact(F.col("text"), F.col("secrets"))
    out = found.select(F.col("doc").withField("text", clean).alias("doc")).select("doc.*")
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


@_tidy
def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``(doc_id, ids, decoded)``: the token ids of each text, and what they decode to.

    The ids are stored before they are decoded, so that no task has the Python
    workers of both steps, each with its tables, in memory.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.decode(session.stored(bpe.encode(docs, path), "token-ids"), path)


STAGES = [
    ("language", known_language),
    ("near duplicates", without_near_duplicates),
    ("benchmark passages", without_benchmark_text),
    ("secrets", without_secrets),
    ("tokens", token_ids),
]


def _keyed(docs: DataFrame) -> DataFrame:
    """The rows with a key of their own, stored so that it stays the same."""
    return session.stored(docs.withColumn(KEY, F.monotonically_increasing_id()), "keyed-documents")


def _only(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """The keyed rows whose key is a ``doc_id`` of ``kept``, without the key."""
    return rows.join(kept.select(F.col("doc_id").alias(KEY)), KEY, "left_semi").drop(KEY)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, the result of each stored before the next."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = session.stored(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
