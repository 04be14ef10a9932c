"""The corpus operators over a folder of tables, each with its production settings.

Every query takes ``(spark, root)``, reads the whole table ``<root>/<name>.parquet``
and reduces the operator's texts, spans and ids to digests and counts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm import (
    bpe, chat, decontamination, language_id, neighbours, ngram_join, packing, prefix_trie, secret_scan, substring_dedup, token_count, url_filter,
)

# The longest rule that covers a URL decides.
URL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _sha256(text) -> Column:
    return F.sha2(text, 256)


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """The rule and verdict for every page's URL."""
    return url_filter.judge_urls(_table(spark, root, "pages").select("page_id", "url"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict")


def rotated_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation from each participant's point of view."""
    return chat.rotate_perspectives(_table(spark, root, "conversations"))


def shared_beginnings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of conversations that begin alike, and what storing each beginning once would save."""
    rows = prefix_trie.prefixes(turns, conversations)
    return prefix_trie.trie(rows).join(prefix_trie.ending_digests(rows), ["a", "b"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", _sha256(F.lit(""))).alias("ends_sha256"))


def repeats_removed(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without 50-byte strings that earlier ones have."""
    return substring_dedup.remove_repeats(_table(spark, root, "documents")).select(
        "doc_id", "n_bytes",
        F.aggregate("removed", F.lit(0).cast("long"), lambda a, s: a + s["end"] - s["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), _sha256(F.col("kept")).alias("kept_sha256"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 90 % of their three-word shingles."""
    return ngram_join.near_duplicates(_table(spark, root, "documents"), words=3, percent=90)


def token_counts(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Tokens that the model makes of every document, and characters to a token."""
    docs = _table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    counted = token_count.count_tokens(docs, model or _tokenizer("piece_bpe_32k.model"), unigram=False)
    n_chars = F.length("text").cast("long")
    return counted.select("doc_id", n_chars.alias("n_chars"), "n_tokens",
                          F.try_divide(n_chars, "n_tokens").alias("chars_per_token"))


def encoded_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    path = tokenizer or _tokenizer("word_bpe_49k.json")
    tokens = bpe.decode(bpe.encode(_table(spark, root, "documents"), path), path)
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                         _sha256(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
                         _sha256(F.col("decoded")).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2048."""
    return packing.pack_documents(_table(spark, root, "documents"), tokenizer or _tokenizer("word_bpe_49k.json"), with_ids=False)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = _table(spark, root, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0")).select(
        "query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that belong to benchmark passages of ten words or more."""
    hits = decontamination.benchmark_hits(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    names = F.array_sort(F.col("items").cast("array<string>"))
    return hits.select("doc_id", F.col("n_words").cast("long").alias("n_words"), F.col("n_hit").cast("long").alias("n_hit"),
                       F.size("items").cast("long").alias("n_items"), _sha256(F.array_join(names, ",")).alias("items_sha256"),
                       (F.col("n_hit") > 0).alias("contaminated"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.learn(docs.where(~held_out))
    return language_id.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where each document has passwords, keys and random strings."""
    found = secret_scan.find_secrets(_table(spark, root, "documents").select("doc_id", "text"))

    def listed(spans) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("secrets", lambda s: s["kind"] != "entropy")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
                        _sha256(listed(base)).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
