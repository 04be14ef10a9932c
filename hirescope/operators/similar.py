"""Postings whose texts are most like each other.

A posting's text is a vector of term weights of length 1, and the similarity
of two postings is the product of their vectors. Equal texts are one vector,
so a text that thousands of postings share is searched once. The search is
exact and compares few pairs of blocks:

1. Vectors are sorted by their heaviest terms and cut into blocks, so that a
   block holds vectors that are alike.
2. Each block is searched on its own. That gives every vector a similarity
   that its final neighbours reach at least.
3. A block's largest weight of each term bounds the similarity to any of its
   vectors. A vector visits only the blocks whose bound reaches what it has.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirescope import session
from hirescope.operators.skills import distinct_texts, term_weights

# Vectors in one block, at about 2.4 kB each while it is searched.
BLOCK_TEXTS = 4096
# Tasks that the visitors of one block are dealt to.
SHARES = 8


def _matrix(terms: pd.Series, weights: pd.Series, n_terms: int) -> np.ndarray:
    out = np.zeros((len(terms), n_terms))
    if len(terms):
        rows = np.repeat(np.arange(len(terms)), terms.map(len))
        out[rows, np.concatenate(terms.to_list())] = np.concatenate(weights.to_list())
    return out


def _best(queries: pd.DataFrame, block: pd.DataFrame, n_terms: int, k: int) -> pd.DataFrame:
    """The ``k`` texts of a block that are most like each query, ties by their first posting; not the query itself."""
    block = block.sort_values("first_job")
    table, out = _matrix(block["terms"], block["weights"], n_terms).T, []
    docs, first = block["doc"].to_numpy(), block["first_job"].to_numpy()
    for at in range(0, len(queries), 512):
        part = queries.iloc[at:at + 512]
        # Rounded far below what counts, so that equal similarities tie.
        found = np.round(_matrix(part["terms"], part["weights"], n_terms) @ table, 12)
        found[part["doc"].to_numpy()[:, None] == docs] = 0
        for doc, row in zip(part["doc"], found):
            least = np.partition(row, -k)[-k] if k < len(row) else 0
            near = np.flatnonzero((row >= least) & (row > 0))
            near = near[np.argsort(-row[near], kind="stable")[:k]]
            out.append(pd.DataFrame({"doc": doc, "near": docs[near], "first_job": first[near], "similarity": row[near]}))
    return pd.concat(out) if out else pd.DataFrame(columns=["doc", "near", "first_job", "similarity"])


_FOUND = "doc string, near string, first_job string, similarity double"


def _nearest_texts(vectors: DataFrame, n_terms: int, k: int, block_texts: int) -> DataFrame:
    """``(doc, near, similarity)``: for each text the ``k`` others most like it, as far as they share a term."""
    n_blocks = math.ceil(vectors.count() / block_texts)
    if n_blocks > 1:
        by_weight = F.reverse(F.array_sort(F.arrays_zip("weights", "terms")))
        vectors = vectors.withColumn("lead", F.transform(F.slice(by_weight, 1, 3), lambda t: t["terms"]))
        vectors = vectors.repartitionByRange(n_blocks, "lead", "doc").drop("lead").withColumn("block", F.spark_partition_id())
    else:
        vectors = vectors.withColumn("block", F.lit(0))
    vectors = session.stored(vectors, "text-blocks")
    own = session.stored(vectors.groupBy("block").applyInPandas(lambda b: _best(b, b, n_terms, k), _FOUND), "near-texts")
    rank = F.row_number().over(Window.partitionBy("doc").orderBy(F.desc("similarity"), "first_job"))
    if n_blocks > 1:
        tops = (vectors.select("block", F.explode(F.arrays_zip("terms", "weights")).alias("t"))
                .groupBy("block", "t.terms").agg(F.max("t.weights").alias("most")))
        reach = own.groupBy("doc").agg(F.when(F.count("*") >= k, F.min("similarity")).otherwise(0.0).alias("reach"))
        # One row per block and term, at most: the bound of a text is summed over its own terms.
        bounds = (vectors.select("doc", F.col("block").alias("own"), F.explode(F.arrays_zip("terms", "weights")).alias("t"))
                  .join(tops, F.col("t.terms") == F.col("terms")).where("block <> own")
                  .groupBy("doc", "block").agg(F.sum(F.col("t.weights") * F.col("most")).alias("bound")))
        visits = (bounds.join(reach, "doc", "left").where(F.col("bound") >= F.coalesce("reach", F.lit(0.0)) - 1e-9)
                  .select("doc", F.col("block").alias("visited")))
        # Visitors of one block are dealt out, each share with the block's vectors.
        guests = vectors.drop("block").join(visits, "doc").withColumn("share", F.pmod(F.xxhash64("doc"), F.lit(SHARES)).cast("int"))
        hosts = vectors.select(*[F.col(c).alias(c) for c in ("doc", "terms", "weights", "first_job")], F.col("block").alias("visited"),
                               F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("share"))
        more = guests.groupBy("visited", "share").cogroup(hosts.groupBy("visited", "share")).applyInPandas(
            lambda q, b: _best(q, b, n_terms, k), _FOUND)
        own = own.unionByName(more)
    return own.withColumn("rank", rank).where(F.col("rank") <= k).select("doc", "near", "similarity")


def similar_postings(postings: DataFrame, k: int = 5, block_texts: int = BLOCK_TEXTS) -> DataFrame:
    """``(job_id, rank, similar_job_id, similarity)``: the ``k`` other postings most like each one.

    ``postings`` has one row per ``job_id`` with its ``cleaned_description``;
    blank ones take no part. Weights are those of the TF-IDF vocabulary of
    these postings. Ties go to the smaller id. Postings that share no
    vocabulary term with another have no row.
    """
    rows = session.stored(postings.where(F.trim("cleaned_description") != "").select(
        "job_id", "cleaned_description", F.sha2("cleaned_description", 256).alias("doc")), "posting-texts")
    texts = distinct_texts(rows.select(F.lit(0).alias("run"), "cleaned_description"), ["run"])
    vocab, weights = term_weights(texts, ["run"])
    # The vocabulary has a few hundred terms, whatever the number of postings.
    terms = sorted(r[0] for r in vocab.select("term").collect())
    number = F.array_position(F.array(*map(F.lit, terms)), F.col("term")).cast("int") - 1 if terms else F.lit(0)
    # A text's first k + 1 postings are enough: one of them may be the posting that asks.
    first = (rows.select("doc", "job_id", F.row_number().over(Window.partitionBy("doc").orderBy("job_id")).alias("n"))
             .where(F.col("n") <= k + 1).groupBy("doc").agg(F.array_sort(F.collect_list("job_id")).alias("jobs")))
    first = session.stored(first, "first-postings")
    vectors = (weights.select("doc", number.alias("term"), "weight").groupBy("doc")
               .agg(F.sort_array(F.collect_list(F.struct("term", "weight"))).alias("v"))
               .join(first, "doc").select("doc", F.col("v.term").alias("terms"), F.col("v.weight").alias("weights"),
                                          F.col("jobs")[0].alias("first_job")))
    vectors = session.stored(vectors, "text-vectors")
    near = _nearest_texts(vectors, len(terms), k, block_texts).unionByName(
        vectors.select("doc", F.col("doc").alias("near"), F.lit(1.0).alias("similarity")))
    rows_of = near.join(first.withColumnRenamed("doc", "near"), "near").select(
        "doc", F.explode("jobs").alias("job"), "similarity")
    ranked = rows_of.withColumn("n", F.row_number().over(Window.partitionBy("doc").orderBy(F.desc("similarity"), "job")))
    lists = ranked.where(F.col("n") <= k + 1).groupBy("doc").agg(F.array_sort(F.collect_list(F.struct("n", "job", "similarity"))).alias("near"))
    others = F.slice(F.filter("near", lambda x: x["job"] != F.col("job_id")), 1, k)
    return (rows.select("job_id", "doc").join(lists, "doc").select("job_id", F.posexplode(others).alias("at", "x"))
            .select("job_id", (F.col("at") + 1).alias("rank"), F.col("x.job").alias("similar_job_id"), F.col("x.similarity").alias("similarity")))
