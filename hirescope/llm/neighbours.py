"""Approximate nearest neighbours by counting collisions of single projections.

Every vector is projected on a number of random lines, and each line keeps its
vectors in sorted order. A search opens a window around the query on every
line and counts in how many windows a vector lies. Near vectors lie in most of
them. Those that reach the collision threshold are verified with the original
vectors. Then the windows grow, which acts like hashing anew with wider
buckets, until the neighbours found are nearer than the radius that the
windows stand for.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LINES = 64
# Half a window's width for each unit of the radius searched, and how often a
# vector at just that distance lies inside it: a standard normal within 1.2.
HALF_WIDTH, INSIDE = 1.2, 0.7699
# Standard deviations that the threshold lies below the collisions expected at
# the radius; 1.9 misses about 7 % of the vectors there, and fewer nearer by.
MARGIN = 1.5
RADII = (0.3, 1.0, 1.1, 1.2, 1.35, 1.6)
# Vectors to a shard and queries to a block.
SHARD_ROWS, BLOCK_QUERIES = 25_000, 5_000


class Shard:
    """Sorted projections of some vectors of one length."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, lines: int = LINES):
        self.ids, self.vectors = ids, vectors
        self.norms = np.sqrt((vectors * vectors).sum(1))
        self.directions = np.random.default_rng(7).standard_normal((vectors.shape[1], lines))
        places = (vectors / self.norms[:, None]) @ self.directions
        self.order = np.argsort(places, axis=0, kind="stable").T.astype(np.int32).copy()
        # All lines end to end, a fixed distance apart, so that one search covers them.
        self.apart = 100.0 * np.arange(lines)
        self.places = (np.sort(places, axis=0).T + self.apart[:, None]).ravel()
        self.order = self.order.ravel()
        self.threshold = math.floor(lines * INSIDE - MARGIN * math.sqrt(lines * INSIDE * (1 - INSIDE)))

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of the ``k`` nearest found, nearest first, ties to smaller ids."""
        norm = np.sqrt((query * query).sum())
        centre = (query / norm) @ self.directions + self.apart
        low = high = np.searchsorted(self.places, centre)
        collisions = np.zeros(len(self.ids), np.int64)
        waiting = self.ids != query_id
        found_ids, found = np.empty(0, self.ids.dtype), np.empty(0)
        for radius in (*RADII, math.inf):
            if radius < math.inf:
                reach = radius * HALF_WIDTH
                wider = np.searchsorted(self.places, centre - reach), np.searchsorted(self.places, centre + reach, "right")
                rings = [self.order[a:b] for ends in ((wider[0], low), (high, wider[1])) for a, b in zip(*map(np.ndarray.tolist, ends))]
                collisions += np.bincount(np.concatenate(rings), minlength=len(self.ids))
                low, high = wider
                near = np.flatnonzero(waiting & (collisions >= self.threshold))
            else:
                near = np.flatnonzero(waiting)
            waiting[near] = False
            # A fast product finds those worth an exact one, which doesn't depend on a row's place.
            rough = self.vectors[near] @ query / (self.norms[near] * norm)
            if len(near) > k:
                near = near[rough >= np.partition(rough, -k)[-k] - 1e-9]
            scores = (self.vectors[near] * query).sum(1) / (self.norms[near] * norm)
            found_ids, found = np.append(found_ids, self.ids[near]), np.append(found, scores)
            best = np.lexsort((found_ids, -found))[:k]
            found_ids, found = found_ids[best], found[best]
            if len(found) == k and math.sqrt(max(0.0, 2 - 2 * found[-1])) <= radius:
                break
        return found_ids, found


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, vec_id: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` rows of largest cosine found for each query.

    Both tables hold ids and arrays of numbers. Every vector is indexed. The
    queries are searched in blocks against shards of the vectors, so a task
    holds one of each. A query never finds rows with its own id. Vectors that
    are null, empty, zero or hold null or non-finite numbers take no part, and
    vectors of different lengths don't meet. Equal scores go to the smaller id.
    A repeated row counts once.
    """
    def clean(df: DataFrame) -> DataFrame:
        v = F.col(vector).cast("array<double>")
        sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
        return (df.where(F.col(vec_id).isNotNull() & sound).select(F.col(vec_id).cast("long").alias("id"), v.alias("v"))
                .dropDuplicates(["id"]))

    rows, asked = clean(vectors), clean(queries)
    shards = math.ceil(vectors.count() / SHARD_ROWS) or 1
    blocks = math.ceil(queries.count() / BLOCK_QUERIES) or 1
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    key = ["shard", "block", "dims"]
    rows = rows.select("id", "v", F.size("v").alias("dims"), F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"),
                       each(blocks).alias("block"))
    asked = asked.select("id", "v", F.size("v").alias("dims"), F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"),
                         each(shards).alias("shard"))

    def search(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(shard) and len(block):
            index = Shard(shard["id"].to_numpy(), np.stack(shard["v"].to_numpy()))
            for query_id, query in zip(block["id"], block["v"]):
                ids, scores = index.search(query_id, np.asarray(query), k)
                out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    found = rows.groupBy(key).cogroup(asked.groupBy(key)).applyInPandas(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
