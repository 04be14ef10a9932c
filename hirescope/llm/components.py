"""Connected components of a large set of links, by repeated contraction."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope import session

# Links of one task that are contracted together, at most (16 bytes each). No more than these end the rounds.
LINKS_AT_ONCE = 1_000_000


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same nodes as ``a`` and ``b`` do: each node with the smallest of its component."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        if (low == high).all():
            break
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
    child = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[child], nodes[root[child]]


def _forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces the links of a task by few that connect the same nodes."""
    def contracted() -> pa.RecordBatch:
        a, b = (np.concatenate([x.column(i).to_numpy() for x in held]) for i in range(2))
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in forest(a, b)], ["a", "b"])

    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += len(batch)
        if n >= LINKS_AT_ONCE:
            yield contracted()
            held, n = [], 0
    if n:
        yield contracted()


def _rooted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(node, parent)`` for every node of links that all are in this task; the parent is the root."""
    for few in _forests(batches):
        child, root = (few.column(i).to_numpy() for i in range(2))
        roots = np.unique(root)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([x, roots])) for x in (child, root)], ["node", "parent"])


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links (a, b)``, whole numbers; the root is a node of its component.

    In each round every node is merged into the first of its neighbours and
    itself, in an order drawn anew, and links between merged nodes disappear;
    a random order leaves a fixed share of the nodes even of a long chain.
    Each task first reduces its own links to a forest, so most are gone before
    the first shuffle. The aggregates are partial: a node with very many links
    is never gathered in one task. The rounds end when the links that are left
    are no more than a task contracts at once, which spares the driver the
    plans of many tiny rounds. Nulls and links of a node to itself are ignored;
    repeated links change nothing.
    """
    both_ways = F.expr("explode(array(struct(a AS node, b AS other), struct(b AS node, a AS other)))").alias("l")
    links = session.stored(links.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a <> b")
                           .mapInArrow(_forests, "a long, b long"), "links")
    merged: list[DataFrame] = []
    while links.count() > LINKS_AT_ONCE:
        order = lambda node: F.xxhash64(F.lit(len(merged)), F.col(node))
        first = F.when(order("node") > F.min(order("other")), F.min_by("other", order("other"))).otherwise(F.col("node"))
        parents = session.stored(links.select(both_ways).select("l.*").groupBy("node").agg(first.alias("parent")), "parents")
        ends = {x: parents.select(F.col("node").alias(x), F.col("parent").alias(f"{x}2")) for x in ("a", "b")}
        links = session.stored(links.join(ends["a"], "a").join(ends["b"], "b").where("a2 <> b2")
                               .select(F.col("a2").alias("a"), F.col("b2").alias("b")).mapInArrow(_forests, "a long, b long"), "links")
        merged.append(parents)
    roots = links.coalesce(1).mapInArrow(_rooted, "node long, parent long").withColumnRenamed("parent", "root")
    # A parent of one round is a node of the next, unless it is a root already.
    while merged:
        later = roots.withColumnRenamed("node", "parent")
        roots = merged.pop().join(later, "parent", "left").select("node", F.coalesce("root", "parent").alias("root"))
    return session.stored(roots, "roots")
