"""Conversations that begin alike, as a trie of their shared beginnings.

A node is a distinct sequence of first turns; its members are the conversations
that start with it. Sums over a node's subtree are rolled up by centroid
decomposition, which takes as many rounds as the logarithm of the size,
however deep the trie is. Finding centroids needs the weight of every subtree,
and counting gives it: the turns that a node's members have from there on.

Subtrees below a weight are rolled up whole, side by side in tasks. What is
above them is a small trie again, with their totals added to its nodes; it is
cut at a thousand times that weight, and so on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirescope import session

# Largest weight of a subtree that one task rolls up at the lowest level, and the step from one level to the next.
BLOCK_WEIGHT, LEVEL_STEP = 50_000, 1000


def prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``(conv_id, depth, a, b, pa, pb, chars, size)``: every beginning of every conversation, stored.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are in
    the order of ``turn``, nulls first; equal ones in that of role and text
    hash. Null roles and texts count as empty. ``conversations`` (``conv_id``)
    can name some that have no turns. Rows without an id are left out. ``a``
    and ``b`` are two 64-bit hashes of the turns so far, ``pa`` and ``pb``
    those without the last one, ``size`` the conversation's number of turns.
    Texts are hashed before anything is shuffled.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(
        "conv_id", F.lit(1).alias("real"), "turn", role.alias("role"), F.xxhash64(role, text).alias("x"),
        F.xxhash64(F.lit(7), text, role).alias("y"), F.length(text).cast("long").alias("chars"))
    ids = rows.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.where("conv_id is not null").select("conv_id"))
    rows = rows.unionByName(ids.distinct().withColumn("real", F.lit(0)).withColumn("chars", F.lit(0).cast("long")), allowMissingColumns=True)
    whole = Window.partitionBy("conv_id")
    order = whole.orderBy("real", F.asc_nulls_first("turn"), "role", "x", "y")
    rows = rows.select("conv_id", "real", "turn", "role", "x", "y", "chars", (F.row_number().over(order) - 1).cast("long").alias("depth"))
    # Hashes depend on the place, so their exclusive or does on the order.
    placed = lambda c: F.when(F.col("real") == 1, F.xxhash64("depth", c)).otherwise(F.lit(0).cast("long"))
    rows = rows.select("conv_id", "depth", "chars", placed("x").alias("x"), placed("y").alias("y"))
    upto = whole.orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.select("*", F.bit_xor("x").over(upto).alias("a"), F.bit_xor("y").over(upto).alias("b"), (F.count("*").over(whole) - 1).alias("size"))
    return session.stored(rows.select("conv_id", "depth", "a", "b", F.col("a").bitwiseXOR(F.col("x")).alias("pa"),
                                      F.col("b").bitwiseXOR(F.col("y")).alias("pb"), "chars", "size"), "prefixes")


def subtree_sums(parent: np.ndarray, depth: np.ndarray, weight: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of ``values`` (a row a node) over every subtree of a forest, by centroid decomposition.

    ``parent`` is -1 for tops; ``weight`` is that of a node's whole subtree and
    more than those of its children together. In each round every component is
    split at its centroid, the lowest node with half of the weight or more
    under it; what lies under the centroid is added to the path from there to
    the top.
    """
    n = len(parent)
    # Number the nodes so that every subtree is a range of its weight.
    family = np.argsort(parent, kind="stable")
    before = np.cumsum(weight[family]) - weight[family]
    new = np.ones(n, bool)
    new[1:] = parent[family[1:]] != parent[family[:-1]]
    low = np.empty(n, np.int64)
    low[family] = before - np.maximum.accumulate(np.where(new, before, 0))
    by_depth = np.argsort(depth, kind="stable")
    for rows in np.split(by_depth, np.flatnonzero(np.diff(depth[by_depth])) + 1):
        rows = rows[parent[rows] >= 0]
        low[rows] += low[parent[rows]] + 1
    order = np.argsort(low, kind="stable")
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    low, high = low[order], (low + weight)[order]
    parent = np.where(parent[order] < 0, -1, place[parent[order]])

    left, sums, values = weight[order].astype(np.int64), np.zeros_like(values), values[order]
    part, nodes = np.cumsum(parent < 0) - 1, np.arange(n)
    while len(nodes):
        # Nodes of one component side by side, each before those under it.
        by_part = np.argsort(part, kind="stable")
        nodes, part = nodes[by_part], part[by_part]
        start = np.flatnonzero(np.diff(part, prepend=-1))
        part = np.repeat(np.arange(len(start)), np.diff(np.append(start, len(nodes))))
        centroid = np.empty(len(start), np.int64)
        half = 2 * left[nodes] >= left[nodes[start]][part]
        centroid[part[half]] = nodes[half]  # the last one stays
        c = centroid[part]
        under, path = (low[nodes] >= low[c]) & (low[nodes] < high[c]), (low[nodes] <= low[c]) & (high[nodes] > low[c])
        total = np.add.reduceat(np.where(under[:, None], values[nodes], 0), start)
        sums[nodes[path]] += total[part[path]]
        above = path & (nodes != c)
        left[nodes[above]] -= left[c[above]]
        # The parts under the centroid's children go on by themselves, and so does what is left above.
        part = np.where(under, len(start) + np.cumsum(parent[nodes] == c), part)
        stays = nodes != c
        nodes, part = nodes[stays], part[stays]
    out = np.empty_like(sums)
    out[order] = sums
    return out


_NODE = ("a long, b long, pa long, pb long, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved long, top boolean")


def _rolled_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Finished nodes from those of whole components, which come side by side."""
    def finished(table: pa.Table) -> Iterator[pa.RecordBatch]:
        x = {c: table[c].to_numpy() for c in table.column_names}
        order = np.argsort(x["a"])
        at = order[np.minimum(np.searchsorted(x["a"], x["pa"], sorter=order), len(order) - 1)]
        inside = (x["a"][at] == x["pa"]) & (x["b"][at] == x["pb"]) & (x["depth"] > 0)
        parent = np.where(inside, at, -1)
        children = x["children"] + np.bincount(at[inside], minlength=len(at))
        values = np.stack([x["leaves"] + (children == 0), x["below"] + (x["n_convs"] - 1) * x["chars"]], 1)
        sums = subtree_sums(parent, x["depth"], x["weight"], values)
        columns = [*(pa.array(x[c]) for c in ("a", "b", "pa", "pb", "conv_id", "depth")), pa.array(x["conv_id"][at], mask=~inside),
                   pa.array(x["n_convs"]), *map(pa.array, (children, sums[:, 0], sums[:, 1], ~inside))]
        yield from pa.table(columns, [f.split()[0] for f in _NODE.split(", ")]).to_batches(50_000)

    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += len(batch)
        if n >= BLOCK_WEIGHT:
            table = pa.Table.from_batches(held).combine_chunks()
            component = table["component"].to_numpy()
            last = int(np.searchsorted(component, component[-1]))
            if last:
                yield from finished(table.slice(0, last))
            held, n = table.slice(last).to_batches(), 0
    if held:
        yield from finished(pa.Table.from_batches(held))


def trie(prefixes: DataFrame, block: int = BLOCK_WEIGHT, step: int = LEVEL_STEP) -> DataFrame:
    """One row per node of the trie of ``prefixes``, whose key is ``(a, b)``.

    ``conv_id`` is the smallest member, ``parent_conv_id`` that of the parent
    (null for the root), ``n_convs`` and ``n_children`` count members and
    children. Over the subtree, the node included, ``n_leaves`` counts nodes
    without children and ``saved`` adds up the characters of last turns that
    further members repeat. Without conversations there are no nodes.

    Members are added up where they are read, so a beginning that very many
    conversations share is a few rows in each shuffle. A task holds the nodes
    of one component: at most ``block``, or ``step`` times the longest
    conversation.
    """
    weight = F.sum(F.col("size") - F.col("depth") + 1)
    heavy = session.stored(prefixes.groupBy("a", "b").agg(weight.alias("weight")).where(F.col("weight") > block), "heavy-prefixes")
    heaviest = heavy.agg(F.max("weight")).first()[0] or 0
    level, top = F.lit(0), block
    n_levels = 1
    while top < heaviest:
        level, top, n_levels = level + F.when(F.col("weight") > top, 1).otherwise(0), top * step, n_levels + 1
    # On the way down a conversation the level only falls. The first node of a level is its component's top.
    first = F.first("a").over(Window.partitionBy("conv_id", "level").orderBy("depth"))
    nodes = (prefixes.join(heavy, ["a", "b"], "left").withColumn("level", level).withColumn("component", first)
             .groupBy("level", "component", "depth", "a", "b")
             .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("chars").alias("chars"),
                  F.max("pa").alias("pa"), F.max("pb").alias("pb"), weight.alias("weight")))
    nodes = session.stored(nodes, "trie-nodes")
    done: DataFrame | None = None
    for n in range(n_levels):
        own = nodes.where(F.col("level") == n)
        if done is None:
            own = own.withColumns({c: F.lit(0).cast("long") for c in ("children", "leaves", "below")})
        else:
            lower = (done.where("top").groupBy(F.col("pa").alias("a"), F.col("pb").alias("b"))
                     .agg(F.count("*").alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved").alias("below")))
            own = own.join(lower, ["a", "b"], "left").na.fill(0, ["children", "leaves", "below"])
        rolled = session.stored(own.repartition("component").sortWithinPartitions("component").mapInArrow(_rolled_up, _NODE), "trie-level")
        done = rolled if done is None else done.unionByName(rolled)
    # Only tops still lack their parent, which is one of the few nodes of higher levels.
    above = nodes.where("level > 0").select(F.col("a").alias("pa"), F.col("b").alias("pb"), F.col("conv_id").alias("above"))
    tops = done.where("top").join(above, ["pa", "pb"], "left").withColumn(
        "parent_conv_id", F.when(F.col("depth") > 0, F.col("above")))
    columns = ["a", "b", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved"]
    return done.where("not top").select(columns).unionByName(tops.select(columns))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each key, read in order and never held together."""
    key, digest, out = None, None, []
    for batch in batches:
        a, b, ids = (batch.column(i).to_numpy() for i in range(3))
        start = np.flatnonzero(np.append(True, (np.diff(a) != 0) | (np.diff(b) != 0)))
        for i, j in zip(start.tolist(), [*start[1:].tolist(), len(a)]):
            text = ",".join(map(str, ids[i:j].tolist())).encode()
            if (a[i], b[i]) == key:
                digest.update(b"," + text)
            else:
                if key:
                    out.append((*key, digest.hexdigest()))
                key, digest = (a[i], b[i]), hashlib.sha256(text)
        if len(out) > 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["a", "b", "ends_sha256"])
            out = []
    if key:
        out.append((*key, digest.hexdigest()))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["a", "b", "ends_sha256"])


def ending_digests(prefixes: DataFrame) -> DataFrame:
    """``(a, b, ends_sha256)``: for nodes where conversations end, the digest of their ids in ascending order.

    A digest reads its ids one after the other, so those of one node pass
    through one task; it keeps none of them.
    """
    ends = prefixes.where("depth = size").select("a", "b", "conv_id")
    return ends.repartition("a", "b").sortWithinPartitions("a", "b", "conv_id").mapInArrow(_digests, "a long, b long, ends_sha256 string")
