"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

The join is exact and has three steps:

1. Every text becomes a set of hashed n-grams; equal sets are one node. Two
   linked sets have most n-grams in common, so a set with too many n-grams
   that no other set has is settled. The others are compared by prefix: with
   all n-grams in one order, rarest first, linked sets share one of their
   first few. Sets that share such a key form candidate classes.
2. Each candidate text goes once to the block of its class, where a
   T-occurrence search finds the linked sets: the inverted lists of a query's
   rarest n-grams are merged with a heap, the long lists are only probed by
   binary search, and sets that reach the required overlap are kept.
3. Components of the links give each document its group.

Very common n-grams, estimated from a sample, come last in that order and are
never gathered in one task. That steers the cost only: any order is exact.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope import session
from hirescope.llm.bitsets import Members
from hirescope.llm.components import connected_components

# n-grams in one block of candidate texts (8 bytes each in memory).
BLOCK_GRAMS = 2_000_000
# Keys of sets that a task ties before they are shuffled.
KEYS_AT_ONCE = 500_000
# Texts whose sets are in memory together.
TEXTS_AT_ONCE = 500
# Documents that the common n-grams are estimated from, and the share of them that makes one common.
SAMPLE_DOCS, COMMON_SHARE = 4096, 0.01


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def gram_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of a text's word n-grams, A-Z in lower case.

    Words end at ASCII white space. A text with fewer words is one n-gram as a
    whole; one without words has none.
    """
    pieces = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not pieces:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, pieces), np.uint64, len(pieces))
    size = min(words, len(h))
    out = np.full(len(h) - size + 1, size, np.uint64)
    for i in range(size):
        out = _mixed(out + h[i:len(h) - size + 1 + i])
    return np.unique(out)


def prefix_length(n: int, percent: int) -> int:
    """How many first n-grams, in any common order, a set of ``n`` must show to share one with every linked set.

    A linked set lacks fewer of its n-grams than this.
    """
    return n * (100 - percent) // 100 + 1


def set_hash(grams: np.ndarray) -> int | None:
    """The id of a set, null for an empty one; 0 is left free."""
    return int(np.int64(np.uint64(xxhash.xxh3_64_intdigest(grams.tobytes())))) or 1 if len(grams) else None


def _rows(key: np.ndarray, a: np.ndarray) -> Iterator[pa.RecordBatch]:
    for at in range(0, len(key), 200_000):
        yield pa.RecordBatch.from_arrays([pa.array(c[at:at + 200_000], pa.int64()) for c in (key, a)], ["key", "a"])


def _shared(batches: Iterable[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(key, a, owners)``: the rows ``(key, a)`` whose key has several owners ``a``, and how many."""
    batches = list(batches)
    key, a = (np.concatenate([np.empty(0, np.int64), *(batch.column(i).to_numpy() for batch in batches)]) for i in range(2))
    order = np.lexsort((a, key))
    key, a = key[order], a[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (a[1:] != a[:-1])
    key, a = key[new], a[new]
    start = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.empty(0, np.int64)
    owners = np.diff(np.append(start, len(key)))
    owners = np.repeat(owners, owners)
    return key[owners > 1], a[owners > 1], owners[owners > 1]


def _sharing_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``set_id``: a row for each key of this task that the set shares with another.

    They are counted where all rows of a set meet. Counts of each task would be
    one row for a set and task, and the tasks grow in number with the input.
    """
    owner = _shared(batches)[1]
    for at in range(0, len(owner), 200_000):
        yield pa.RecordBatch.from_arrays([pa.array(owner[at:at + 200_000], pa.int64())], ["set_id"])


def _shared_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(set_id, owners, gram)`` of every n-gram that several sets have."""
    gram, owner, owners = _shared(batches)
    for at in range(0, len(gram), 200_000):
        yield pa.RecordBatch.from_arrays([pa.array(c[at:at + 200_000], pa.int64()) for c in (owner, owners, gram)],
                                         ["set_id", "owners", "gram"])


def _tied(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links every owner of a key to the key's smallest owner, which keeps the key.

    Rows are ``(key, a, b)``; with ``b = 0``, ``a`` is an owner of the key, others are
    links that pass. Run before a shuffle it leaves one owner of a key to a task.
    """
    batches = list(batches)
    if not batches:
        return
    key, a, b = (np.concatenate([batch.column(i).to_numpy() for batch in batches]) for i in range(3))
    links = b != 0
    passed = [(key[links], a[links], b[links])]
    key, a = key[~links], a[~links]
    order = np.lexsort((a, key))
    key, a = key[order], a[order]
    first = np.ones(len(key), bool)
    first[1:] = key[1:] != key[:-1]
    least = a[first][np.cumsum(first) - 1] if len(a) else a
    other = a != least
    pairs = np.unique(np.stack([a[other], least[other]], 1), axis=0)
    passed.append((pairs[:, 0] ^ pairs[:, 1], pairs[:, 0], pairs[:, 1]))
    passed.append((key[first], a[first], np.zeros(int(first.sum()), np.int64)))
    for columns in passed:
        for at in range(0, len(columns[0]), 200_000):
            yield pa.RecordBatch.from_arrays([pa.array(c[at:at + 200_000]) for c in columns], ["key", "a", "b"])


def linked_pairs(sets: list[np.ndarray], group: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between sets of the same group that connect all that are similar enough.

    A set needs no query of its own while it lies in the largest component of
    its group: a missing link would have to join two components, and each
    link is found from either end.
    """
    sizes = np.array([len(s) for s in sets])
    tokens, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(tokens, kind="stable")
    owner = owner[order]
    _, begin, count = np.unique(tokens[order], return_index=True, return_counts=True)
    which = np.empty(len(tokens), np.int64)
    which[order] = np.repeat(np.arange(len(begin)), count)
    offset = np.concatenate([[0], np.cumsum(sizes)])
    label, links = np.arange(len(sets)), []

    def query(q: int) -> None:
        lists = which[offset[q]:offset[q + 1]]
        lengths = count[lists]
        by_length = np.argsort(lengths, kind="stable")
        least = -(-percent * sizes[q] // 100)  # overlap with any linked set
        n_long = min(least - 1, int(least / (0.0085 * math.log2(1 + lengths.max()) + 1)))
        short, long = by_length[:len(lists) - n_long], by_length[len(lists) - n_long:]
        merged = heapq.merge(*(owner[begin[t]:begin[t] + count[t]].tolist() for t in lists[short] if count[t] > 1))
        probes = np.sort(sets[q][long])
        for c, hits in groupby(merged):
            if label[c] == label[q] or 100 * min(sizes[c], sizes[q]) < percent * max(sizes[c], sizes[q]):
                continue
            n = sum(1 for _ in hits)
            if n < least - n_long:
                continue
            at = np.searchsorted(sets[c], probes)
            n += int(np.count_nonzero(sets[c][np.minimum(at, sizes[c] - 1)] == probes))
            if 100 * n >= percent * (sizes[q] + sizes[c] - n):
                links.append((q, int(c)))
                label[label == label[c]] = label[q]

    for peers in (np.flatnonzero(group == g) for g in np.unique(group)):
        waiting = np.ones(len(peers), bool)
        while True:
            labels, numbers = np.unique(label[peers], return_counts=True)
            rest = np.flatnonzero(waiting & (label[peers] != labels[numbers.argmax()]))
            if not len(rest):
                break
            waiting[rest[0]] = False
            query(int(peers[rest[0]]))
    return links


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5,
                    percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Two documents are linked when the sets of their word n-grams have a
    Jaccard similarity of ``percent`` or more; ``component_id`` is the smallest
    id that can be reached over links. Null, empty and blank texts have an
    empty set and stay alone. Repeated rows give repeated rows, and a null id
    stays null and is no group's smallest. Sets are told apart by 64-bit
    hashes: among n different sets, two get mixed up with a probability of
    about n * n / 2 ** 65.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    # The first pass looks at every n-th n-gram only: a set that has too many of its own among them is settled.
    every = max(1, 40 // max(1, 100 - percent))

    def seen(grams: np.ndarray) -> np.ndarray:
        """The n-grams of the first pass."""
        return grams[grams % np.uint64(every) == 0]

    def rare(grams: np.ndarray) -> np.ndarray:
        return grams[~np.isin(grams, common, assume_unique=True)] if len(common) else grams

    def hashed(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, TEXTS_AT_ONCE) for b in frames for at in range(0, len(b), TEXTS_AT_ONCE)):
            sets = [gram_set(t.as_py(), words) for t in batch.column("text")]
            rares = [rare(s) for s in sets]
            numbers = [map(len, sets), map(len, rares), (len(seen(r)) for r in rares), map(set_hash, sets)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(list(c), pa.int64()) for c in numbers)],
                                             ["doc_id", "n_shingles", "n_rare", "n_seen", "set_id"])

    def owned(frames: Iterator[pa.RecordBatch], some: Callable[[np.ndarray], np.ndarray]) -> Iterator[pa.RecordBatch]:
        """``(key, a)``: some n-grams of each set with its id, once for all equal sets that are read together."""
        for batch in frames:
            done: set[int] = set()
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                grams = (gram_set(t.as_py(), words) for t in batch.column("text").slice(at, TEXTS_AT_ONCE))
                keys = {i: some(s).view(np.int64) for i, s in ((set_hash(s), s) for s in grams) if i is not None and i not in done}
                done.update(keys)
                if keys:
                    yield from _rows(np.concatenate(list(keys.values())), np.repeat(np.array(list(keys)), [len(k) for k in keys.values()]))

    def last_keys(grams: np.ndarray) -> np.ndarray:
        """Common n-grams among the first of a set, which few sets have."""
        n = prefix_length(len(grams), percent) - len(rare(grams))
        return grams[np.isin(grams, common, assume_unique=True)][:n] if n > 0 else grams[:0]

    def tied(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows ``(key, a)`` as links, tied among those that are read together."""
        held, n = [], 0
        for batch in frames:
            held.append(pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.zeros(len(batch), np.int64))], ["key", "a", "b"]))
            n += len(batch)
            if n >= KEYS_AT_ONCE:
                yield from _tied(held)
                held, n = [], 0
        yield from _tied(held)

    def sampled(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for t in frame["text"]:
                yield pd.DataFrame({"gram": gram_set(t, words).view(np.int64)})

    n_docs = texts.count()
    share = min(1.0, SAMPLE_DOCS / max(1, n_docs))
    sample = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)).select("text")
    often = (sample.mapInPandas(sampled, "gram long").groupBy("gram").count()
             .where(F.col("count") > max(8, COMMON_SHARE * share * n_docs)).select("gram"))
    common = np.sort(np.array([r[0] for r in often.collect()], np.int64).view(np.uint64))

    id_type = texts.schema["doc_id"].dataType.simpleString()
    known = session.stored(texts.mapInArrow(
        hashed, f"doc_id {id_type}, n_shingles long, n_rare long, n_seen long, set_id long"), "gram-sets")
    most = F.floor(F.col("n") * (100 - percent) / 100) + 1
    first = known.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), *[F.first(c).alias(n) for c, n in (("n_shingles", "n"), ("n_rare", "n_rare"), ("n_seen", "n_seen"))])
    pairs = "key long, a long"
    numbers = (texts.select("text").mapInArrow(lambda f: owned(f, lambda s: seen(rare(s))), pairs).repartition("key")
               .mapInArrow(_sharing_sets, "set_id long").repartition("set_id").groupBy("set_id").agg(F.count(F.lit(1)).alias("shared")))
    open_ = session.stored(first.join(numbers, "set_id", "left").where(F.col("n_seen") - F.coalesce("shared", F.lit(0)) < most)
                           .drop("shared", "n_seen"), "open-sets")

    left = Members(open_, "doc_id").keep(texts, "doc_id").select("text")
    shared = (left.mapInArrow(lambda f: owned(f, rare), pairs).repartition("key")
              .mapInArrow(_shared_keys, "set_id long, owners long, gram long")
              .groupBy("set_id").agg(F.array_sort(F.collect_list(F.struct("owners", "gram"))).alias("grams")))
    # A set's own n-grams are the rarest; they take the first places, and nobody else has them.
    places = F.least(most, "n_rare") - F.col("n_rare") + F.size("grams")
    keys = (open_.join(shared, "set_id").where(places > 0)
            .select(F.explode(F.slice("grams", F.lit(1), places.cast("int"))["gram"]).alias("key"), F.col("set_id").alias("a")))
    schema = "key long, a long, b long"
    keys = keys.mapInArrow(tied, schema)
    keys = keys.unionByName(left.mapInArrow(lambda f: tied(owned(f, last_keys)), schema)) if len(common) else keys
    # Links are stored before their components are searched: a task that does both has two Python workers in memory.
    candidates = connected_components(session.stored(
        keys.repartition("key").mapInArrow(_tied, schema).where("b <> 0").select("a", "b"), "candidate-links"))

    # One text for each set; classes are packed into blocks, and a class that
    # is too large for one is cut into chunks that meet pair by pair.
    chosen = session.stored(candidates.join(open_, candidates["node"] == open_["set_id"])
                             .select("set_id", "root", "doc_id", "n"), "candidates")
    weights = chosen.groupBy("root").agg(F.sum("n").alias("grams"))
    n_blocks = math.ceil((chosen.agg(F.sum("n")).first()[0] or 0) / BLOCK_GRAMS * 8) or 1
    chunks = F.ceil(F.col("grams") / BLOCK_GRAMS).cast("int")
    own = F.pmod(F.xxhash64("set_id"), chunks).cast("int")
    placed = chosen.join(weights, "root").select(
        "set_id", "root", "doc_id", chunks.alias("chunks"), own.alias("chunk"),
        F.explode(F.sequence(F.lit(0), chunks - 1)).alias("other"))
    placed = placed.select(
        "set_id", "root", "doc_id",
        F.when(F.col("chunks") == 1, F.pmod(F.xxhash64("root"), F.lit(n_blocks))).otherwise(F.col("root")).alias("block"),
        F.least("chunk", "other").alias("i"), F.greatest("chunk", "other").alias("j"))

    def search(block: pd.DataFrame) -> pd.DataFrame:
        block = block.drop_duplicates("set_id")
        sets = [gram_set(t, words) for t in block.pop("text")]
        ids = block["set_id"].to_numpy()
        pairs = linked_pairs(sets, block["root"].to_numpy(), percent)
        return pd.DataFrame([(ids[a], ids[b]) for a, b in pairs], columns=["a", "b"], dtype="int64")

    # Few texts are candidates; the others are dropped before the join shuffles them.
    wanted = Members(chosen, "doc_id").keep(texts, "doc_id")
    links = (placed.join(wanted, "doc_id")
             .groupBy("block", "i", "j").applyInPandas(search, "a long, b long"))
    groups = connected_components(session.stored(links, "similar-sets"))
    nodes = known.select("doc_id", "n_shingles", "set_id")
    rooted = nodes.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "root", F.coalesce("root", "set_id"))
    least = rooted.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rooted.join(least, "root", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
        .alias("component_id"))
