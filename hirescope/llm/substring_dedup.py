"""Removal of byte strings that an earlier document already has.

A byte is removed when a string of ``length`` bytes covers it that also starts
in a document with a smaller id. Comparing every string with every other needs
suffix arrays; a few steps keep them small and let them work apart:

1. Every window of ``length`` bytes has a smallest hash of ``GRAM`` bytes.
   Equal windows have the same one, so windows whose hash occurs in a single
   document are settled. Neighbouring windows mostly share their hash and
   travel as one stretch.
2. The other stretches go to shards by that hash. Equal windows therefore meet
   in one shard, whichever documents they come from.
3. Each shard sorts its suffixes by Larsson-Sadakane refinement and finds the
   common prefixes of neighbours by Kasai's rule. Where a partition holds
   several shards, their sorted strings are merged by binary search.
4. What is covered is cut out of the documents.

Equal stretches are reduced to the one of the smallest id before each shuffle,
so a passage that very many documents share stays small.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope import session
from hirescope.llm.bitsets import Members

LENGTH, GRAM = 50, 24
# Bytes of text hashed at a time, and bytes to a suffix array.
SLICE_BYTES, SHARD_BYTES = 2_000_000, 1_000_000
# Slices whose stretches are compared before they are shuffled.
SLICES_AT_ONCE = 6
# The text of shared stretches is compared in so many turns, by hash, so that less of it is on disk at once.
TURNS = 2
LANES = 4096
# Windows in one stretch at most.
MAX_RUN = 200

_BYTE_HASH = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)


def stretches(texts: list[bytes], length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """``(hash, text, first, n)``: runs of ``n`` windows from ``first`` on with one smallest hash."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < length:
        return tuple(np.empty(0, t) for t in (np.uint64, np.int64, np.int64, np.int64))
    h, parts, size = _BYTE_HASH[data], {}, 1
    while size <= GRAM:  # hashes of 1, 2, 4, ... bytes; those that add up to GRAM are put together
        parts[size] = h
        step = np.uint64(pow(0x9E3779B97F4A7C15, size, 1 << 64))
        h, size = h[:-size] * step + h[size:], size * 2
    gram, done = None, 0
    for size in sorted(parts, reverse=True):
        if GRAM & size:
            part = parts[size][done:]
            step = np.uint64(pow(0x9E3779B97F4A7C15, size, 1 << 64))
            gram = part if gram is None else gram[:len(part)] * step + part[:len(gram)]
            done += size
    gram = (gram ^ (gram >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    gram ^= gram >> np.uint64(32)
    width, size = length - GRAM + 1, 1
    while size * 2 <= width:
        gram, size = np.minimum(gram[:-size], gram[size:]), size * 2
    if width > size:
        gram = np.minimum(gram[:size - width], gram[width - size:])
    ends = np.cumsum([len(t) for t in texts])
    begins = ends - [len(t) for t in texts]
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])[:len(gram)]
    inside = np.flatnonzero(np.arange(len(gram)) + length <= ends[owner])
    if not len(inside):
        return tuple(np.empty(0, t) for t in (np.uint64, np.int64, np.int64, np.int64))
    key, owner, at = gram[inside], owner[inside], inside - begins[owner[inside]]
    new = np.ones(len(inside), bool)
    new[1:] = (key[1:] != key[:-1]) | (owner[1:] != owner[:-1])
    start = np.flatnonzero(new)
    n = np.diff(np.append(start, len(inside)))
    # Long runs, as in text that repeats itself, are cut.
    pieces = -(-n // MAX_RUN)
    step = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start, n = np.repeat(start, pieces) + step * MAX_RUN, np.minimum(np.repeat(n, pieces) - step * MAX_RUN, MAX_RUN)
    return key[start], owner[start], at[start], n


def suffix_array(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions sorted by their next ``depth`` bytes or more, and the rank of each position.

    Larsson-Sadakane: after each round suffixes are sorted by twice as many
    bytes, and only groups that are still equal are sorted again, by the rank
    of what follows. Bytes after the end count as zero.
    """
    n = len(data)
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for i in range(8):
        key = (key << np.uint64(8)) | padded[i:n + i]
    order = np.argsort(key, kind="stable")
    first = np.ones(n, bool)
    first[1:] = key[order[1:]] != key[order[:-1]]
    rank, sorted_by = np.empty(n, np.int64), 8
    rank[order] = np.maximum.accumulate(np.where(first, np.arange(n), 0))
    while sorted_by < depth:
        single = first & np.append(first[1:], True)
        places = np.flatnonzero(~single)
        if not len(places):
            break
        suffix = order[places]
        after = suffix + sorted_by
        follow = np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        group = rank[suffix]
        by = np.lexsort((follow, group))
        suffix, follow, group = suffix[by], follow[by], group[by]
        order[places] = suffix
        new = np.ones(len(places), bool)
        new[1:] = (follow[1:] != follow[:-1]) | (group[1:] != group[:-1])
        first[places] = new
        rank[suffix] = np.maximum.accumulate(np.where(new, places, 0))
        sorted_by *= 2
    rank[order] = np.arange(n)
    return order, rank


def common_prefixes(data: np.ndarray, order: np.ndarray, rank: np.ndarray, most: int) -> np.ndarray:
    """How many bytes, up to ``most``, each suffix shares with the one before it in sorted order.

    Kasai: going through the text, the next suffix shares at least one byte
    less than this one did. Many stretches of the text advance side by side.
    The order settles little more than ``most`` bytes, so where that many were
    shared, this holds only if the suffix before has also moved on by one.
    """
    n = len(data)
    padded = np.concatenate([data, np.zeros(most + 1, np.uint8)])
    lanes = min(LANES, n)
    steps = -(-n // lanes)
    shared, lcp, last = np.zeros(lanes, np.int64), np.zeros(n, np.int64), np.full(lanes, -1)
    for step in range(steps):
        at = np.arange(lanes) * steps + step
        lane = np.flatnonzero(at < n)
        at = at[lane]
        before = order[np.maximum(rank[at] - 1, 0)]
        known = (rank[at] > 0) & ((shared[lane] < most) | (before == last[lane] + 1))
        have = np.where(known, np.maximum(shared[lane] - 1, 0), 0)
        going = np.flatnonzero((rank[at] > 0) & (have < most))
        while len(going):
            a, b = at[going] + have[going], before[going] + have[going]
            going = going[(np.maximum(a, b) < n) & (padded[a] == padded[b])]
            have[going] += 1
            going = going[have[going] < most]
        shared[lane], last[lane] = have, before
        lcp[rank[at]] = have
    return lcp


class Shard:
    """The distinct strings of some pieces of text, sorted, with the smallest owner of each."""

    def __init__(self, pieces: list[bytes], owners: np.ndarray, length: int):
        data = np.frombuffer(b"".join(pieces), np.uint8)
        sizes = np.array([len(p) for p in pieces])
        ends = np.repeat(np.cumsum(sizes), sizes)
        self.owner = np.repeat(owners, sizes)
        order, rank = suffix_array(data, length)
        new = common_prefixes(data, order, rank, length) < length
        whole = (np.arange(len(data)) + length <= ends)[order]
        self.group = np.empty(len(data), np.int64)
        self.group[order] = np.cumsum(new) - 1
        self.starts = np.zeros(len(data), bool)
        self.starts[order] = whole
        # Strings that reach over a piece's end belong to nobody.
        self.least = np.minimum.reduceat(np.where(whole, self.owner[order], np.iinfo(np.int64).max), np.flatnonzero(new))
        self.data, self.example, self.length = data, order[new], length

    def strings(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct strings in sorted order, and which groups they are."""
        groups = np.flatnonzero(self.least < np.iinfo(np.int64).max)
        some = np.zeros(len(self.least), np.int64)
        some[self.group[self.starts]] = np.flatnonzero(self.starts)
        windows = np.lib.stride_tricks.sliding_window_view(self.data, self.length)
        return np.ascontiguousarray(windows[some[groups]]).view(f"V{self.length}").ravel(), groups

    def covered(self) -> np.ndarray:
        """Where a string starts that a smaller owner also has."""
        return self.starts & (self.owner > self.least[self.group])


def merge(shards: list[Shard]) -> None:
    """Gives every string the smallest owner of all shards, by binary search in each other shard."""
    if len(shards) < 2:
        return
    sides = [s.strings() for s in shards]
    least = [s.least.copy() for s in shards]
    for i, (own, groups) in enumerate(sides):
        for j, (other, theirs) in enumerate(sides):
            if i != j and len(other) and len(own):
                at = np.minimum(_search(other, own), len(other) - 1)
                same = other[at] == own
                least[i][groups[same]] = np.minimum(least[i][groups[same]], shards[j].least[theirs[at[same]]])
    for s, x in zip(shards, least):
        s.least = x


def _search(sorted_strings: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Binary search over fixed-length byte strings, for all wanted ones at once."""
    length = sorted_strings.dtype.itemsize
    table = sorted_strings.view(np.uint8).reshape(-1, length)
    query = wanted.view(np.uint8).reshape(-1, length)
    low, high = np.zeros(len(query), np.int64), np.full(len(query), len(table))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        probe = table[np.minimum(middle, len(table) - 1)]
        differ = probe != query
        at = differ.argmax(1)
        rows = np.arange(len(query))
        less = differ[rows, at] & (probe[rows, at] < query[rows, at])
        low, high = np.where(open_ & less, middle + 1, low), np.where(open_ & ~less, middle, high)
    return low


def _batch(columns: dict[str, object], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    arrays = [pa.array(columns[f.name], f.type) for f in schema]
    for at in range(0, len(arrays[0]), 100_000):
        yield pa.RecordBatch.from_arrays([a.slice(at, 100_000) for a in arrays], schema=schema)


# A stretch is packed as first * 1024 + n * 2 + (1 if its hash is known to be shared). The
# hash is stated only where the row goes elsewhere, which keeps the largest shuffle small.
_FOUND = pa.schema([("route", pa.int64()), ("doc_id", pa.int64()), ("stretch", pa.int64()), ("key", pa.int64())])
_SHARED = pa.schema([("doc_id", pa.int64()), ("stretch", pa.int64()), ("key", pa.int64())])
_PIECE = pa.schema([("key", pa.int64()), ("doc_id", pa.int64()), ("first", pa.int32()), ("size", pa.int32()),
                    ("piece", pa.binary())])
_RANGE = pa.schema([("doc_id", pa.int64()), ("start", pa.int32()), ("end", pa.int32())])
_SQL = {pa.int64(): "long", pa.int32(): "int", pa.bool_(): "boolean", pa.binary(): "binary"}


def _ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {_SQL[f.type]}" for f in schema)


def _mark_shared(route: np.ndarray, key: np.ndarray, doc: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order by route, and in it whether the hash occurs in several documents."""
    order = np.argsort(route)
    r, d = route[order], doc[order]
    new = np.ones(len(r), bool)
    new[1:] = r[1:] != r[:-1]
    start = np.flatnonzero(new)
    several = (np.minimum.reduceat(d, start) != np.maximum.reduceat(d, start))[np.cumsum(new) - 1] if len(r) else new
    return order, (several & (route == key)[order]) | shared[order]


def _find(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts = batch.column("doc_id").to_numpy(), batch.column("text")
        sizes = pc.binary_length(texts).to_numpy()
        found, begin, size = [], 0, 0
        for i, n_bytes in enumerate(sizes.tolist()):
            size += n_bytes
            if size >= SLICE_BYTES or i == len(sizes) - 1:
                key, owner, first, n = stretches(texts.slice(begin, i + 1 - begin).to_pylist(), length)
                found.append((key.view(np.int64), ids[begin + owner], first, n))
                begin, size = i + 1, 0
            if found and (len(found) == SLICES_AT_ONCE or i == len(sizes) - 1):
                yield from _routed(*map(np.concatenate, zip(*found)))
                found = []


def _routed(key: np.ndarray, doc: np.ndarray, first: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Stretches on their way to the others of their hash."""
    order, shared = _mark_shared(key, key, doc, np.zeros(len(key), bool))
    key, doc, first, n = key[order], doc[order], first[order], n[order]
    # One row stands for a hash that is shared here; the others are spread.
    spread = np.zeros(len(key), bool)
    spread[1:] = (key[1:] == key[:-1]) & shared[1:]
    route = np.where(spread, key ^ (doc * 1_000_003 + first), key)
    yield from _batch({"route": route, "doc_id": doc, "stretch": first * 1024 + n * 2 + shared,
                       "key": pa.array(key, mask=~spread)}, _FOUND)


def _keep_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = pa.Table.from_batches(batches, _FOUND)
    if len(table):
        route, doc, stretch = (table[c].to_numpy() for c in ("route", "doc_id", "stretch"))
        key = pc.coalesce(table["key"], table["route"]).to_numpy()
        order, shared = _mark_shared(route, key, doc, stretch % 2 == 1)
        rows = order[shared]
        yield from _batch({"doc_id": doc[rows], "stretch": stretch[rows], "key": key[rows]}, _SHARED)


def _cut_pieces(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The text of each stretch, left out where a smaller document of the batch has the same piece."""
    for batch in batches:
        texts, runs = batch.column("text").to_pylist(), batch.column("runs")
        owner = np.repeat(np.arange(len(texts)), pc.list_value_length(runs).to_numpy())
        key, stretch = (runs.flatten().field(c).to_numpy() for c in ("key", "stretch"))
        doc, first, size = batch.column("doc_id").to_numpy()[owner], stretch // 1024, stretch % 1024 // 2 + length - 1
        pieces = [texts[i][a:b] for i, a, b in zip(owner.tolist(), first.tolist(), (first + size).tolist())]
        least: dict[bytes, int] = {}
        for piece, d in zip(pieces, doc.tolist()):
            if least.get(piece, d) >= d:
                least[piece] = d
        beaten = np.fromiter(map(least.__getitem__, pieces), np.int64, len(pieces)) < doc
        yield from _batch({"key": np.where(beaten, key ^ (doc * 1_000_003 + first), key), "doc_id": doc, "first": first.astype(np.int32),
                           "size": size.astype(np.int32), "piece": pa.array(pieces, pa.binary(), mask=beaten)}, _PIECE)


def _shard(parts: list[tuple], length: int) -> Shard:
    pieces, docs, firsts = map(list, zip(*parts))
    shard = Shard(pieces, np.array(docs, np.int64), length)
    sizes = np.array([len(p) for p in pieces])
    shard.place = np.arange(len(shard.data)) + np.repeat(np.array(firsts) - (np.cumsum(sizes) - sizes), sizes)
    return shard


def _covered_ranges(shards: list[Shard], length: int) -> Iterator[pa.RecordBatch]:
    merge(shards)
    for shard in shards:
        at = np.flatnonzero(shard.covered())
        if len(at):
            new = np.ones(len(at), bool)
            new[1:] = (np.diff(at) != 1) | (np.diff(shard.owner[at]) != 0) | (np.diff(shard.place[at]) != 1)
            last = at[np.append(np.flatnonzero(new)[1:], len(at)) - 1]
            yield from _batch({"doc_id": shard.owner[at[new]], "start": shard.place[at[new]],
                               "end": shard.place[last] + length}, _RANGE)


class _Group:
    """The different pieces of one hash, each with its smallest owner.

    Most repeats are whole: a piece that a smaller document also has is covered
    from end to end. Only different pieces can share a part, and they alone
    need a suffix array.
    """

    def __init__(self, key: int):
        self.key, self.pieces = key, {}

    def add(self, piece: bytes, doc: int, first: int) -> list[tuple[int, int, int]]:
        """Takes a piece in, and returns the ranges that this settles."""
        owner, places = self.pieces.get(piece, (doc, []))
        if doc > owner:
            return [(doc, first, first + len(piece))]
        self.pieces[piece] = doc, [first, *places] if doc == owner else [first]
        return [(owner, p, p + len(piece)) for p in places] if doc < owner else []

    def parts(self) -> Iterator[tuple[bytes, int, int]]:
        if len(self.pieces) > 1:
            for piece, (doc, places) in self.pieces.items():
                for first in places:
                    yield piece, doc, first


def _settle(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Which pieces a smaller document among these rows has whole, and which must still be compared.

    The rows are in order of their hash. Neither holds for the only piece of a
    hash, unless the hash is the first or last one and may have other rows.
    """
    key, doc = rows["key"].to_numpy(), rows["doc_id"].to_numpy()
    piece = rows["piece"].combine_chunks().dictionary_encode().indices.to_numpy()
    least = np.full(piece.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, piece, doc)
    beaten = least[piece] < doc
    start = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    alone = np.minimum.reduceat(piece, start) == np.maximum.reduceat(piece, start)
    alone[[0, -1]] = False
    return beaten, ~beaten & ~np.repeat(alone, np.diff(np.append(start, len(key))))


def _find_covered(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Ranges that smaller documents have, from the pieces of one partition in order of their hash.

    Equal strings have one hash, so shards are closed between two hashes.
    Only a hash with more text than a shard holds has several, which are merged.
    """
    parts, size, group = [], 0, _Group(0)

    def close() -> Iterator[pa.RecordBatch]:
        """Puts the group's pieces into the open shard, which is settled once it is full."""
        nonlocal parts, size
        shards: list[Shard] = []
        for part in group.parts():
            parts.append(part)
            size += len(part[0])
            if size >= 2 * SHARD_BYTES:
                shards.append(_shard(parts, length))
                parts, size = [], 0
        if shards or size >= SHARD_BYTES:
            if parts:
                shards.append(_shard(parts, length))
            parts, size = [], 0
            yield from _covered_ranges(shards, length)

    for batch in batches:
        known = np.asarray(batch.column("piece").is_null())
        docs, start, sizes = (batch.column(c).to_numpy()[known] for c in ("doc_id", "first", "size"))
        yield from _batch({"doc_id": docs, "start": start, "end": start + sizes}, _RANGE)
        rest, settled = pa.Table.from_batches([batch]).filter(pa.array(~known)), []
        if len(rest):
            beaten, open_ = _settle(rest)
            docs, start, sizes = (rest[c].to_numpy()[beaten] for c in ("doc_id", "first", "size"))
            yield from _batch({"doc_id": docs, "start": start, "end": start + sizes}, _RANGE)
            rest = rest.filter(pa.array(open_))
        for key, *row in zip(*(rest[c].to_pylist() for c in ("key", "piece", "doc_id", "first"))):
            if key != group.key:
                yield from close()
                group = _Group(key)
            settled += group.add(*row)
        if settled:
            yield from _batch(dict(zip(_RANGE.names, zip(*settled))), _RANGE)
    yield from close()
    if parts:
        yield from _covered_ranges([_shard(parts, length)], length)


_SPANS = "array<struct<start:int,end:int>>"


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """``(doc_id, n_bytes, removed, kept)`` for every document.

    Texts are UTF-8 bytes; ``removed`` are the maximal removed runs (``start``
    and ``end`` in bytes from 0, end exclusive) and ``kept`` is what remains.
    All strings are judged on the input. Null and empty texts and texts
    shorter than ``length`` lose nothing, nor does a row without an id.
    Repeated rows stay; a document is not compared with its own copies of the
    same id. ``length`` is over 24; ids are whole numbers.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    long = rows.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= length))
    found = long.mapInArrow(lambda b: _find(b, length), _ddl(_FOUND)).repartition("route").mapInArrow(_keep_shared, _ddl(_SHARED))
    runs = session.stored(found.groupBy("doc_id").agg(F.collect_set(F.struct("key", "stretch")).alias("runs")), "shared-runs")
    del found
    session.release_shuffles(docs.sparkSession)
    spark, repeating = docs.sparkSession, Members(runs, "doc_id")
    ranges = []
    for turn in range(TURNS):
        now = runs.select("doc_id", F.filter("runs", lambda r: F.pmod(r["key"], F.lit(TURNS)) == turn).alias("runs")).where(F.size("runs") > 0)
        pieces = (repeating.keep(long, "doc_id").join(now, "doc_id").select("doc_id", "text", "runs")
                  .mapInArrow(lambda b: _cut_pieces(b, length), _ddl(_PIECE)))
        found = pieces.repartition("key").sortWithinPartitions("key").mapInArrow(lambda b: _find_covered(b, length), _ddl(_RANGE))
        ranges.append(session.stored(found, "repeated-ranges"))
        del pieces, found
        session.release_shuffles(spark)
    span = F.struct("start", "end")
    spans = session.stored(reduce(DataFrame.unionByName, ranges).groupBy("doc_id")
                           .agg(_joined(F.array_sort(F.collect_set(span))).alias("removed")), "repeats")

    changed = Members(spans, "doc_id")
    hit = changed.keep(rows, "doc_id").join(spans, "doc_id", "left")
    rest = changed.drop(rows, "doc_id").withColumn("removed", F.lit(None).cast(_SPANS))
    removed = F.coalesce("removed", F.array().cast(_SPANS))
    start = F.struct(F.array().cast("array<binary>").alias("parts"), F.lit(0).alias("at"))
    part = lambda a, s: F.substring(F.col("text"), a["at"] + 1, s["start"] - a["at"])
    cut = F.aggregate("removed", start, lambda a, s: F.struct(
        F.concat(a["parts"], F.array(part(a, s))).alias("parts"), s["end"].alias("at")), lambda a: F.concat(
        a["parts"], F.array(F.substring(F.col("text"), a["at"] + 1, F.octet_length("text")))))
    kept = F.aggregate(cut, F.lit(b""), lambda a, p: F.concat(a, p))
    out = hit.unionByName(rest).select("doc_id", "text", F.octet_length("text").cast("long").alias("n_bytes"), removed.alias("removed"))
    return out.select("doc_id", "n_bytes", "removed", F.when(F.size("removed") > 0, kept).otherwise(F.col("text")).alias("kept"))


def _joined(spans):
    """Sorted spans with those that touch or overlap made one."""
    def add(acc, s):
        last = F.element_at(acc, -1)
        grown = F.struct(last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"))
        return (F.when(F.size(acc) == 0, F.array(s))
                .when(s["start"] <= last["end"], F.concat(F.slice(acc, 1, F.size(acc) - 1), F.array(grown)))
                .otherwise(F.concat(acc, F.array(s))))

    return F.aggregate(spans, F.array().cast(_SPANS), add)
