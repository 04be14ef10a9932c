"""Packs documents into as few token sequences of one length as possible.

Only the number of items of each length matters for a packing, and there are
no more lengths than tokens in a sequence. So the plan is made for this small
table of counts, whatever the number of documents:

1. Martello-Toth reduction fixes sets that dominate every other choice for one
   of their items: some best packing contains them, so they can be set aside.
2. The rest goes into the fullest sequence with room for it, longest first.

The plan says where the k-th item of a length goes. Items are numbered in the
tasks that read them, and look their places up.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirescope import session
from hirescope.llm.bpe import BATCH_TEXTS, word_table

CAPACITY = 2048


class Plan:
    """Places for ``counts[n]`` items of each length n in sequences of ``capacity``.

    A row of ``rows`` is ``(length, sequence, each, offset, number)``: the next
    ``number`` items of that length go to sequences from ``sequence`` on,
    ``each`` of them to one, the first at ``offset``.
    """

    def __init__(self, counts: np.ndarray, capacity: int = CAPACITY):
        self.left, self.capacity = counts.astype(np.int64).copy(), capacity
        self.rows: list[tuple[int, int, int, int, int]] = []
        self.sequences = 0
        self.reduce()
        self.fixed = self.sequences
        self.best_fit()

    def _put(self, length: int, sequence: int, sequences: int, each: int, offset: int) -> None:
        self.rows.append((length, sequence, each, offset, sequences * each))
        self.left[length] -= sequences * each

    def _fix(self, one: int, other: int | None) -> None:
        """Sets aside as many sequences with these two lengths as there are."""
        n = self.left[one] if other is None else self.left[one] // 2 if one == other else min(self.left[one], self.left[other])
        n = int(n)
        if other == one:
            self._put(one, self.sequences, n, 2, 0)
        else:
            self._put(one, self.sequences, n, 1, 0)
            if other is not None:
                self._put(other, self.sequences, n, 1, one)
        self.sequences += n

    def _dominating(self, length: int) -> tuple[int | None] | None:
        """What to put beside an item of this length, if one choice dominates all others."""
        room = self.capacity - length
        self.left[length] -= 1
        there = np.flatnonzero(self.left)
        smallest = np.repeat(there[:3], np.minimum(self.left[there[:3]], 3))[:3]
        self.left[length] += 1
        fits = there[there <= room]
        if not len(fits):
            return (None,)
        largest = int(fits[-1])
        if largest == room or smallest[:2].sum() > room or len(smallest) < 2:
            return (largest,)
        if smallest.sum() > room or len(smallest) < 3:
            # Two more fit at most: no pair may be larger than the largest single one.
            partner = np.searchsorted(fits, room - fits, "right") - 1
            pairs = (fits + fits[np.maximum(partner, 0)])[partner >= 0]
            if not len(pairs) or largest >= pairs.max():
                return (largest,)
        return None

    def reduce(self) -> None:
        """Fixes dominating sets until no length has one."""
        self._pair_up()
        changed = True
        while changed:
            changed = False
            for length in np.flatnonzero(self.left)[::-1].tolist():
                while self.left[length] and (best := self._dominating(length)):
                    self._fix(length, best[0])
                    changed = True

    def _pair_up(self) -> None:
        """Sets that fill a sequence with two items dominate any other choice for either."""
        for length in np.flatnonzero(self.left).tolist():
            if 2 * length <= self.capacity and self.left[length] and self.left[self.capacity - length]:
                self._fix(length, self.capacity - length)

    def best_fit(self) -> None:
        """Longest first, each item into the fullest sequence that has room; equal sequences are filled together."""
        open_: dict[int, list[tuple[int, int]]] = defaultdict(list)
        rooms = np.zeros(self.capacity + 1, bool)

        def put(length: int, room: int, sequence: int, sequences: int, each: int) -> None:
            if sequences and each:
                self._put(length, sequence, sequences, each, self.capacity - room)
            if sequences:
                open_[room - each * length].append((sequence, sequences))
                rooms[room - each * length] = True

        for length in np.flatnonzero(self.left)[::-1].tolist():
            while n := int(self.left[length]):
                with_room = np.flatnonzero(rooms[length:])
                if len(with_room):
                    room = length + int(with_room[0])
                    sequence, sequences = open_[room].pop()
                    rooms[room] = bool(open_[room])
                else:
                    room, sequence = self.capacity, self.sequences
                    sequences = -(-n // (room // length))
                    self.sequences += sequences
                each = room // length
                full = min(sequences, n // each)
                put(length, room, sequence, full, each)
                if full < sequences:
                    rest = n - full * each
                    put(length, room, sequence + full, 1, rest)
                    put(length, room, sequence + full + 1, sequences - full - 1, 0)


def _numbered(batches: Iterator[pa.RecordBatch], length: str, capacity: int) -> Iterator[pa.RecordBatch]:
    """Adds the task, and how many items of the same length it has had before."""
    seen, task = np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
    for batch in batches:
        size = batch.column(length).to_numpy()
        order = np.argsort(size, kind="stable")
        number = np.bincount(size, minlength=capacity + 1)
        if len(number) > capacity + 1 or number[0]:
            raise ValueError(f"items have 1 to {capacity} tokens")
        place = np.empty(len(size), np.int64)
        place[order] = np.arange(len(size)) - np.repeat(np.cumsum(number) - number, number)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(size), task, np.int32)), pa.array(place + seen[size])],
                                         [*batch.schema.names, "__task", "__place"])
        seen += number


def pack(items: DataFrame, length: str = "length", capacity: int = CAPACITY) -> DataFrame:
    """The items with their ``sequence_id`` and ``offset``.

    Every item has 1 to ``capacity`` tokens. Sequences are filled from 0 on
    without gaps. Only the counts of each length reach the driver.
    """
    schema = T.StructType([*items.schema.fields, T.StructField("__task", T.IntegerType()), T.StructField("__place", T.LongType())])
    items = session.stored(items.mapInArrow(lambda b: _numbered(b, length, capacity), schema), "numbered-items")
    counts = items.groupBy("__task", length).agg((F.max("__place") + 1).alias("n"))
    totals = np.zeros(capacity + 1, np.int64)
    for size, n in counts.groupBy(length).agg(F.sum("n")).collect():
        totals[size] = n
    rows = np.array(Plan(totals, capacity).rows, np.int64).reshape(-1, 5)
    rows = rows[np.argsort(rows[:, 0], kind="stable")]
    # Where the items of a row begin, counted over all items by length.
    begins = np.cumsum(rows[:, 4]) - rows[:, 4]
    first = np.cumsum(totals) - totals

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.column(length).to_numpy()
            item = first[size] + batch.column("__place").to_numpy()
            at = np.searchsorted(begins, item, "right") - 1
            _, sequence, each, offset, _ = rows[at].T
            k = item - begins[at]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(sequence + k // each), pa.array(offset + k % each * size)],
                                             [*columns, "sequence_id", "offset"])

    columns = [c for c in items.columns if not c.startswith("__")]
    before = F.sum("n").over(Window.partitionBy(length).orderBy("__task").rowsBetween(Window.unboundedPreceding, -1))
    earlier = counts.select("__task", length, F.coalesce(before, F.lit(0)).alias("before"))
    ranked = items.join(earlier, ["__task", length]).select(*columns, (F.col("__place") + F.col("before")).alias("__place"))
    schema = T.StructType([*(items.schema[c] for c in columns), T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return ranked.mapInArrow(placed, schema)


def token_pieces(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", capacity: int = CAPACITY,
                 end: int = 0, with_ids: bool = True) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32, ids)``: the token ids of each text in pieces of ``capacity`` at most.

    Every text ends with the id ``end``, so a null or empty one has a piece of
    one id. ``ids_crc32`` is the checksum of the ids as little-endian 32-bit
    numbers; ``ids`` themselves can be left out. Repeated rows stay.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][:6 if with_ids else 5]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BATCH_TEXTS):
                part = batch.slice(at, BATCH_TEXTS)
                found = word_table(tokenizer).encode(part.column("text").to_pylist())
                ids, ends = found.values.to_numpy(), found.offsets.to_numpy()
                ids = np.insert(ids, ends[1:], end).astype("<u4")
                ends = ends + np.arange(len(ends))
                doc, start = [], []
                for i, (a, b) in enumerate(zip(ends.tolist(), ends[1:].tolist())):
                    for s in range(a, b, capacity):
                        doc.append(i)
                        start.append(s)
                cuts = np.array([*start, len(ids)])
                before = cuts[:-1] - ends[doc]
                columns = [part.column("doc_id").take(pa.array(doc)), pa.array((before // capacity).astype(np.int32)), pa.array(before),
                           pa.array(np.diff(cuts)), pa.array([zlib.crc32(ids[a:b]) for a, b in zip(cuts.tolist(), cuts[1:].tolist())], pa.int64()),
                           pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(ids.astype(np.int32)))]
                yield pa.RecordBatch.from_arrays(columns[:len(names)], names)

    types = [rows.schema["doc_id"].dataType.simpleString(), "int", "long", "long", "long", "array<int>"]
    return rows.mapInArrow(run, ", ".join(f"{n} {t}" for n, t in zip(names, types)))


def pack_documents(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", capacity: int = CAPACITY,
                   end: int = 0, with_ids: bool = True) -> DataFrame:
    """The pieces of ``token_pieces`` with their ``sequence_id`` and ``offset`` in it.

    Only texts longer than a sequence are cut. An empty table gives no rows.
    """
    return pack(token_pieces(docs, tokenizer, doc_id, text, capacity, end, with_ids), "length", capacity)
