"""BPE token ids through a table of distinct words, and back through a table of pieces.

BPE never merges across words, so a text's ids are those of its words in
order. Each task keeps a table with the ids of the distinct words it has met;
a batch of texts is split into words, new words are encoded once, and the ids
are joined back to the texts by position with array look-ups. Texts and ids
stay where they are read: a join over the whole corpus would shuffle a row for
every word. Decoding is the reverse look-up, from ids to pieces.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words in a task's table before it starts anew (about 200 bytes each).
TABLE_WORDS = 300_000
# Texts that are encoded together.
BATCH_TEXTS = 200

# Characters whose lower case, normal form and word boundaries are the same by
# these rules and by the library's own; texts with any other take its own.
_PLAIN = re.compile("[\t\n\r -~À-ÖØ-öø-ÿ]*")
_PLAIN_WORDS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\\sa-z0-9ß-öø-ÿ]+")


class _Index(dict):
    """Numbers words in the order they are first looked up; ``new`` lists those that have no ids yet."""

    def __init__(self, words: list[str]):
        super().__init__(zip(words, range(len(words))))
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number


class WordTable:
    """Token ids of distinct words for one tokenizer file.

    The tokenizer is one that lower-cases, drops white space and has no
    decoder, so that decoded pieces are joined by spaces.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.full = Tokenizer.from_file(path)
        self.full.no_truncation()
        self.full.no_padding()
        if self.full.decoder is not None:
            raise ValueError("tokenizers with a decoder are not supported")
        self.model = self.full.model
        self.words = Tokenizer(self.model)
        self.words.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.special = {t.content: i for i, t in self.full.get_added_tokens_decoder().items()}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.pieces = pa.array([self.full.id_to_token(i) for i in range(self.full.get_vocab_size())], pa.string())
        self.reset()

    def reset(self) -> None:
        """Forgets all words but the special tokens."""
        # A special token is a word that starts with a null character, which no other word of a plain text has.
        self.index = _Index([f"\0{t}" for t in self.special])
        self.size = np.ones(len(self.special), np.int64)
        self.ids = np.array(list(self.special.values()), np.int32)

    def split(self, text: str | None) -> list[str]:
        """The words of a text, with every special token as one word."""
        if not text:
            return []
        if "<" in text and self.special_pattern and self.special_pattern.search(text):
            parts = self.special_pattern.split(text)
            return [w for i, p in enumerate(parts) for w in ([f"\0{p}"] if i % 2 else self.split(p))]
        if _PLAIN.fullmatch(text):
            return _PLAIN_WORDS.findall(text.lower())
        text = self.full.normalizer.normalize_str(text)
        return [text[a:b] for _, (a, b) in self.full.pre_tokenizer.pre_tokenize_str(text)]

    def _word_ids(self, words: list[str]) -> list[list[int]]:
        """The ids of each word. Printable ASCII stands for itself in the vocabulary, so the model takes it as it is."""
        others = [w for w in words if not (w.isascii() and w.isprintable())]
        known = dict(zip(others, (e.ids for e in self.words.encode_batch(others, add_special_tokens=False)))) if others else {}
        return [known[w] if w in known else [t.id for t in self.model.tokenize(w)] for w in words]

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        """The ids of each text."""
        # A batch that failed may have left words without ids.
        if self.index.new or len(self.index) > TABLE_WORDS:
            self.reset()
        split = [self.split(t) for t in texts]
        n_words = np.fromiter(map(len, split), np.int64, len(split))
        word = np.fromiter(map(self.index.__getitem__, chain.from_iterable(split)), np.int64, int(n_words.sum()))
        if self.index.new:
            encoded = self._word_ids(self.index.new)
            self.size = np.concatenate([self.size, np.fromiter(map(len, encoded), np.int64, len(encoded))])
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(encoded), np.int32)])
            self.index.new = []
        # Join by position: every word's ids follow those of the word before it.
        begin = np.cumsum(self.size) - self.size
        sizes = self.size[word]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(begin[word] - (ends - sizes), sizes)
        per_text = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(n_words)])]
        return pa.ListArray.from_arrays(pa.array(per_text.astype(np.int32)), pa.array(self.ids[at]))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The pieces of each list of ids, joined by spaces."""
        pieces = pa.ListArray.from_arrays(ids.offsets, self.pieces.take(ids.values))
        return pc.binary_join(pieces, " ")


@lru_cache(2)
def word_table(path: str) -> WordTable:
    return WordTable(path)


def encode(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, ids)``: the token ids of every whole text, without added special tokens.

    ``tokenizer`` is the path of a tokenizer file that every executor has. A
    null or empty text has no ids. Special tokens written out in a text are
    encoded as such, as the tokenizers library does. Repeated rows stay.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from encoded(batches)
        # The Python worker lives on for tasks of other kinds, which need the memory.
        word_table(tokenizer).reset()
        pa.default_memory_pool().release_unused()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BATCH_TEXTS):
                part = batch.slice(at, BATCH_TEXTS)
                ids = word_table(tokenizer).encode(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids], ["doc_id", "ids"])

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode(tokens: DataFrame, tokenizer: str, doc_id: str = "doc_id", ids: str = "ids") -> DataFrame:
    """``(doc_id, ids, decoded)``: the text that each list of ids stands for.

    Special tokens are kept. Null and empty lists give an empty text.
    """
    rows = tokens.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(ids), F.array().cast("array<int>")).alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BATCH_TEXTS):
                part = pa.RecordBatch.from_arrays([c.take(pa.array(range(at, min(at + BATCH_TEXTS, len(batch)))))
                                                   for c in batch.columns], batch.schema.names)
                text = word_table(tokenizer).decode(part.column("ids"))
                yield pa.RecordBatch.from_arrays([*part.columns, text], ["doc_id", "ids", "decoded"])

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>, decoded string")
