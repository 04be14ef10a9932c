"""How many tokens a tokenizer makes of a text.

A model's own tokens are counted word by word, each distinct word once. For a
unigram vocabulary they need not be made: an Aho-Corasick automaton reports every vocabulary piece that ends at a
position of a word. Dynamic programming over the positions carries the best
score and the number of pieces behind it, and nothing else.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Distinct words whose counts a task remembers before it starts anew (about 120 bytes each).
REMEMBERED = 500_000
# What an unknown character scores below the worst piece.
UNKNOWN_PENALTY = 10.0
SPACE = "▁"


class UnigramCounter:
    """Token counts for a vocabulary of ``pieces`` and scores.

    ``bytes_for_unknown`` says whether an unknown character becomes one token a
    byte; otherwise a run of unknown characters is one token.
    """

    def __init__(self, pieces: dict[str, float], bytes_for_unknown: bool):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.single = {p for p in pieces if len(p) == 1}
        self.unknown = min(pieces.values()) - UNKNOWN_PENALTY
        self.bytes_for_unknown = bytes_for_unknown
        self.known: dict[str, int] = {}

    def word(self, word: str) -> int:
        """The pieces of one word on the path with the best score.

        Of equal paths to a position the one whose last piece starts first wins.
        """
        n = len(word)
        score, count = [0.0] + [float("-inf")] * n, [0] * (n + 1)
        start, unknown = [n] * (n + 1), [False] * (n + 1)

        def close(end: int) -> None:
            """Consider the single character before ``end`` as unknown."""
            at = end - 1
            if word[at] not in self.single:
                new = score[at] + self.unknown
                if new > score[end]:
                    size = len(word[at].encode("utf-8", "surrogatepass")) if self.bytes_for_unknown else not unknown[at]
                    score[end], count[end], start[end], unknown[end] = new, count[at] + size, at, True

        done = 0
        for last, (size, value) in self.automaton.iter(word):
            end = last + 1
            while done < last:
                done += 1
                close(done)
            at = end - size
            new = score[at] + value
            if new > score[end] or new == score[end] and at < start[end]:
                score[end], count[end], start[end], unknown[end] = new, count[at] + 1, at, False
        while done < n:
            done += 1
            close(done)
        return count[n]

    def text(self, text: str | None) -> int:
        """The tokens of a text; each space begins a new word."""
        if not text:
            return 0
        words = text.replace(SPACE, " ").split(" ")
        if not words[0]:
            del words[0]
        known = self.known
        if len(known) > REMEMBERED:
            known.clear()
        total = 0
        for w in words:
            n = known.get(w)
            if n is None:
                n = known[w] = self.word(SPACE + w)
            total += n
        return total


@lru_cache(2)
def load(path: str) -> UnigramCounter:
    """A counter for the pieces and scores in a sentencepiece model file."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    pieces = {model.id_to_piece(i): model.get_score(i) for i in ids
              if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
    return UnigramCounter(pieces, any(model.is_byte(i) for i in ids))


class ModelCounter:
    """Counts of the tokens that a sentencepiece model itself makes, by its own merges or scores."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        # Words can be counted apart if no piece reaches into the next one and the text is taken as it is.
        sample = "  a \u3000 \u2460  "
        self.apart = (self.model.normalize(sample) == (" " + sample).replace(" ", SPACE)
                      and not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces))
        self.known: dict[str, int] = {SPACE: 1}

    def text(self, text: str | None) -> int:
        """The tokens of a text; a word is taken together with the spaces before it."""
        if not text:
            return 0
        if not self.apart:
            return len(self.model.encode(text))
        known = self.known
        if len(known) > REMEMBERED:
            known.clear()
            known[SPACE] = 1
        total = 0
        for w in re.findall(f"{SPACE}+[^{SPACE}]*", SPACE + text.replace(" ", SPACE)):
            n = known.get(w)
            if n is None:
                # The model puts the first space before the word itself.
                n = known[w] = len(self.model.encode(w[1:]))
            total += n
        return total


@lru_cache(2)
def load_model(path: str) -> ModelCounter:
    return ModelCounter(path)


def count_tokens(docs: DataFrame, model: str, text: str = "text", into: str = "n_tokens", unigram: bool = True) -> DataFrame:
    """The rows of ``docs`` with the number of tokens of the whole text.

    ``model`` is the path of a sentencepiece model file that every executor
    has. With ``unigram`` its pieces and scores are taken as a unigram
    vocabulary, which is right for unigram models only; without, the tokens
    are those that the model itself makes, whatever its type. A null or empty
    text has none. An existing column ``into`` is replaced.
    """
    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        counter = load(model) if unigram else load_model(model)
        return pd.Series([counter.text(t) for t in texts], dtype="int64")

    return docs.withColumn(into, count(F.col(text)))
