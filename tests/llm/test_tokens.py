"""Token ids and counts against the tokenizers library itself."""

from __future__ import annotations

import os
import random

from hirescope.llm import bpe, queries, token_count

TEXTS = [None, "", " ", "Hello, World's 123 ½²", "é É ñ straße ẞ İstanbul ǅ", "é Å ﬁ Ως ΑΣ", "don't we'll 'sabc ''d",
         "a b\u0085c d\x1ce", "日本語 テスト 한국어 👍🏽", "<|endoftext|> x<|startoftext|>y <|END|> <", "x" * 30000,
         "a\x00b \x00<|endoftext|>", "___--- !!! ### a_b 1a2", "İ I i̇", "  two  spaces ", "▁literal▁ mark\nline\ttab"]
LETTERS = "abcdeéñß '’.,-0129\n\t ΣςЖж語²_"


def _texts():
    rng = random.Random(1)
    return TEXTS + ["".join(rng.choices(LETTERS, k=rng.randrange(80))) for _ in range(300)]


def test_ids_and_text_match_the_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    texts = _texts()
    df = spark.createDataFrame([(i, t, [1]) for i, t in enumerate(texts)], "doc_id long, text string, ids array<int>")
    rows = {r["doc_id"]: r for r in bpe.decode(bpe.encode(df, path), path).collect()}
    assert len(rows) == len(texts)
    for i, t in enumerate(texts):
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids
        assert rows[i]["ids"] == ids, repr(t)
        assert rows[i]["decoded"] == tokenizer.decode(ids, skip_special_tokens=False)
    assert bpe.encode(df.limit(0), path).count() == 0


def test_plain_characters_agree_one_by_one():
    table = bpe.WordTable(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for c in map(chr, range(256)):
        if bpe._PLAIN.fullmatch(c):
            for t in (f"a{c}b", f"'{c}", f"1{c}{c}2", f"!{c}é"):
                assert table.encode([t])[0].as_py() == table.full.encode(t, add_special_tokens=False).ids


def test_plain_words_need_only_the_model(monkeypatch):
    """An encoding object for every new word took most of the time; only words with other characters have one."""
    table = bpe.WordTable(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    monkeypatch.setattr(table, "words", None)
    text = "Plain words, don't they? #1 ~unheardofword"
    assert table.encode([text])[0].as_py() == table.full.encode(text, add_special_tokens=False).ids


def test_table_starts_anew(monkeypatch):
    monkeypatch.setattr(bpe, "TABLE_WORDS", 3)
    table = bpe.WordTable(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for t in ("one two three", "four five", "one six <|endoftext|>"):
        assert table.encode([t])[0].as_py() == table.full.encode(t, add_special_tokens=False).ids


def _library(pieces, byte_fallback):
    from tokenizers import Tokenizer, models, pre_tokenizers
    vocab = [("<unk>", 0.0), *pieces.items()]
    if byte_fallback:
        vocab += [(f"<0x{i:02X}>", 0.0) for i in range(256)]
    t = Tokenizer(models.Unigram(vocab, 0, byte_fallback))
    t.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always")
    return t


def test_counts_match_a_unigram_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i): model.get_score(i) for i in range(3 + 256, model.get_piece_size())}
    library, texts = _library(pieces, True), _texts()
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["n_tokens"] for r in token_count.count_tokens(df, path).collect()}
    # The byte pieces lower the library's worst score only if they are in its vocabulary with one.
    assert got == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}


def test_counts_match_the_model_itself(spark, tmp_path):
    import sentencepiece
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, texts = sentencepiece.SentencePieceProcessor(model_file=path), [*_texts(), "  ", "▁", "a ▁ b   ", "\n x"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: r["n_tokens"] for r in queries.token_counts(spark, str(tmp_path), path).collect()}
    assert got == {i: len(model.encode(t or "")) for i, t in enumerate(texts)}
    assert token_count.load_model(path).apart


def test_ties_and_unknown_runs():
    rng = random.Random(2)
    for _ in range(60):
        pieces = {"".join(rng.choices("abc" + token_count.SPACE, k=rng.randrange(1, 4))): float(-rng.randrange(3))
                  for _ in range(8)}
        counter, library = token_count.UnigramCounter(pieces, False), _library(pieces, False)
        for _ in range(20):
            text = "".join(rng.choices("abcz", k=rng.randrange(1, 12)))
            if len({c for c in text if c not in counter.single}) == 0 or "z" in text:
                assert counter.text(text) == len(library.encode(text, add_special_tokens=False).ids), (pieces, text)


def test_words_are_forgotten_with_their_task(spark):
    """The Python worker goes on to other tasks, which need the memory."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    df = spark.createDataFrame([(1, "onlyhere")], "doc_id long, text string").coalesce(1)
    assert bpe.encode(df, path).count() == 1

    def held(batches):
        for batch in batches:
            yield batch.from_arrays([["onlyhere" in bpe.word_table(path).index]], ["held"])

    assert {r["held"] for r in spark.range(0, 64, 1, 64).mapInArrow(held, "held boolean").collect()} == {False}
