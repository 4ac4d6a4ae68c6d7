"""Ids and decoded texts as the sentencepiece library gives them, on texts made up for the tests."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from ridelens.llm import word_pieces

TEXTS = ["", " ", "  two  spaces ", "a\tb\n\nc", "ｆ①  x", "▁▁a▁", "é <s> </s> <unk> <0x41>", "nul \0 x", "emoji 👩‍👩‍👧 中文字符 é", " ﻿",
         "aaaaaaaaaaaaaaaaaaaaaaaa", "hello, world. hello,world!", "1234567890 3.14", "x" * 30_000, "long word " * 9000, None]


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], word_pieces.MODEL_FILE)


def test_whole_texts(spark, model_path):
    rng = random.Random(1)
    texts = TEXTS + ["".join(rng.choice("abetherion  ▁.,\nÄß中") for _ in range(rng.randrange(60))) for _ in range(500)]
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "a b", "x"), (None, "a b", "x")], "doc_id bigint, text string, ids string")
    library = SentencePieceProcessor(model_file=model_path)
    got = word_pieces.encode_texts(frame.repartition(3), model_path).collect()
    assert len(got) == len(texts) + 2
    for row in got:
        ids = library.encode("a b" if row.doc_id is None else texts[row.doc_id] or "")
        assert (row.ids, row.decoded) == (ids, library.decode(ids) if ids else ""), row.doc_id


def test_small_batches_and_forgotten_words(model_path, monkeypatch):
    monkeypatch.setattr(word_pieces, "KNOWN_WORDS", 2)
    monkeypatch.setattr(word_pieces, "BATCH_CHARS", 12)
    assert [len(lot) for lot in word_pieces.lots(["ab cd", None, "ef gh", "x" * 20, "y", ""])] == [3, 1, 2]
    library = SentencePieceProcessor(model_file=model_path)
    merger = word_pieces.PieceMerger(library)
    for text in ["one two three", "two three four", "five"]:
        assert list(memoryview(merger.encode(text)).cast("i")) == library.encode(text)
        merger.check()
        assert len(merger) <= 2


def test_texts_merged_whole_give_the_same_ids(model_path):
    library = SentencePieceProcessor(model_file=model_path)
    merger = word_pieces.PieceMerger(library)
    words = [merger.encode(text or "") for text in TEXTS]
    merger.by_word = False  # as for a vocabulary whose pieces reach over spaces
    assert [merger.encode(text or "") for text in TEXTS] == words


def test_a_word_that_the_library_encodes_differently_is_an_error(model_path):
    merger = word_pieces.PieceMerger(SentencePieceProcessor(model_file=model_path))
    merger.order = {}
    merger.encode("hello")
    with pytest.raises(ValueError, match="merge-type"):
        merger.check()


def test_empty_table(spark, model_path):
    assert word_pieces.encode_texts(spark.createDataFrame([], "doc_id bigint, text string"), model_path).collect() == []
