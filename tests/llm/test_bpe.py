"""Byte-level BPE: equal to the library on whole texts, and an exact round trip."""

import os
import random

import pytest
import tiktoken

from estrela.llm import bpe

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def coder():
    with open(RANKS, "rb") as file:
        return bpe.ByteBpe(file.read())


def random_text(rng, size):
    parts = ["word", "Été", "123", " ", "  ", "\n", "\t\n ", "'s", "'", "…", "日本", " ", "\x1c", "<|endoftext|>", "🙂"]
    return "".join(rng.choices(parts, k=size))


def test_pieces_encode_like_the_whole_text(coder, monkeypatch):
    monkeypatch.setattr(bpe.pieces, "__defaults__", (50,))
    rng = random.Random(3)
    for size in (0, 1, 10, 3000, 6000):
        text = random_text(rng, size)
        assert coder.encode(text) == coder._texts.encode_ordinary(text)
        assert coder.decode(coder.encode(text)) == text.encode()


@pytest.mark.parametrize("text", [" " * 5000, " " * 5000 + "a", "a" + "\n" * 5000 + " b", "x " * 3000 + "\t" * 4500 + "'s"])
def test_long_white_space(coder, text):
    assert isinstance(coder._texts, tiktoken.Encoding)
    assert coder.encode(text) == coder._texts.encode_ordinary(text)


def test_very_long_white_space_and_words(coder):
    for text in (" " * 2_000_000 + "end", "a" * 200_000):
        assert coder.decode(coder.encode(text)) == text.encode()


def test_rows_and_columns(spark, coder):
    rows = [(1, "Hello world", "x"), (1, "Hello world", "x"), (None, "", "y"), (2, None, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = bpe.encode_texts(docs, RANKS, decode=True).collect()
    assert sorted((r["doc_id"] or 0, list(r["ids"]), bytes(r["decoded"])) for r in got) == sorted(
        (i or 0, coder.encode(t or ""), (t or "").encode()) for i, t, _ in rows)
    assert bpe.encode_texts(docs.limit(0), RANKS).count() == 0
