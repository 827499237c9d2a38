"""Unigram token counts against a tokenizer that produces the tokens."""

import os
import random

import pytest
from tokenizers import Tokenizer, models

from estrela.llm import token_counts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def reference(vocabulary):
    """The same vocabulary with the bytes that unknown characters fall back to."""
    pieces = [("<unk>", 0.0), *vocabulary.items()]
    lowest = min(vocabulary.values())
    pieces += [(f"<0x{byte:02X}>", lowest) for byte in range(256)]
    return Tokenizer(models.Unigram(pieces, unk_id=0, byte_fallback=True))


def test_counts_equal_the_tokenizer():
    vocabulary = token_counts.read_vocabulary(MODEL)
    counter, tokenizer = token_counts.UnigramCounter(vocabulary), reference(vocabulary)
    rng = random.Random(5)
    parts = ["the", "nation", "ing", " ", "  ", "é", "日", "🙂", "\n", "123", "X", "zz", "ᚠᚢ", "."]
    for _ in range(300):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 40)))
        written = token_counts.SPACE + text.replace(" ", token_counts.SPACE)
        assert counter.count(text) == len(tokenizer.encode(written, add_special_tokens=False).ids), text


def test_equal_scores_keep_the_longest_last_piece():
    vocabulary = {"▁": -1.0, "a": -1.0, "b": -1.0, "c": -1.0, "ab": -2.0, "bc": -2.0, "abc": -3.0, "▁a": -2.0}
    counter = token_counts.UnigramCounter(vocabulary)
    tokenizer = Tokenizer(models.Unigram([("<unk>", 0.0), *vocabulary.items()], unk_id=0))
    for word in ("▁abc", "▁a", "▁ab", "▁bcabc", "▁cab"):
        assert counter.count_pieces(word) == len(tokenizer.encode(word).ids), word


def test_long_word_without_spaces():
    counter = token_counts.UnigramCounter({"a": -1.0, "aa": -1.5, "▁": -1.0})
    assert counter.count("a" * 200_001) == 1 + 100_001


def test_scores_of_a_long_word_are_kept_in_parts(monkeypatch):
    vocabulary = token_counts.read_vocabulary(MODEL)
    rng = random.Random(6)
    words = ["".join(rng.choices(["the", "nation", "ing", "é", "日", "🙂", "zz"], k=300)) for _ in range(20)]
    whole = [token_counts.UnigramCounter(vocabulary).count(word) for word in words]
    monkeypatch.setattr(token_counts, "HELD_CHARS", 7)
    assert [token_counts.UnigramCounter(vocabulary).count(word) for word in words] == whole


def test_unusable_vocabulary():
    with pytest.raises(ValueError):
        token_counts.UnigramCounter({"a▁b": -1.0})
