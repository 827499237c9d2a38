"""Token alignment against a plain version that compares every token with every other."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from estrela.llm import alignment
from estrela.llm.alignment import Fragment, NO_TOKENS, Run, fragment, join_fragments

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def plain():
    """Both libraries' own tokens as (id, first byte, end byte), or none where their bytes differ from the text's."""
    a, b = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    kept = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(n): n for n in kept} | {chr(256 + i): n for i, n in enumerate(n for n in range(256) if n not in kept)}

    def piece_bytes(i):
        piece = b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()

    def tokens(text):
        if not text:
            return [], []
        sides = []
        for ids, data in ((a.encode(" " + text, add_special_tokens=False).ids,
                           lambda i: bytes(letters[c] for c in a.id_to_token(i))), (b.encode(text), piece_bytes)):
            parts = [(i, data(i)) for i in ids]
            if b"".join(part for _, part in parts) != f" {text}".encode():
                return [], []
            ends = np.cumsum([len(part) for _, part in parts])
            sides.append([(i, int(end) - len(part), int(end)) for (i, part), end in zip(parts, ends)])
        return sides
    return tokens


def expected(texts, tokens):
    sides = [tokens(text) for text in texts]
    links = [[(x, y) for x, a1, a2 in a for y, b1, b2 in b if a1 < b2 and b1 < a2] for a, b in sides]
    counts = Counter(pair for found in links for pair in found)
    most = Counter()
    for (_, y), n in counts.items():
        most[y] = max(most[y], n)
    for (a, b), found in zip(sides, links):
        common = sorted({end for _, _, end in a} & {end for _, _, end in b})
        groups = [";".join("|".join(",".join(str(i) for i, _, end in side if low < end <= high) for side in (a, b))
                           for low, high in zip([0, *common], common))]
        yield (len(a), len(b), len(common), len(found), sum(counts[pair] == most[pair[1]] for pair in found),
               sum(counts[pair] for pair in found), hashlib.sha256(groups[0].encode()).hexdigest() if a else "")


def made_up_texts():
    """Made-up texts in several scripts, with white space, mark-up and what tokenizers treat specially."""
    rng = random.Random(3)
    parts = ["straightforwardly", "naïve", "don't", "  ", "\n", "\t", "1234567", "東京都", "🙂🙃", "<s>", "<|endoftext|>", "</s>",
             "Ωmega", "ab", " x", "internationalisation", "...", "\x00", " ", "é"]
    texts = [" ".join(rng.choices(parts, k=rng.randrange(1, 40))) for _ in range(30)]
    return [None, "", " ", "  ", "a", "a ", "a ▁ b", *texts, texts[0], texts[1] * 3, "x" * 300, "word " * 60 + " "]


@pytest.mark.parametrize("ranges, broadcast", [(1 << 16, 1 << 22), (40, 1 << 22), (40, 10)])
def test_alignment_matches_the_plain_version(spark, monkeypatch, plain, ranges, broadcast):
    monkeypatch.setattr(alignment, "RANGE_CHARS", ranges)
    monkeypatch.setattr(alignment, "CONTEXT_CHARS", 20)
    monkeypatch.setattr(alignment, "JOINED_AT_ONCE", 3)
    monkeypatch.setattr(alignment, "BROADCAST_PAIRS", broadcast)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, text, 0, "x") for i, text in enumerate(texts)], "doc_id long, text string, n_a int, number string")
    got = {row["doc_id"]: tuple(row)[1:] for row in alignment.align_tokenizers(docs, *FILES).collect()}
    assert [got[i] for i in range(len(texts))] == list(expected(texts, plain))


def test_ranges_cover_a_text_once():
    text = " " + "één twee  drie " * 20 + "z" * 100 + " vier"
    whole, last = text.encode(), 0
    for part, begin, first, end in alignment.byte_ranges(text, 16):
        assert first == last < end and begin <= first
        assert whole[begin:begin + len(part.encode())] == part.encode() and begin + len(part.encode()) >= end
        last = end
    assert last == len(whole)


def test_joining_is_associative():
    rng = np.random.default_rng(1)
    ends = [np.unique(rng.integers(1, 200, 60)) for _ in range(2)]
    run = Run(np.arange(len(ends[0])), ends[0], np.arange(len(ends[1])), ends[1])
    parts = [fragment(run.cut(low, low + 10)) for low in range(0, 200, 10)]

    def joined(items):
        """Join the fragments at random places until one is left; all groups that were closed."""
        items, groups = [part for part, _ in items], [inner for _, inner in items]
        while len(items) > 1:
            i = rng.integers(len(items) - 1)
            items[i], group = join_fragments(items[i], items.pop(i + 1))
            groups.append(group)
        sizes = sorted(tuple(group.a_ends.tolist()) for group in groups if len(group.a_ends))
        return [[x.tolist() for x in run] for run in items[0][:2]], sizes

    first = joined(parts)
    assert all(joined(parts) == first for _ in range(10))
    start = Fragment(NO_TOKENS, NO_TOKENS, True)
    assert join_fragments(start, parts[0][0])[0].has_end


def test_ids_may_be_missing_or_repeated(spark):
    docs = spark.createDataFrame([(None, "one two"), (1, "one two"), (1, "one two"), (2, None)], "doc_id long, text string")
    rows = alignment.align_tokenizers(docs, *FILES).collect()
    assert Counter((row["doc_id"], row["n_links"] > 0) for row in rows) == {(None, True): 1, (1, True): 2, (2, False): 1}


def test_empty_table(spark):
    assert alignment.align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), *FILES).count() == 0
