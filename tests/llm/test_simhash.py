"""Fingerprints and groups of near duplicates against a brute-force version."""

import random

import numpy as np
import pytest
import xxhash

from estrela.llm import simhash

SCHEMA = "doc_id long, text string, fingerprint string, row string"


def plain_fingerprint(text, size):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + size]) for i in range(len(words) - size + 1)] or [b" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints, radius):
    """The smallest id that each fingerprint reaches over links within the radius."""
    ids = sorted(prints)
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if (prints[a] ^ prints[b]).bit_count() <= radius and group[a] < group[b]:
                    group[b] = group[a]
                    changed = True
    return group


@pytest.mark.parametrize("text", [None, "", " \t\n", "One", "one two THREE", "a b c d", "É é x y z w v",
                                  "the cat sat on the mat " * 9])
def test_fingerprint_follows_its_definition(text):
    assert simhash.fingerprint(text, 4) == plain_fingerprint(text, 4)


def test_long_text_is_read_in_parts(monkeypatch):
    text = " ".join(random.Random(1).choices(["red", "green", "blue", "grey"], k=3000))
    monkeypatch.setattr(simhash, "_PART_BYTES", 100)
    assert simhash.fingerprint(text, 4) == plain_fingerprint(text, 4)


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7])
def test_bit_sliced_distances(radius):
    rng = random.Random(radius)
    base = rng.getrandbits(64)
    prints = []
    for _ in range(300):
        value = base
        for bit in rng.sample(range(64), rng.randrange(8)):
            value ^= 1 << bit
        prints.append(value)
    values = np.array(prints, np.uint64)
    bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = [simhash._mask(bits[:, i]) for i in range(64)]
    for step in (1, 2, 50, 299):
        near = simhash.within_radius(planes, step, (1 << 300 - step) - 1, radius)
        assert simhash._places(near, 300).tolist() == [
            i for i in range(300 - step) if (prints[i] ^ prints[i + step]).bit_count() <= radius]


def near_copies(rng, count):
    """Made-up texts: chains of small changes, exact copies and unrelated ones."""
    words = [f"w{i}" for i in range(500)]
    texts = []
    for _ in range(count // 10):
        text = rng.choices(words, k=300)
        for _ in range(10):
            texts.append(" ".join(text))
            if rng.random() < 0.8:
                text = list(text)
                text[rng.randrange(300)] = rng.choice(words)
    return texts
