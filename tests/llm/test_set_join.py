"""Groups of similar texts against a version that compares every pair of texts."""

import random

import numpy as np
import pytest

from estrela.llm import set_join
from estrela.llm.set_join import Bands, band_signatures, shingle_sets, similar_texts

SCHEMA = "doc_id long, text string, node string, n_shingles string"


def plain_set(text, size=5):
    words = (text or "").encode().lower().split()
    return {b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def plain_groups(texts, percent=80):
    sets = {i: plain_set(text) for i, text in texts.items()}
    group = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in sorted(texts):
            for b in texts:
                both, either = len(sets[a] & sets[b]), len(sets[a] | sets[b])
                if both and 100 * both >= percent * either and group[a] < group[b]:
                    group[b], changed = group[a], True
    return {i: (len(sets[i]), group[i]) for i in texts}


def edited_texts(rng, families, size):
    """Made-up texts in families whose members are a little or too much unlike, with a passage that many share."""
    words = [f"w{i}" for i in range(3000)]
    passage = rng.choices(words, k=30)
    for _ in range(families):
        base = rng.choices(words, k=rng.randrange(1, size))
        if rng.random() < 0.5:
            base[len(base) // 2:len(base) // 2] = passage
        for _ in range(rng.randrange(1, 7)):
            text = list(base)
            for _ in range(rng.randrange(len(text) // 25 + 2)):
                place = rng.randrange(len(text))
                text[place:place + rng.randrange(2)] = rng.choices(words, k=rng.randrange(3))
                text = text or ["w0"]
            yield " ".join(text)


@pytest.mark.parametrize("size", [1, 4, 5, 9, 40, 128, 700, 3000])
def test_similar_sets_share_a_signature_and_a_near_sketch(size):
    """Sets at the threshold itself, differing on both sides or on one only."""
    bands, rng = Bands(80), np.random.default_rng(size)

    def buckets(elements):
        found = {}
        for band in bands.of(len(elements)):
            names, sketch, sketches = band_signatures([np.sort(elements)], band, bands)
            found |= {int(name): sketches[i] for name, i in zip(names, sketch)}
        return found

    for _ in range(30):
        pool = rng.integers(0, 1 << 64, 2 * size, np.uint64, endpoint=False)
        differing = bands.differing(2 * size) // 2
        a, b = pool[:size], np.concatenate([pool[differing:size], pool[size:size + differing]])
        for x, y in ((a, b), (a, a[:-(-size * 80 // 100)])):
            if set(x.tolist()) == set(y.tolist()):
                continue
            mine, others = buckets(x), buckets(y)
            radius = max(bands.layout(band)[2] for band in bands.of(len(x)))
            assert any(sum(int(n).bit_count() for n in mine[k] ^ others[k]) <= radius for k in mine.keys() & others.keys())


def test_shingles_are_those_of_the_whole_text(monkeypatch):
    text = " ".join(random.Random(1).choices(["red", "green", "blue"], k=3000))
    whole, = shingle_sets([text])
    monkeypatch.setattr(set_join, "_PART_BYTES", 100)
    few, again, none = shingle_sets(["one two", text, None])
    assert len(whole) == len(plain_set(text)) and (again == whole).all() and (len(few), len(none)) == (1, 0)
