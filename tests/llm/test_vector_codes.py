"""Vector codes against a version that compares every part with every entry."""

import math
import random

import numpy as np
import pytest

from estrela.llm import vector_codes
from estrela.llm.vector_codes import codebook_digest, encode_vectors, hilbert_keys

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain_codes(rows, parts, entries, rounds):
    """Codes, errors and codebooks of (id, vector, label) rows in plain Python integers."""
    rows = sorted((r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])),
                  key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    cut = []
    for _, vector, _ in rows:
        whole = [math.floor(256 * float(np.float32(x))) for x in vector]
        width = len(whole) // parts
        cut.append([tuple(whole[i * width:(i + 1) * width]) for i in range(parts)])
    books = [[vector[p] for vector in cut[:entries]] for p in range(parts)]

    def assign():
        found = []
        for vector in cut:
            found.append([min((sum((x - y) ** 2 for x, y in zip(part, entry)), i) for i, entry in enumerate(book))
                          for part, book in zip(vector, books)])
        return found

    for _ in range(rounds):
        codes = assign()
        for p, book in enumerate(books):
            for i in range(len(book)):
                own = [vector[p] for vector, code in zip(cut, codes) if code[p][1] == i]
                if own:
                    book[i] = tuple(sum(x) // len(own) for x in zip(*own))
    codes = assign()
    result = [(row[0], row[2], "".join(f"{i:02x}" for _, i in code), sum(d for d, _ in code)) for row, code in zip(rows, codes)]
    errors = {label: sum(r[3] for r in result if r[1] == label) for label in {r[1] for r in result}}
    return sorted((*r, errors[r[1]]) for r in result), np.array(books)


def made_up_vectors(rng, count, dims):
    centres = [[rng.gauss(0, 1) for _ in range(dims)] for _ in range(6)]
    return [(i, [x + rng.gauss(0, 0.2) for x in rng.choice(centres)], rng.choice([1, 2, None])) for i in range(count)]


def test_a_chosen_block_is_added_whole():
    points = np.array([[0, 0], [1, 1], [0, 1]] * 20)
    blocks = vector_codes.Blocks(points)
    entries = np.array([[100, 100], [0, 0], [-90, 4]])
    assert blocks.shortlists(entries).sum(1).tolist() == [1, 1]
    assert blocks.entry_sums(entries).tolist() == [[0, 0, 0], [20, 40, 60], [0, 0, 0]]


def test_hilbert_neighbours_touch():
    points = np.array([(x, y) for x in range(16) for y in range(16)])
    path = points[np.argsort(hilbert_keys(points))]
    assert np.abs(np.diff(path, axis=0)).sum(1).max() == 1
