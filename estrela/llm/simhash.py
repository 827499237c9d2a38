"""Near-duplicate detection with SimHash fingerprints.

A fingerprint has 64 bits; bit i is set if it is set in more than half of the
hashes of the text's word shingles.  Texts whose fingerprints differ in few
bits are linked, and linked texts form groups.

Fingerprints are cut into ``radius + MATCHING`` bands.  Two fingerprints within
the radius agree on at least ``MATCHING`` whole bands, so for every choice of
that many bands the fingerprints that agree there are compared, and no pair is
missed.  The comparison is bit-sliced: bit i of many fingerprints stands in one
long integer, the distances of all of them to their neighbours are added up by
carry-save counters, one bit each, and a block is left once every distance
exceeds the radius.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estrela.llm.rows import keyed_rows, row_key, with_library
from estrela.llm.terms import named_rows
from estrela.operators.components import component_roots
from estrela.session import cut_lineage

BITS = 64
MATCHING = 3  # bands that must agree: about 27 bits at a radius of 4
HASH_SEED = 42
BLOCK_ROWS = 512  # larger buckets are compared block against block, in tasks of their own
_PART_BYTES = 1 << 20
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def _word_parts(data: bytes) -> Iterator[list[bytes]]:
    """The words of a text, in parts of about a megabyte."""
    start = 0
    while start < len(data):
        space = _SPACE.search(data, start + _PART_BYTES)
        end = space.start() if space else len(data)
        yield data[start:end].split()
        start = end


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The unsigned 64-bit fingerprint of a text; zero without words.

    A text with fewer words than a shingle is one shingle.  A-Z are lower-cased
    and words are separated by ASCII white space.
    """
    ones, total, tail = np.zeros(BITS, np.int64), 0, []
    for words in _word_parts((text or "").encode("utf-8", "surrogatepass").lower()):
        words = tail + words
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))),
                repeat(HASH_SEED)), np.uint64)
        for block in np.array_split(hashes, len(hashes) // 8192 + 1):
            ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
        total += len(hashes)
        tail = words[len(words) - shingle_words + 1:] if len(words) >= shingle_words else words
    if not total and tail:  # a single hash has each of its bits in more than half of the hashes
        return xxhash.xxh64_intdigest(b" ".join(tail), HASH_SEED)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 5,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``text_hash`` and ``fingerprint`` (both long) of every whole text."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle_words) for t in batch.column(2).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(prints.view(np.int64))], names)

    source = docs.select(id_col, F.xxhash64(text_col).alias("text_hash"), text_col)
    names = [id_col, "text_hash", "fingerprint"]
    return with_library(source).mapInArrow(
        compute, f"`{id_col}` {source.schema[0].dataType.simpleString()}, text_hash long, fingerprint long")


def within_radius(planes: list[int], step: int, candidates: int, radius: int) -> int:
    """Which fingerprints lie within ``radius`` of the one ``step`` places on.

    ``planes[i]`` holds bit i of all fingerprints, one place each; ``candidates``
    marks the places to compare.  Two planes at a time are added to the lowest
    counter bit by a carry-save adder and the carry moves up.  The counters start
    so that they overflow when a distance passes the radius.
    """
    width = max(1, radius.bit_length())
    start = (1 << width) - 1 - radius
    counters = [candidates if start >> i & 1 else 0 for i in range(width)]
    near = candidates
    for low, high in zip(planes[::2], planes[1::2]):
        x, y = low ^ low >> step, high ^ high >> step
        ones = counters[0]
        both = x ^ y
        counters[0] = ones ^ both
        carry = x & y | ones & both
        for i in range(1, width):
            counters[i], carry = counters[i] ^ carry, counters[i] & carry
        near &= ~carry
        if not near:
            break
    return near


def _places(mask: int, size: int) -> np.ndarray:
    data = np.frombuffer(mask.to_bytes(size // 8 + 1, "little"), np.uint8)
    return np.flatnonzero(np.unpackbits(data, bitorder="little"))


def _mask(places: np.ndarray) -> int:
    return int.from_bytes(np.packbits(places, bitorder="little").tobytes(), "little")


def link_block(buckets: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints of equal buckets that lie within the radius of each other.

    Rows are sorted by bucket.  A linked fingerprint appears once on the left,
    so there are no more links than rows, however many pairs are near.
    """
    size = len(prints)
    bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = [_mask(bits[:, i]) for i in range(BITS)]
    group = np.arange(size)
    for step in range(1, size):
        same = buckets[step:] == buckets[:-step]
        if not same.any():
            break
        places = _places(within_radius(planes, step, _mask(same), radius), size)
        for i in places[group[places] != group[places + step]]:
            low, high = sorted((group[i], group[i + step]))
            if low != high:
                group[group == high] = low
    linked = np.flatnonzero(group != np.arange(size))
    return prints[linked], prints[group[linked]]


def _blocks(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Whole buckets from sorted batches, in blocks of at least ``rows`` rows but for the last."""
    buckets, prints = np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in batches:
        buckets = np.concatenate([buckets, batch.column(0).to_numpy()])
        prints = np.concatenate([prints, batch.column(1).to_numpy()])
        starts = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1]])
        first = 0
        for start in starts[1:]:
            if start - first >= rows:
                yield buckets[first:start], prints[first:start]
                first = start
        buckets, prints = buckets[first:], prints[first:]
    if len(prints):
        yield buckets, prints


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``radius`` bits of each other.

    ``prints`` has one row per distinct ``fingerprint``.
    """
    bands = radius + MATCHING
    edges = [round(i * BITS / bands) for i in range(bands + 1)]
    masks = [sum((1 << edges[i + 1]) - (1 << edges[i]) for i in chosen)
             for chosen in combinations(range(bands), MATCHING)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    keyed = prints.select("fingerprint", F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(mask)))
        for i, mask in enumerate(signed)])).alias("bucket"))
    sizes = cut_lineage(keyed.groupBy("bucket").count().where("count > 1").select(
        "bucket", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks")), "buckets")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    met = keyed.join(sizes, "bucket").select(
        "bucket", "fingerprint", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    dealt = met.select(
        F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"), "fingerprint")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buckets, values in _blocks(batches, BLOCK_ROWS):
            a, b = link_block(buckets, values, radius)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, radius: int = 3,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The group of near duplicates of every text, one row per row of ``docs``.

    Returns ``id_col``, ``text_hash``, ``fingerprint`` (long), ``root`` (the
    fingerprint that stands for the group) and ``component_id``: the smallest id among the texts that can be reached over
    links of at most ``radius`` differing bits, the text itself included.  Null
    and empty texts have fingerprint zero and are linked like any other.  Null
    ids are passed over; a group of nothing else has a null ``component_id``.
    """
    prints = cut_lineage(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    distinct = cut_lineage(prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")), "distinct")
    roots = component_roots(fingerprint_links(distinct, radius)).withColumnRenamed("node", "fingerprint")
    members = cut_lineage(distinct.join(roots, "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")), "members")
    groups = cut_lineage(members.groupBy("root").agg(F.min("first_id").alias("component_id")), "groups")
    labels = cut_lineage(members.join(groups, "root").select("fingerprint", "root", "component_id"), "labels")
    return prints.join(labels, "fingerprint").select(id_col, "text_hash", "fingerprint", "root", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 5, radius: int = 3,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near duplicates: that with the smallest id.

    Rows without an id stay only where a group has no other.  Of rows that
    repeat the id and the text one stays.
    """
    groups = near_duplicates(docs, shingle_words, radius, id_col, text_col)
    first = F.min(F.struct(F.col(id_col).isNull().alias("missing"), F.col(id_col).alias("id"), "text_hash")).alias("first")
    keyed = cut_lineage(groups.select(
        "root", id_col, "text_hash", row_key(id_col, "text_hash").alias("row_key")), "keyed")
    kept = cut_lineage(keyed.groupBy("root").agg(first).select(
        row_key("first.id", "first.text_hash").alias("row_key")), "kept")
    # Most rows stand alone and stay where they are.  Only rows to drop and repeated ones are looked up.
    copies = keyed.groupBy("row_key").count().join(kept.withColumn("kept", F.lit(True)), "row_key", "left").where(
        F.col("kept").isNull() | (F.col("count") > 1))
    alone, others = named_rows(keyed_rows(docs, id_col, text_col), cut_lineage(copies.select("row_key"), "copies"))
    # Repeats go before the join, most of them before the shuffle, so that they never meet in one task.
    one_each = others.dropDuplicates(["row_key"]).join(kept, "row_key", "left_semi")
    return alone.unionByName(one_each).select("row.*")
