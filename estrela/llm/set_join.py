"""Texts whose sets of word shingles are similar, found by partition-and-enumerate signatures.

Two sets with a Jaccard similarity of at least the threshold differ in few
elements for their size.  Sets are compared within bands of similar size, so
that number has a bound.  The space of element hashes is cut into regions and
each region into parts: by the pigeonhole principle some region holds no more
than its share of the differing elements, and some part of it no more than one.
Every part is cut into three, and every two thirds of a part are a signature;
one differing element leaves one of them equal.  So no similar pair is missed.

Equal signatures alone would give many false pairs.  With each signature goes
a parity sketch of its region: one bit for the parity of the number of elements
in each of 128 cells.  A differing element flips one bit, so sketches that
differ in more bits than the region's share prove a pair to be out.  What is
left is compared element by element.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estrela.llm.repeated import is_repeated, repeated_hashes
from estrela.llm.rows import with_library
from estrela.llm.terms import passes, term_filter
from estrela.operators.components import component_roots
from estrela.session import cut_lineage

REGION_ELEMENTS = 128
SKETCH_BITS = 128
THIRDS = 3
BLOCK_ROWS = 4096  # larger groups of one signature are compared block against block, in tasks of their own
_PART_BYTES = 1 << 20
_ROWS_HELD = 1 << 20
TEXTS_AT_ONCE = 512
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_WORD_FACTORS = np.array([xxhash.xxh64_intdigest(b"word", i) | 1 for i in range(64)], np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Hashes of 64-bit numbers, one to one."""
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(32)


def _word_hashes(data: bytes) -> np.ndarray:
    """Hashes of the words of a text in order, read in parts of about a megabyte."""
    hashes, start = [], 0
    while start < len(data):
        space = _SPACE.search(data, start + _PART_BYTES)
        end = space.start() if space else len(data)
        words = data[start:end].split()
        hashes.append(np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)))
        start = end
    return np.concatenate(hashes) if hashes else np.empty(0, np.uint64)


def shingle_sets(texts: list[str | None], words: int = 5) -> list[np.ndarray]:
    """Sorted hashes of the distinct shingles of each text; with fewer words a text is one shingle, without words none.

    A-Z are lower-cased and words are separated by ASCII white space.
    """
    hashes = [_word_hashes((text or "").encode("utf-8", "surrogatepass").lower()) for text in texts]
    ends = np.cumsum([0, *map(len, hashes)]).tolist()
    flat = np.concatenate([*hashes, np.zeros(words, np.uint64)])
    joined = sum(flat[i:ends[-1] + i] * _WORD_FACTORS[i] for i in range(words))  # from every word on
    whole = mixed(joined)
    return [np.unique(whole[start:end - words + 1]) if end - start >= words else
            mixed((own * _WORD_FACTORS[words:words + len(own)]).sum(keepdims=True)) if len(own) else own
            for own, start, end in zip(hashes, ends, ends[1:])]


def _name(elements: np.ndarray) -> int:
    """A set's hash, as a signed number."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(elements.tobytes())).view(np.int64))


class Bands:
    """Size bands for a similarity threshold in percent, and how each is partitioned.

    A set meets partners of its own band and of its neighbours: it has
    signatures for its band and, if a larger partner can be there, the next.
    """

    def __init__(self, percent: int) -> None:
        self.percent = percent
        lows = [1]
        while lows[-1] < 1 << 40:
            lows.append(lows[-1] * 100 // percent + 1)
        self.lows = np.array(lows)

    def differing(self, elements: int) -> int:
        """In how many elements two similar sets can differ that have so many elements together."""
        return elements * (100 - self.percent) // (100 + self.percent)

    def of(self, size: int) -> list[int]:
        own = int(np.searchsorted(self.lows, size, "right")) - 1
        return [own, own + 1] if size * 100 // self.percent >= self.lows[own + 1] else [own]

    def layout(self, band: int) -> tuple[int, int, int]:
        """Regions, parts of a region, and in how many elements a region may differ."""
        largest = int(self.lows[band + 1]) - 1
        regions = -(-largest // REGION_ELEMENTS)
        radius = self.differing(2 * largest) // regions
        return regions, radius // 2 + 1, radius


def band_signatures(sets: list[np.ndarray], band: int, bands: Bands) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All signatures of sets in one band, each with the number of its sketch; and the sketches (two numbers each).

    Every set has as many sketches as the band has regions, one set after the other.
    """
    regions, parts, _ = bands.layout(band)
    cells = regions * parts
    elements, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), list(map(len, sets)))
    part = ((elements >> np.uint64(32)) * np.uint64(cells) >> np.uint64(32)).astype(np.int64)
    bounds = np.concatenate([[0], np.bincount(owner * cells + part, minlength=len(sets) * cells).cumsum()])
    third = (elements.astype(np.uint16) % np.uint16(THIRDS))
    names = mixed(np.arange(THIRDS * cells, dtype=np.uint64) + np.uint64(band << 48)).reshape(THIRDS, -1)
    found = np.empty((THIRDS, len(sets), cells), np.uint64)
    for i in range(THIRDS):
        sums = np.concatenate([np.zeros(1, np.uint64), np.where(third == i, np.uint64(0), elements).cumsum()])[bounds]
        found[i] = np.diff(sums).reshape(-1, cells) ^ names[i]
    sketch = np.repeat(np.arange(len(sets) * regions), parts)
    odd = parities(elements, owner * regions + part // parts, len(sets) * regions, SKETCH_BITS)
    return mixed(found.ravel()), np.tile(sketch, THIRDS), odd


def parities(elements: np.ndarray, owners: np.ndarray, count: int, bits: int) -> np.ndarray:
    """For each of ``count`` owners the parity sketch of its elements, as a row of 64-bit numbers."""
    cell = (elements >> np.uint64(16)).astype(np.int64) & bits - 1
    odd = np.bincount(owners * bits + cell, minlength=count * bits).astype(np.uint8) & 1
    return np.packbits(odd).view(np.uint64).reshape(count, bits // 64)


def by_band(sets: list[np.ndarray], bands: Bands) -> Iterator[tuple[int, np.ndarray]]:
    """Each band with the numbers of the sets that have signatures for it."""
    chosen: dict[int, list[int]] = {}
    for i, elements in enumerate(sets):
        for band in bands.of(len(elements)) if len(elements) else ():
            chosen.setdefault(band, []).append(i)
    yield from ((band, np.array(numbers)) for band, numbers in chosen.items())


def _set_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return with_library(docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                                    F.col(text_col).alias("text")))


def _shared_signatures(texts: DataFrame, bands: Bands, words: int) -> Broadcast:
    """A filter that lets every signature of more than one text through; most occur once and need not become rows."""
    def found(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        once = dict(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())).values()  # each text once
        for part in batched(once, TEXTS_AT_ONCE):
            sets = shingle_sets(list(part), words)
            for band, own in by_band(sets, bands):
                yield band_signatures([sets[i] for i in own], band, bands)[0]

    return repeated_hashes(texts.select("text_hash", "text"), found)


def _described(texts: DataFrame, bands: Bands, words: int, shared: Broadcast) -> DataFrame:
    """``id``, ``text_hash``, ``node`` (names the set; null for none), ``n_shingles`` and the ``members`` of shared buckets."""
    member = [pa.field(name, pa.int64()) for name in ("bucket", "low", "high")] + [pa.field("radius", pa.int32())]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for low in range(0, batch.num_rows, TEXTS_AT_ONCE):
                yield described(batch.slice(low, TEXTS_AT_ONCE), seen)

    def described(rows: pa.RecordBatch, seen: set[int]) -> pa.RecordBatch:
        sets = shingle_sets(rows.column(2).to_pylist(), words)
        nodes = [_name(elements) if len(elements) else None for elements in sets]
        new = []  # copies of a set need no members of their own
        for node, elements in zip(nodes, sets):
            new.append(elements if node not in seen else elements[:0])
            seen.add(node)
        owners, buckets, sketched, radius = [np.empty(0, np.int64)], [np.empty(0, np.uint64)], [np.empty((0, 2), np.uint64)], []
        for band, own in by_band(new, bands):
            found, sketch, sketches = band_signatures([new[i] for i in own], band, bands)
            kept = np.flatnonzero(is_repeated(shared.value, found))
            regions, _, within = bands.layout(band)
            owners.append(own[sketch[kept] // regions])
            buckets.append(found[kept])
            sketched.append(sketches[sketch[kept]])
            radius += [within] * len(kept)
        owner = np.concatenate(owners)
        order = np.argsort(owner, kind="stable")
        low, high = np.concatenate(sketched)[order].T
        members = pa.StructArray.from_arrays(
            [*(pa.array(np.ascontiguousarray(x).view(np.int64)) for x in (np.concatenate(buckets)[order], low, high)),
             pa.array(np.array(radius, np.int32)[order])], fields=member)
        ends = np.searchsorted(owner[order], np.arange(rows.num_rows + 1)).astype(np.int32)
        return pa.RecordBatch.from_arrays([
            rows.column(0), rows.column(1), pa.array(nodes, pa.int64()), pa.array([len(x) for x in sets], pa.int64()),
            pa.ListArray.from_arrays(ends, members)], ["id", "text_hash", "node", "n_shingles", "members"])

    kind = texts.schema["id"].dataType.simpleString()
    return cut_lineage(texts.mapInArrow(
        describe, f"id {kind}, text_hash long, node long, n_shingles long, "
                  "members array<struct<bucket: long, low: long, high: long, radius: int>>"), "sets")


def possible_pairs(rows: dict[str, np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Places i, j of rows in one bucket whose sketches allow them to be similar, with the sketches' distance.

    Rows are sorted by bucket; each is compared with those 1, 2, ... places on.
    """
    bucket, low, high = rows["bucket"], rows["low"].view(np.uint64), rows["high"].view(np.uint64)
    i = np.arange(len(bucket))
    step = 0
    while len(i):
        step += 1
        i = i[i + step < len(bucket)]
        i = i[bucket[i] == bucket[i + step]]
        distance = np.bitwise_count(low[i] ^ low[i + step]) + np.bitwise_count(high[i] ^ high[i + step])
        near = (distance <= rows["radius"][i]) & (rows["node"][i] != rows["node"][i + step])
        yield i[near], i[near] + step, distance[near]


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    """Whole buckets from sorted batches, together at least ``BLOCK_ROWS`` rows but for the last."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(part.num_rows for part in held) >= BLOCK_ROWS:
            table = pa.Table.from_batches(held).combine_chunks()
            bucket = table["bucket"].to_numpy()
            end = int(np.searchsorted(bucket, bucket[-1]))
            if end:
                yield {name: table[name].to_numpy()[:end] for name in table.column_names}
            held = table.slice(end).to_batches()
    if held:
        table = pa.Table.from_batches(held)
        yield {name: table[name].to_numpy() for name in table.column_names}


def _in_blocks(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` with a ``bucket``: their ``key``, or for one with several ``blocks`` every pair of blocks they are part of."""
    own = F.pmod(F.xxhash64("node"), F.coalesce("blocks", F.lit(1))).cast("int")
    met = rows.select("*", own.alias("own"), F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)).alias("other"))
    return met.withColumn("bucket", F.when(F.col("blocks") > 1, F.xxhash64(
        key, F.least("own", "other"), F.greatest("own", "other"))).otherwise(F.col(key))).drop("own", "other", "blocks")


def _dealt(sets: DataFrame) -> DataFrame:
    """A row for every member of a bucket; large buckets are dealt to pairs of blocks."""
    members = sets.select("node", F.inline("members"))
    large = cut_lineage(members.groupBy("bucket").count().where(F.col("count") > BLOCK_ROWS).select(
        "bucket", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks")), "large-buckets")
    return members if large.isEmpty() else _in_blocks(members.join(large, "bucket", "left"), "bucket")


def _hubs(size: int, pairs: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``size`` places the first one that the pairs connect it with."""
    hub = np.arange(size)
    i, j = (np.concatenate([hub[:0], *side]) for side in (list(zip(*pairs)) or [(), ()]))
    while (differ := hub[i] != hub[j]).any():
        i, j = i[differ], j[differ]
        first = np.minimum(hub[i], hub[j])
        np.minimum.at(hub, hub[i], first)
        np.minimum.at(hub, hub[j], first)
        while (hub != hub[hub]).any():
            hub = hub[hub]
    return hub


def _candidates(members: DataFrame) -> DataFrame:
    """Every ``node`` that can be similar to others of a bucket, with the nearest such ``partner`` and the group's ``hub``.

    Over all buckets, partners are what to compare first, and hubs connect all
    sets that can be similar directly or through others.
    """
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for rows in _buckets(batches):
            node = rows["node"]
            least, partner, pairs = np.full(len(node), SKETCH_BITS + 1), np.zeros(len(node), np.int64), []
            for i, j, distance in possible_pairs(rows):
                pairs.append((i, j))
                for own, other in ((i, j), (j, i)):
                    # Of equally near partners all choose the same one, so that groups gather around few sets.
                    better = (distance < least[own]) | (distance == least[own]) & (node[other] < partner[own])
                    least[own[better]], partner[own[better]] = distance[better], node[other[better]]
            kept = least <= SKETCH_BITS
            held.append(np.column_stack([node, partner, node[_hubs(len(node), pairs)]])[kept])
            size += len(held[-1])
            if size >= _ROWS_HELD:
                held = [np.unique(np.concatenate(held), axis=0)]
                yield batch_of(held.pop())
                size = 0
        if size:
            yield batch_of(np.unique(np.concatenate(held), axis=0))

    def batch_of(rows: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(x)) for x in rows.T], ["node", "partner", "hub"])

    return cut_lineage(members.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        choose, "node long, partner long, hub long").distinct(), "candidates")


def _contents(nodes: DataFrame, sets: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """``node``, its ``elements`` and their ``sketch`` for the given nodes; only their texts are worked through again."""
    wanted = term_filter(sets.join(nodes, "node", "left_semi").groupBy("node").agg(F.min("text_hash").alias("term")).select("term"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for i in np.flatnonzero(passes(wanted.value, batch.column(0).to_numpy())).tolist():
                text_hash = batch.column(0)[i].as_py()
                elements, = shingle_sets([batch.column(1)[i].as_py()], words) if text_hash not in seen else [()]
                seen.add(text_hash)
                if len(elements):
                    bits = max(64, 1 << (4 * len(elements)).bit_length())
                    sketch = parities(elements, np.zeros(len(elements), np.int64), 1, bits)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([_name(elements)]), *(pa.array([x.tobytes()], pa.binary()) for x in (elements, sketch))],
                        ["node", "elements", "sketch"])

    return cut_lineage(texts.select("text_hash", "text").mapInArrow(
        read, "node long, elements binary, sketch binary").dropDuplicates(["node"]).join(nodes, "node", "left_semi"), "contents")


def _similar(pairs: DataFrame, contents: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` of nodes ``a`` and ``b`` whose sets are similar, compared element by element."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for a, b in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                both = np.concatenate([np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)])
                union = len(np.unique(both))
                kept.append(100 * (len(both) - union) >= percent * union)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(kept, pa.bool_()))

    met = pairs.join(contents.select(F.col("node").alias("a"), F.col("elements").alias("of_a")), "a").join(
        contents.select(F.col("node").alias("b"), F.col("elements").alias("of_b")), "b").select("a", "b", "of_a", "of_b")
    return cut_lineage(met.mapInArrow(compare, "a long, b long"), "similar")


def folded(sketch: np.ndarray, words: int) -> np.ndarray:
    """A parity sketch of fewer cells, ``words`` numbers long, from one of more."""
    return np.bitwise_xor.reduce(sketch.reshape(-1, words), axis=0)


def _unlinked_pairs(families: DataFrame, contents: DataFrame, roots: DataFrame, bands: Bands) -> DataFrame:
    """All pairs of one family that aren't connected yet and whose larger sketches still allow them to be similar."""
    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _buckets(batches):
            starts = np.flatnonzero(np.diff(rows["bucket"], prepend=rows["bucket"][0] - 1 if len(rows["bucket"]) else 0))
            for low, high in zip(starts, [*starts[1:], len(rows["bucket"])]):
                node, root, size = (rows[name][low:high] for name in ("node", "root", "n_shingles"))
                own = [np.frombuffer(x, np.uint64) for x in rows["sketch"][low:high]]
                sketches = np.array([folded(x, min(map(len, own))) for x in own])
                for i in range(high - low - 1):
                    others = np.flatnonzero(root[i + 1:] != root[i]) + i + 1
                    distance = np.bitwise_count(sketches[others] ^ sketches[i]).sum(1, dtype=np.int64)
                    found = node[others[distance <= bands.differing(size[others] + size[i])]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.minimum(found, node[i])), pa.array(np.maximum(found, node[i]))], ["a", "b"])

    rooted = cut_lineage(families.join(roots, "node", "left").select(
        "node", "n_shingles", "family", F.coalesce("root", "node").alias("root")), "rooted")
    apart = rooted.groupBy("family").agg(F.min("root").alias("first"), F.max("root").alias("last"),
                                         F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks")).where("first < last")
    rows = _in_blocks(rooted.join(apart, "family"), "family").join(contents.select("node", "sketch"), "node")
    return rows.select("bucket", "node", "root", "n_shingles", "sketch").repartition("bucket").sortWithinPartitions(
        "bucket").mapInArrow(pair, "a long, b long").distinct()


def similar_texts(docs: DataFrame, percent: int = 80, words: int = 5,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The group of similar texts of every text, one row per row of ``docs``.

    Two texts are linked if the distinct shingles that both have are at least
    ``percent`` of those that either has.  Returns ``id_col``, ``n_shingles`` and
    ``component_id``: the smallest id that can be reached over links, the text's
    own included.  Null texts and texts without words have no shingles and are
    linked with nothing.  Null ids are passed over; a group of nothing else has
    a null ``component_id``.
    """
    bands, texts = Bands(percent), _set_texts(docs, id_col, text_col)
    sets = _described(texts, bands, words, _shared_signatures(texts, bands, words))
    near = _candidates(_dealt(sets))
    families = component_roots(near.select(F.explode(F.array(
        F.struct(F.col("node").alias("a"), F.col("hub").alias("b")),
        F.struct(F.col("node").alias("a"), F.col("partner").alias("b")))).alias("end")).select("end.*")).withColumnRenamed("root", "family")
    sizes = sets.select("node", "n_shingles").dropDuplicates(["node"])
    families = cut_lineage(families.join(sizes, "node"), "families")
    contents = _contents(families.select("node"), sets, texts, words)
    pairs = cut_lineage(near.select(F.least("node", "partner").alias("a"), F.greatest("node", "partner").alias("b")).distinct(), "pairs")
    links = _similar(pairs, contents, percent)
    roots = component_roots(links)
    others = cut_lineage(_unlinked_pairs(families, contents, roots, bands).join(pairs, ["a", "b"], "left_anti"), "pairs")
    if not others.isEmpty():
        roots = component_roots(links.unionByName(_similar(others, contents, percent)))
    firsts = cut_lineage(sets.where("node is not null").groupBy("node").agg(F.min("id").alias("first_id")).join(
        roots, "node", "left").select("node", "first_id", F.coalesce("root", "node").alias("root")), "firsts")
    groups = firsts.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = cut_lineage(firsts.join(groups, "root").select("node", "component_id"), "labels")
    alone = sets.where("node is null").select("id", "n_shingles", F.col("id").alias("component_id"))
    return sets.where("node is not null").join(labels, "node").select("id", "n_shingles", "component_id").unionByName(
        alone).withColumnRenamed("id", id_col)
