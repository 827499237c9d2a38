"""Short codes for vectors: each part of a vector is replaced by the nearest entry of a codebook.

Vectors are cut into equal parts, and every part position has a codebook that
is refined in rounds: parts go to their nearest entry, entries move to the mean
of their parts.  All of it is integer arithmetic, so results don't depend on
how the rows are spread.

Within a task the parts of one position are sorted along a Hilbert curve, so
that neighbours are alike, and stored flat in small blocks, each with its
bounding box and its sum.  Distances from the box to the entries leave a short
list of entries that can be nearest to anything inside.  If one is left, the
block's sum is added to it as a whole; else only the listed ones are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estrela.llm.rows import with_library
from estrela.operators.joins import lookup_join
from estrela.session import cut_lineage

SCALE = 256
LARGEST = 1 << 26  # components beyond it are taken as it, so that all sums fit 64 bits
BLOCK = 32  # parts with one box
CHUNK_VALUES = 1 << 20  # components that are sorted together
_KEY_BITS = 63


def hilbert_keys(points: np.ndarray) -> np.ndarray:
    """Places of integer points along a Hilbert curve through their bounding box.

    Skilling's transform turns coordinates into the curve's index one bit at a
    time; with many dimensions only the first ones and their highest bits count.
    """
    dims = min(points.shape[1], _KEY_BITS)
    bits = min(16, _KEY_BITS // dims)
    low = points[:, :dims].min(0)
    span = max(1, int((points[:, :dims].max(0) - low).max()))
    axes = list(((points[:, :dims] - low) * ((1 << bits) - 1) // span).T.copy())
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for i in range(dims):
            is_set = axes[i] >> bit & 1 == 1
            swap = np.where(is_set, 0, (axes[0] ^ axes[i]) & below)
            axes[i] = axes[i] ^ swap
            axes[0] = axes[0] ^ np.where(is_set, below, swap)
    for i in range(1, dims):
        axes[i] = axes[i] ^ axes[i - 1]
    flip = np.zeros(len(points), np.int64)
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where(axes[-1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    keys = np.zeros(len(points), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (axis ^ flip) >> bit & 1
    return keys


class Blocks:
    """The parts of one position in Hilbert order, in blocks with a box and a sum each."""

    def __init__(self, points: np.ndarray) -> None:
        """``points`` are sorted; the last block is filled up with its last point, which isn't summed."""
        self.size, self.width = points.shape
        starts = np.arange(0, self.size, BLOCK)
        self.points = np.concatenate([points, np.repeat(points[-1:], -self.size % BLOCK, 0)]).reshape(-1, BLOCK, self.width)
        self.low, self.high = self.points.min(1), self.points.max(1)
        self.sums = np.add.reduceat(points, starts, 0)
        self.sizes = np.diff(starts, append=self.size)

    def shortlists(self, entries: np.ndarray) -> np.ndarray:
        """Which entries can be the nearest to a point of each block.

        An entry is out if its least distance from the box exceeds another's greatest.
        """
        under, over = self.low[:, None] - entries, entries - self.high[:, None]
        nearest = (np.maximum(np.maximum(under, over), 0) ** 2).sum(2)
        furthest = (np.maximum(np.abs(over), np.abs(under)) ** 2).sum(2)
        return nearest <= furthest.min(1)[:, None]

    def nearest(self, entries: np.ndarray, listed: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry and squared distance of every point in the given blocks; the lower entry wins a tie."""
        code = np.empty((len(blocks), BLOCK), np.int64)
        error = np.empty((len(blocks), BLOCK), np.int64)
        count = listed[blocks].sum(1)
        width = 1
        while width < 2 * len(entries):
            chosen = np.flatnonzero((count <= width) & (count > width // 2))
            for rows in np.array_split(chosen, len(chosen) * width // 4096 + 1):
                own = listed[blocks[rows]]
                order = np.argsort(~own, axis=1, kind="stable")[:, :width]
                gaps = self.points[blocks[rows]][:, :, None] - entries[order][:, None]
                distances = np.where(np.take_along_axis(own, order, 1)[:, None], (gaps ** 2).sum(3), np.iinfo(np.int64).max)
                best = distances.argmin(2)
                code[rows] = np.take_along_axis(order, best, 1)
                error[rows] = distances.min(2)
            width *= 2
        return code, error

    def entry_sums(self, entries: np.ndarray) -> np.ndarray:
        """Per entry the sum of its points, and their number as the last component."""
        listed = self.shortlists(entries)
        sums = np.zeros((len(entries), self.width + 1), np.int64)
        whole = listed.sum(1) == 1
        np.add.at(sums, listed[whole].argmax(1), np.column_stack([self.sums[whole], self.sizes[whole]]))
        rest = np.flatnonzero(~whole)
        code, _ = self.nearest(entries, listed, rest)
        real = np.arange(BLOCK) < self.sizes[rest][:, None]
        points = self.points[rest][real]
        np.add.at(sums, code[real], np.column_stack([points, np.ones(len(points), np.int64)]))
        return sums

    def codes(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry and squared distance of every point, in the blocks' order."""
        code, error = self.nearest(entries, self.shortlists(entries), np.arange(len(self.points)))
        return code.ravel()[:self.size], error.ravel()[:self.size]


def to_integers(vectors: np.ndarray) -> np.ndarray:
    """``floor(SCALE * x)`` of every component, within ``LARGEST``."""
    return np.floor(np.clip(vectors.astype(np.float64) * SCALE, -LARGEST, LARGEST)).astype(np.int64)


def _sorted_chunks(vectors: DataFrame, dims: int, parts: int) -> DataFrame:
    """Vectors in chunks, each row with ``ids``, ``labels`` and, per position, ``points`` in Hilbert order and their ``order``."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        rows = 0
        for batch in batches:
            for low in range(0, batch.num_rows, chunk_rows):
                held.append(batch.slice(low, chunk_rows))
                rows += held[-1].num_rows
                if rows >= chunk_rows:
                    yield packed(held)
                    held, rows = [], 0
        if rows:
            yield packed(held)

    def packed(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        values = to_integers(table["vector"].chunk(0).flatten().to_numpy(zero_copy_only=False))
        cut = np.ascontiguousarray(values.reshape(-1, parts, dims // parts).transpose(1, 0, 2))
        order = np.array([np.argsort(hilbert_keys(points), kind="stable") for points in cut])
        flat = np.take_along_axis(cut, order[:, :, None], 1)
        return pa.RecordBatch.from_arrays([
            *(pa.ListArray.from_arrays([0, table.num_rows], table[name].chunk(0)) for name in ("id", "label")),
            pa.array([order.astype(np.int32).tobytes()]), pa.array([flat.astype(np.int32).tobytes()])],
            ["ids", "labels", "order", "points"])

    chunk_rows = max(BLOCK, CHUNK_VALUES // dims)
    kinds = {field.name: field.dataType.simpleString() for field in vectors.schema}
    return cut_lineage(with_library(vectors).mapInArrow(
        pack, f"ids array<{kinds['id']}>, labels array<{kinds['label']}>, order binary, points binary"), "chunks")


def _blocks(points: bytes, parts: int, width: int) -> Iterator[Blocks]:
    for position in np.frombuffer(points, np.int32).reshape(parts, -1, width):
        yield Blocks(position.astype(np.int64))


def _refined(chunks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with every entry moved to the mean of its parts; entries without parts stay."""
    parts, entries, width = codebooks.shape

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for points in batch.column(0).to_pylist():
                for position, blocks in enumerate(_blocks(points, parts, width)):
                    sums[position] += blocks.entry_sums(codebooks[position])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["cell", "total"])

    # As many rows as the codebooks have components, however many vectors there are.
    cells = chunks.select("points").mapInArrow(total, "cell long, total long").groupBy("cell").agg(
        F.sum("total").alias("total")).toArrow().sort_by("cell")
    sums = cells["total"].to_numpy().reshape(parts, entries, width + 1)
    return np.where(sums[:, :, -1:] > 0, sums[:, :, :-1] // np.maximum(sums[:, :, -1:], 1), codebooks)


def _coded(chunks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``id``, ``label``, ``code`` and ``error`` of every vector."""
    parts, _, width = codebooks.shape

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, (order, points) in enumerate(zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())):
                places = np.frombuffer(order, np.int32).reshape(parts, -1)
                codes, errors = np.empty(places.shape[::-1], np.uint8), np.zeros(places.shape[1], np.int64)
                for position, blocks in enumerate(_blocks(points, parts, width)):
                    own, error = blocks.codes(codebooks[position])
                    codes[places[position], position] = own
                    errors[places[position]] += error
                written = codes.tobytes().hex()
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[row].values, batch.column(1)[row].values,
                    pa.array([written[i:i + 2 * parts] for i in range(0, len(written), 2 * parts)]), pa.array(errors)],
                    ["id", "label", "code", "error"])

    kinds = {field.name: field.dataType.elementType.simpleString() for field in chunks.schema if field.name in ("ids", "labels")}
    return chunks.mapInArrow(code, f"id {kinds['ids']}, label {kinds['labels']}, code string, error long")


def encode_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label") -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (position, entry, component) that they refer to.

    Codebooks start as the parts of the ``entries`` vectors with the smallest
    ids (of equal ids, the smaller vector first) and are refined ``rounds``
    times.  Returns ``id_col``, ``label_col``, ``code`` (the entry of every part,
    two hex digits each), ``error`` (squared distances, summed over the parts)
    and ``label_error`` (``error`` summed over equal labels, nulls together).

    Rows are left out if their vector is null, holds a null or a value that
    isn't finite, or is not as long as that of the smallest id; that length must
    be a multiple of ``parts``.  Repeated rows stay.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has two hex digits a part, so there can be 256 entries at most")
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where(F.col(vector_col).isNotNull() & (F.size(vector_col) > 0) & finite).select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    first = kept.orderBy(F.col("id").asc_nulls_last(), "vector").limit(1).collect()
    dims = len(first[0]["vector"]) if first else parts
    if dims % parts:
        raise ValueError(f"vectors of {dims} components can't be cut into {parts} equal parts")
    kept = kept.where(F.size("vector") == dims)
    start = [row["vector"] for row in kept.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()]
    codebooks = to_integers(np.array(start, float).reshape(len(start), parts, -1)).transpose(1, 0, 2) if start else \
        np.empty((parts, 0, 1), np.int64)
    chunks = _sorted_chunks(kept, dims, parts)
    for _ in range(rounds if start else 0):
        codebooks = _refined(chunks, codebooks)
    coded = cut_lineage(_coded(chunks, codebooks), "coded")
    errors = cut_lineage(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors")
    return lookup_join(coded, errors, "label", "label", ["label_error"]).withColumnsRenamed(
        {"id": id_col, "label": label_col}), codebooks


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers, comma-joined: by position, entry and place in the part."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
