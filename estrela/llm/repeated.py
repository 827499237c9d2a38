"""Which hashes occur more than once in a whole corpus, as a bitmap of fixed size.

Most shingle signatures and most pairs of terms occur once and matter to
nobody.  Their places are counted in packed form, a range of places at a time,
so that only the others need become rows.  The bitmap lets every repeated hash
through, and some others by chance, which cost a row but change nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estrela.llm.rows import with_library

FILTER_BITS = 28  # 32 MB
_PLACE_BITS = 32
_RANGE_BITS = 20  # places that a task counts at a time


def repeated_hashes(rows: DataFrame, hashes_of: Callable[[pa.RecordBatch], Iterable[np.ndarray]], least: int = 2) -> Broadcast:
    """A filter for ``is_repeated`` of the hashes that occur at least ``least`` times.

    ``hashes_of`` gives the unsigned 64-bit hashes in a batch of ``rows``.
    """
    in_range = (1 << _RANGE_BITS) - 1

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = np.sort(np.concatenate([np.empty(0, np.uint32), *(x.astype(np.uint32) for x in hashes_of(batch))]))
            bounds = np.searchsorted(places, np.arange((1 << _PLACE_BITS - _RANGE_BITS) + 1) << _RANGE_BITS)
            filled = np.flatnonzero(np.diff(bounds))
            yield pa.RecordBatch.from_arrays([
                pa.array(filled), pa.array([places[bounds[i]:bounds[i + 1]].tobytes() for i in filled], pa.binary())],
                ["range", "places"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, counts = None, np.zeros(1 << _RANGE_BITS, np.uint8)
        for batch in batches:
            for number, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if number != current:
                    if current is not None:
                        yield counted(current, counts)
                    current, counts = number, np.zeros(1 << _RANGE_BITS, np.uint8)
                own, times = np.unique(np.frombuffer(packed, np.uint32) & np.uint32(in_range), return_counts=True)
                counts[own] = np.minimum(counts[own] + times, least)
        if current is not None:
            yield counted(current, counts)

    def counted(number: int, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([
            pa.array([number % (1 << FILTER_BITS - _RANGE_BITS)]), pa.array([np.packbits(counts == least).tobytes()])],
            ["range", "bits"])

    ranges = with_library(rows).mapInArrow(spread, "range long, places binary").repartition("range").sortWithinPartitions(
        "range").mapInArrow(count, "range long, bits binary")
    # Several ranges share each part of the bitmap; they are combined before anything is collected.
    parts = ranges.groupBy("range").agg(F.collect_list("bits").alias("bits")).mapInArrow(_combine, "range long, bits binary")
    bitmap = np.zeros(1 << FILTER_BITS - 3, np.uint8)
    for part in parts.collect():
        bitmap[part["range"] << _RANGE_BITS - 3:][:1 << _RANGE_BITS - 3] = np.frombuffer(part["bits"], np.uint8)
    return rows.sparkSession.sparkContext.broadcast(bitmap)


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        joined = [np.bitwise_or.reduce([np.frombuffer(b, np.uint8) for b in bits]).tobytes()
                  for bits in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(joined, pa.binary())], ["range", "bits"])


def is_repeated(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the unsigned hashes the filter lets through."""
    places = hashes & np.uint64((1 << FILTER_BITS) - 1)
    return bitmap[places >> np.uint64(3)] >> (np.uint8(7) - (places & np.uint64(7)).astype(np.uint8)) & 1 == 1
