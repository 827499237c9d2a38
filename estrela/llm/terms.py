"""Terms of texts and in how many documents they stand.

A term is a run of ASCII letters and digits and of all characters beyond ASCII,
with A-Z lower-cased.  Statistics are wanted for some terms only.  Those are
named to the scan by a bitmap of their hashes, whose size is fixed: it is sent
to every task however many terms there are, and a term that is let through by
chance only costs a row.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estrela.llm.rows import with_library

FILTER_BITS = 1 << 26  # 8 MB
HASH_SEED = 42  # of Spark's xxhash64, so that both sides hash alike
_BUCKET_BITS = 1 << 15  # of Spark's bitmap functions
_COUNTED_TERMS = 1 << 17

_TERM_BYTES = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0x20 for byte in bytes(range(256)).lower())


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order, as UTF-8; none for a null text."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()


def hash_terms(terms: Iterable[bytes]) -> np.ndarray:
    """Signed 64-bit hashes, equal to ``xxhash64`` of the terms in Spark."""
    return np.fromiter((xxhash.xxh64_intdigest(term, HASH_SEED) for term in terms), np.uint64).view(np.int64)


def term_filter(terms: DataFrame) -> Broadcast:
    """A bitmap of the hashes in the column ``term`` (long), for ``passes``."""
    place = F.col("term").bitwiseAND(F.lit(FILTER_BITS - 1)) + 1
    parts = terms.where("term is not null").groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    bitmap = np.zeros(FILTER_BITS // 8, np.uint8)
    for part in parts:
        start = (part["bucket"] - 1) * _BUCKET_BITS // 8
        bitmap[start:start + _BUCKET_BITS // 8] = np.frombuffer(part["bits"], np.uint8)
    return terms.sparkSession.sparkContext.broadcast(bitmap)


def passes(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes may be among the wanted terms."""
    places = hashes & (FILTER_BITS - 1)
    return bitmap[places >> 3] >> (places & 7).astype(np.uint8) & 1 == 1


def named_rows(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``row_key`` isn't in ``keys``, and those where it may be.

    The keys are named by a bitmap, so the first part, usually by far the
    larger one, is never shuffled, however many keys there are.
    """
    wanted = term_filter(keys.select(F.xxhash64("row_key").alias("term")))
    named = F.pandas_udf(lambda hashes: pd.Series(passes(wanted.value, hashes.to_numpy())), "boolean")
    marked = with_library(rows).withColumn("named", named(F.xxhash64("row_key")))
    return marked.where("not named").drop("named"), marked.where("named").drop("named")


def document_counts(docs: DataFrame, wanted: Broadcast, text_col: str = "text") -> DataFrame:
    """``term`` (hash) and ``documents``: in how many rows of ``docs`` a wanted term stands.

    Each task adds up the wanted terms of all its texts before anything is
    shuffled; only one that holds ``_COUNTED_TERMS`` of them passes its counts on earlier.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        totals: Counter[int] = Counter()

        def sort_out() -> None:
            """Move the wanted terms to the totals and forget the others."""
            hashes = hash_terms(counts)
            found = passes(wanted.value, hashes)
            totals.update(dict(zip(hashes[found].tolist(), np.fromiter(counts.values(), np.int64)[found].tolist())))
            counts.clear()

        def counted() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays(
                [pa.array(list(totals), pa.int64()), pa.array(list(totals.values()), pa.int64())], ["term", "documents"])
            totals.clear()
            return batch

        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update(set(terms_of(text)))
                if len(counts) >= _COUNTED_TERMS:
                    sort_out()
                    if len(totals) >= _COUNTED_TERMS:
                        yield counted()
        sort_out()
        yield counted()

    return with_library(docs.select(text_col)).mapInArrow(count, "term long, documents long").groupBy("term").agg(
        F.sum("documents").alias("documents"))
