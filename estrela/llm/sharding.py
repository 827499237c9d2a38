"""Shards of nearly equal size from sampled splitters.

Rows get a key: a hash of their text, then of the row itself, so equal texts
stand next to each other.  A sample of keys, drawn in proportion to size, gives
boundaries that cut the key space into many ranges of similar size.  Boundaries
first fall between groups of equal texts; a range that still holds too much is
subdivided by further samples, then also within a group, which spreads the
numbering of its rows.  The ranges are dealt to the shards, the largest first;
those that share a group go to one shard, unless it is larger than a shard.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estrela.llm.rows import with_library
from estrela.session import cut_lineage

RANGES_PER_SHARD = 128
ROWS_PER_RANGE = 1_000_000
SAMPLES_PER_RANGE = 20
OVERFULL = 8  # times its due share, from which a range is subdivided, even within equal texts
_ROW_BITS = 24  # the key's lower bits, which tell rows of equal texts apart


def keyed_rows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``size`` (UTF-8 bytes plus 1), ``text_crc32`` and the row's ``key``, stored once.

    A null text counts as empty.
    """
    text = F.coalesce(text_col, F.lit(""))
    row = F.xxhash64(F.monotonically_increasing_id()).bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    group = F.shiftleft(F.shiftrightunsigned(F.xxhash64(text), _ROW_BITS + 1), _ROW_BITS)
    return cut_lineage(docs.select(
        id_col, (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        group.bitwiseOR(row).alias("key")), "keyed")


def _in_range(cuts: np.ndarray):
    """The number of the range a key falls in: how many of the sorted ``cuts`` are not above it."""
    @F.pandas_udf("int")
    def number(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, keys.to_numpy(), "right").astype(np.int32))

    return number("key")


def _quantiles(keys: np.ndarray, weights: np.ndarray, step: float) -> np.ndarray:
    """The sampled keys at which the summed weight passes a multiple of ``step``."""
    order = np.argsort(keys, kind="stable")
    passed = np.floor(np.cumsum(weights[order]) / step)
    return keys[order][np.flatnonzero(np.diff(passed, prepend=0) > 0)]


def choose_ranges(rows: DataFrame, shards: int) -> tuple[np.ndarray, pd.DataFrame]:
    """Sorted cuts and, per range between them, ``part``, ``rows``, ``bytes`` and ``weight``.

    A row weighs its share of all bytes plus its share of all rows, so that no
    range holds too much of either.  The sample and the ranges brought to the
    driver number at most a few dozen per range, and a range holds about
    ``ROWS_PER_RANGE`` rows however many there are.
    """
    total = rows.agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("b")).first()
    if not total["n"]:
        return np.empty(0, np.int64), pd.DataFrame({"part": [], "rows": [], "bytes": [], "weight": []})
    ranges = max(shards * RANGES_PER_SHARD, total["n"] // ROWS_PER_RANGE)
    weighed = rows.withColumn("weight", F.col("size") / F.lit(total["b"]) + F.lit(1 / total["n"]))
    step = 2 / ranges
    chance = F.shiftrightunsigned(F.xxhash64("key", F.lit("draw")), 1) / F.lit(float(1 << 63))
    expected = F.col("weight") * F.lit(SAMPLES_PER_RANGE / step)

    def sample(source: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        drawn = source.where(chance < expected).select(
            "key", (F.greatest(expected, F.lit(1.0)) * F.lit(step / SAMPLES_PER_RANGE)).alias("w")).toPandas()
        return drawn["key"].to_numpy(np.int64), drawn["w"].to_numpy(float)

    cuts = np.unique(_quantiles(*sample(weighed), step) >> _ROW_BITS << _ROW_BITS)
    while True:
        measured = weighed.groupBy(_in_range(cuts).alias("part")).agg(
            F.count(F.lit(1)).alias("rows"), F.sum("size").alias("bytes"), F.sum("weight").alias("weight"),
            F.min("key").alias("first"), F.max("key").alias("last")).toPandas()
        overfull = measured[(measured["weight"] > OVERFULL * step) & (measured["first"] < measured["last"])]
        if overfull.empty:
            return cuts, measured
        wanted = [int(part) for part in overfull["part"]]
        keys, weights = sample(weighed.where(_in_range(cuts).isin(wanted)))
        # The last key of a range as a cut always splits it, whatever the sample holds.
        within = np.concatenate([_quantiles(keys, weights, step), overfull["last"].to_numpy(np.int64)])
        groups = within >> _ROW_BITS << _ROW_BITS
        cuts = np.unique(np.concatenate([cuts, within, groups, groups + (1 << _ROW_BITS)]))  # no other group shares the ranges


def whole_groups(measured: pd.DataFrame, cuts: np.ndarray, share: float) -> list[pd.DataFrame]:
    """The ranges in lots that belong in one shard: those that a cut within a group of equal texts has parted.

    A lot larger than a shard's due ``share`` can't stay whole; each of its ranges is a lot.
    """
    measured = measured.sort_values("part")
    parts = measured["part"].to_numpy(int)
    parted = np.zeros(len(cuts) + 1, np.int64)
    parted[1:] = np.cumsum(cuts & (1 << _ROW_BITS) - 1 == 0)  # a cut between groups begins another lot
    lots = [lot for _, lot in measured.groupby(parted[parts])]
    return [part for lot in lots for part in (
        [lot] if lot["bytes"].sum() <= share else [lot.iloc[i:i + 1] for i in range(len(lot))])]


def deal_ranges(lots: list[pd.DataFrame], shards: int) -> list[tuple[int, int, int]]:
    """(part, shard, rows before it in the shard) for every range, the largest lot first."""
    filled = [(0, shard, 0) for shard in range(shards)]
    dealt = []
    for lot in sorted(lots, key=lambda lot: (-int(lot["bytes"].sum()), -int(lot["part"].iloc[0]))):
        held, shard, before = heapq.heappop(filled)
        for part, rows in zip(lot["part"].astype(int).tolist(), lot["rows"].astype(int).tolist()):
            dealt.append((part, shard, before))
            before += rows
        heapq.heappush(filled, (held + int(lot["bytes"].sum()), shard, before))
    return dealt


def number_rows(rows: DataFrame, shards: int) -> DataFrame:
    """``rows`` of ``keyed_rows`` with ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard)."""
    cuts, measured = choose_ranges(rows, shards)
    dealt = deal_ranges(whole_groups(measured, cuts, measured["bytes"].sum() / shards), shards)
    places = rows.sparkSession.createDataFrame(dealt, "part int, shard int, before long")
    numbered = rows.withColumn("part", _in_range(cuts)).withColumn(
        "place", F.row_number().over(Window.partitionBy("part").orderBy("key")))
    return numbered.join(F.broadcast(places), "part").withColumn(
        "slot", F.col("before") + F.col("place") - F.lit(1)).drop("part", "before", "place")


def shard_documents(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for every row of ``docs``.

    Every row is placed, repeated rows and null ids included.  Shards are nearly
    equal in bytes; equal texts share a shard unless they fill more than one.
    """
    return number_rows(keyed_rows(with_library(docs), id_col, text_col), shards).drop("key")


def write_shards(docs: DataFrame, folder: str, shards: int, text_col: str = "text") -> None:
    """Write all columns of ``docs`` as Parquet under ``folder/shard=N``, one file set per shard."""
    stored = cut_lineage(docs.select(
        F.struct("*").alias("row"), F.col(text_col).alias("text"), F.monotonically_increasing_id().alias("id")), "rows")
    placed = shard_documents(stored, shards, "id").select("id", "shard", "slot")
    stored.join(placed, "id").select("shard", "slot", "row").write.partitionBy("shard").parquet(folder)
