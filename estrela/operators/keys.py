"""Surrogate keys that do not depend on how the data is partitioned.

* ``first_seen_key``: 1 + the smallest file position of a value's rows.  Unique
  but gapped, and stable under any partitioning, since it is a plain ``min``
  (with map-side partial aggregation, so a hot value never lands in one task).
* ``sequence_key``: a dense 1..N numbering in sort order.  A window without a
  partition would pull the whole table into one task; instead the table is
  range-partitioned on the full sort key (balanced even under skew, because the
  key is unique) and written, rows are counted per file, and a running sum over
  that tiny per-file table gives each file its offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estrela.session import cut_lineage


def first_seen_key(df: DataFrame, cols: list[str], ord_col: str, name: str) -> DataFrame:
    """One row per distinct ``cols`` (nulls equal) with ``name`` = 1 + min(``ord_col``)."""
    return df.groupBy(*cols).agg((F.min(ord_col) + F.lit(1)).cast("long").alias(name))


def sequence_key(df: DataFrame, order_by: list[str | Column], name: str) -> DataFrame:
    """Append ``name`` = 1..N in ascending order of ``order_by``.

    The order must be total (a unique key) for the numbering to be deterministic.
    The sorted table is written once, so the counting pass and the numbering pass
    see the same rows in the same files even if executors are lost in between.
    Each task writes one file, and the files sort by name (shorter ones first) as their ranges do, so a row's
    number is its place in its file after the rows of all files before it.  The
    offsets are stored too, so later actions on the result do not count again.
    """
    rows = cut_lineage(df.orderBy(*order_by))
    placed = rows.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    counts = placed.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    # One row per file: a bounded table, so the unpartitioned window and
    # the broadcast below are both safe.
    offsets = cut_lineage(counts.select(
        "_file",
        (F.sum("_n").over(Window.orderBy(F.length("_file"), "_file")) - F.col("_n")).alias("_base"),
    ), "offsets")
    return (
        placed.join(F.broadcast(offsets), "_file")
        .withColumn(name, (F.col("_base") + F.col("_row") + 1).cast("long"))
        .drop("_file", "_base", "_row")
    )
