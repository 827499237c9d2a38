"""Grouping at a fixed grain.

The warehouse grain drops any row with a null key, while Spark keeps null
groups, so the drop is explicit here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drop_null_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Discard rows with a null in any of ``keys``."""
    return df.dropna(subset=keys)


def any_null(keys: list[str]) -> Column:
    """True when any of ``keys`` is null."""
    out = F.lit(False)
    for k in keys:
        out = out | F.col(k).isNull()
    return out


def grain_count_sum(df: DataFrame, keys: list[str], col: str, flag: str,
                    count_name: str, sum_name: str) -> DataFrame:
    """Count non-null ``col`` and sum the 0/1 ``flag`` per group, in one pass."""
    return drop_null_keys(df, keys).groupBy(*keys).agg(
        F.count(col).alias(count_name),
        F.sum(flag).cast("long").alias(sum_name),
    )
