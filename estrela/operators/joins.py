"""Left outer equi-joins in which a null key matches a null key.

Spark rewrites a null-safe equality into hashable keys, so these still run as
broadcast-hash or sort-merge joins.  No side is broadcast by hint: adaptive
execution measures each side at run time and broadcasts it only when it is below
``spark.sql.adaptive.autoBroadcastJoinThreshold``, keeping a sort-merge join
(with skew splitting) beyond that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(left: DataFrame, right: DataFrame, left_on: str, right_on: str,
                cols: list[str] | dict[str, str], how: str = "left") -> DataFrame:
    """Join ``right``'s ``cols`` onto ``left`` where ``left_on <=> right_on``.

    ``cols`` is a list of names or a mapping ``{output name: right column}``.
    Both sides are aliased, so sides derived from the same source never clash.
    """
    mapping = dict(cols) if isinstance(cols, dict) else {c: c for c in cols}
    r = right.select(F.col(right_on).alias("_rk"),
                     *[F.col(src).alias(out) for out, src in mapping.items()])
    joined = left.alias("_l").join(
        r.alias("_r"), F.col(f"_l.{left_on}").eqNullSafe(F.col("_r._rk")), how
    )
    return joined.select("_l.*", *[F.col(f"_r.{out}") for out in mapping])


def merge_tables(left: DataFrame, right: DataFrame, left_on: str, right_on: str, key: str) -> DataFrame:
    """Both tables' other columns by their common ``key``, null matching null; nothing is dropped.

    Looking up the merged table is one join where looking up both would be two
    in a row on the same key, between which Spark does not split a skewed key.
    """
    joined = left.alias("_l").join(right.alias("_r"), F.col(f"_l.{left_on}").eqNullSafe(F.col(f"_r.{right_on}")), "full")
    return joined.select(
        F.coalesce(f"_l.{left_on}", f"_r.{right_on}").alias(key),
        *[F.col(f"_l.{c}") for c in left.columns if c != left_on],
        *[F.col(f"_r.{c}") for c in right.columns if c != right_on])


def surrogate_lookup(fact: DataFrame, dim: DataFrame, on: str, dim_on: str, key: str,
                     name: str | None = None) -> DataFrame:
    """Resolve ``on`` to the dimension's surrogate ``key`` (null matches the null member)."""
    return lookup_join(fact, dim, on, dim_on, {name or key: key})
