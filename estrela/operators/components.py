"""Connected components of a graph given as a table of links.

Each step hooks every node to the neighbour (or itself) with the smallest hash
and replaces the links by links between the hooks.  The hash changes with the
step, so long chains shrink by a constant factor too, and a node with very many
neighbours costs only a partly pre-aggregated minimum.  Tables are stored after
each step, so a lost executor costs no more than that step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estrela.session import cut_lineage


def component_roots(links: DataFrame) -> DataFrame:
    """Map every linked node to one node of its component: columns ``node`` and ``root``.

    ``links`` has two long columns ``a`` and ``b``; order, repeats and links of
    a node to itself don't matter.  Nodes without a link to another are absent.
    """
    links = _stored_links(links)
    roots, step = None, 0
    while roots is None or not links.isEmpty():
        order = F.xxhash64("b", F.lit(step))
        ends = links.select(F.explode(F.array(
            F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")),
            F.struct("a", F.col("a").alias("b")), F.struct(F.col("b").alias("a"), "b"))).alias("end"))
        hooks = cut_lineage(
            ends.select("end.a", "end.b").groupBy("a").agg(F.min_by("b", order).alias("b"))
            .select(F.col("a").alias("node"), F.col("b").alias("hook")), "hooks")
        if roots is None:
            roots = hooks.withColumnRenamed("hook", "root")
        else:
            moved = hooks.select(F.col("node").alias("root"), "hook")
            roots = cut_lineage(roots.join(moved, "root", "left").select(
                "node", F.coalesce("hook", "root").alias("root")), "roots")
        links = _stored_links(
            links.join(hooks.select(F.col("node").alias("a"), F.col("hook").alias("x")), "a")
            .join(hooks.select(F.col("node").alias("b"), F.col("hook").alias("y")), "b")
            .select(F.col("x").alias("a"), F.col("y").alias("b")))
        step += 1
    return roots


def _stored_links(links: DataFrame) -> DataFrame:
    pairs = links.where(F.col("a") != F.col("b")).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    return cut_lineage(pairs.distinct(), "links")
