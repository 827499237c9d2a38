"""Names that are one typing error apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estrela.session import cut_lineage


def _shortened(name: str) -> Column:
    """The text of column ``name`` and all texts that lack one of its characters."""
    text = F.col(name)
    without = F.transform(F.sequence(F.lit(1), F.char_length(text)), lambda i: F.concat(
        F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.char_length(text))))
    return F.array_distinct(F.concat(F.array(text), without))


def misspellings(names: DataFrame, name: str) -> DataFrame:
    """Pairs of names that differ by one inserted, deleted or replaced character, the rarer one first.

    ``names`` has a row per occurrence; null and empty names are passed over.
    Returns ``name``, ``sugestao``, and both names' rows: ``linhas`` and
    ``linhas_sugestao``.  Of equally frequent names, the later one in code point order is
    taken for the error.  Two names one error apart share a text that lacks a
    character of either or both, so they meet there instead of each with each;
    an edit distance confirms them.
    """
    counts = cut_lineage(names.where(F.col(name) != "").groupBy(F.col(name).alias("name")).agg(
        F.count(F.lit(1)).alias("rows")), "names")
    index = counts.select("name", "rows", F.explode(_shortened("name")).alias("key"))
    a, b = index.alias("a"), index.alias("b")
    rarer = (F.col("a.rows") < F.col("b.rows")) | (F.col("a.rows") == F.col("b.rows")) & (F.col("a.name") > F.col("b.name"))
    met = a.join(b, (F.col("a.key") == F.col("b.key")) & rarer).where(F.levenshtein("a.name", "b.name") == 1)
    return met.select(F.col("a.name").alias(name), F.col("b.name").alias("sugestao"), F.col("a.rows").alias("linhas"),
                      F.col("b.rows").alias("linhas_sugestao")).distinct()
