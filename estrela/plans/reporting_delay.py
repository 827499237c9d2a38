"""How long after the event claims are reported, from a load in the order of filing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estrela.functions.dates import with_parsed_date
from estrela.operators.checks import require_valid_dates
from estrela.session import cut_lineage


def with_newest_before(df: DataFrame, value: str, order: str, name: str) -> DataFrame:
    """Add the largest ``value`` among each row and all rows before it in the unique ``order``.

    A running maximum over the whole table would need it in one task.  The rows
    are range-partitioned instead; the maximum of each range is carried over to
    the ranges after it, and only the rest is worked out row by row.
    """
    ranged = cut_lineage(df.repartitionByRange(order).withColumn("_range", F.spark_partition_id()), "ranges")
    # One row per range, so the unpartitioned window is bounded.
    earlier = cut_lineage(ranged.groupBy("_range").agg(F.max(value).alias("_top")).select(
        "_range", F.max("_top").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_earlier")), "range-tops")
    own = F.max(value).over(Window.partitionBy("_range").orderBy(order))
    return ranged.withColumn(name, own).join(earlier, "_range").withColumn(
        name, F.greatest(name, "_earlier")).drop("_range", "_earlier")


def late_claim_reports(claims: DataFrame) -> DataFrame:
    """Claims per year of the claim and full years until it was reported.

    ``claims`` stand in the order of filing (``_ord``).  No claim is filed before
    an earlier-filed one happened, so the newest claim date up to a row is the
    day by which the row was filed.  Records extracted twice count once, at
    their first position.  An invalid date stops the job.
    """
    rows = with_newest_before(_dated_claims(claims, "claims"), "data", "_ord", "referencia")

    def day_of_year(day: str):
        return F.month(day) * 100 + F.dayofmonth(day)

    years = F.year("referencia") - F.year("data") - (day_of_year("referencia") < day_of_year("data")).cast("int")
    return rows.groupBy(F.year("data").alias("ano"), years.cast("int").alias("anos_atraso")).agg(
        F.count(F.lit(1)).alias("sinistros"))


def _dated_claims(claims: DataFrame, name: str) -> DataFrame:
    """``_ord`` and ``data`` of every claim; records extracted twice count once, at their first position.

    Few records come twice, so a hash aggregation would hold nearly all rows of a
    file split in memory.  The records are sorted instead, and each one's first is kept.
    """
    claims = require_valid_dates(claims, ["DataSinistro"], name)
    same = [column for column in claims.columns if column != "_ord"]
    again = F.lag(F.lit(True)).over(Window.partitionBy(*same).orderBy("_ord"))
    first = claims.withColumn("_again", again).where(F.col("_again").isNull())
    return with_parsed_date(first, "DataSinistro", "data").select("_ord", "data")


def unreported_claims_estimate(earlier: DataFrame, latest: DataFrame) -> DataFrame:
    """Known claims per year, and how many there will be once the late ones are reported.

    The delays in the ``latest`` load, which stands in the order of filing, tell
    which share F(x) of all claims is known x days after they happened.  So a
    claim that is x days old today stands for 1 / F(x) claims.  Today is the
    latest load's newest claim date.  An invalid date stops the job.
    """
    new = cut_lineage(_dated_claims(latest, "latest claims"), "claims")
    delays = with_newest_before(new, "data", "_ord", "newest").groupBy(F.date_diff("newest", "data").alias("days")).agg(
        F.count(F.lit(1)).alias("reported"))
    today = F.lit(new.agg(F.max("data")).first()[0])
    known = _dated_claims(earlier, "earlier claims").unionByName(new).groupBy("data").agg(F.count(F.lit(1)).alias("known"))
    ages = known.select(
        F.greatest(F.date_diff(today, "data"), F.lit(0)).alias("days"), F.year("data").alias("ano"), "known")
    # Both tables have a row a day at most, so the windows without a partition stay small.
    until, whole = Window.orderBy("days"), Window.partitionBy()
    share = F.sum(F.coalesce("reported", F.lit(0))).over(until) / F.sum(F.coalesce("reported", F.lit(0))).over(whole)
    rows = cut_lineage(ages.unionByName(delays, allowMissingColumns=True), "ages").withColumn("share", share).where("known is not null")
    return rows.groupBy("ano").agg(F.sum("known").alias("conhecidos"), F.sum(F.col("known") / F.col("share")).alias(
        "total_estimado")).withColumn("a_comunicar", F.col("total_estimado") - F.col("conhecidos"))
