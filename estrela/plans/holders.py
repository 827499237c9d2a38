"""Distinct policyholders of any period, answered from small stored summaries of each month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estrela.functions.dates import with_parsed_date
from estrela.operators.checks import require_valid_dates
from estrela.session import cut_lineage

LOG_ENTRIES = 14  # a summary keeps 16,384 hashes at most, for a standard error of 0.8 %


def monthly_summaries(policies: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """``mes`` (its first day) and ``titulares``, a theta sketch of the clients with cover on any of its days.

    Months without a policyholder are absent.  Cover ends before the end date;
    rows without a start, or that end by their start, cover nothing.  An invalid date
    stops the job.
    """
    require_valid_dates(policies, ["DataInicioVigencia", "DataFimVigencia"], "cargas_apolice")
    rows = with_parsed_date(with_parsed_date(policies, "DataInicioVigencia", "inicio"), "DataFimVigencia", "fim").where(
        F.col("Cliente_CodCliente").isNotNull() & F.col("inicio").isNotNull() & (F.col("fim").isNull() | (F.col("fim") > F.col("inicio"))))
    months = rows.select("Cliente_CodCliente", F.greatest(F.trunc("inicio", "month"), F.lit(first)).alias("from"),
                         F.least(F.trunc(F.date_sub("fim", 1), "month"), F.lit(last)).alias("to")).where("`from` <= `to`")
    each = months.select("Cliente_CodCliente", F.explode(F.sequence("from", "to", F.expr("interval 1 month"))).alias("mes"))
    return each.groupBy("mes").agg(F.theta_sketch_agg("Cliente_CodCliente", LOG_ENTRIES).alias("titulares"))


def holders_by_period(policies: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Distinct policyholders from ``mes_de`` to ``mes_ate`` (``titulares``) and in both months (``em_ambos``).

    One row for every two months from ``first`` to ``last``.  The policies are read
    once for the monthly summaries, which then answer every period.
    """
    stored = cut_lineage(monthly_summaries(policies, first, last), "holders")
    months = stored.sparkSession.range(1).select(F.explode(
        F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month"))).alias("mes")).join(stored, "mes", "left")
    # Summaries are few and of bounded size, so every pair of months can be laid out.
    pairs = months.select(F.col("mes").alias("mes_de"), F.col("titulares").alias("of_first"), F.explode(
        F.sequence("mes", F.lit(last), F.expr("interval 1 month"))).alias("mes_ate")).join(
        months.withColumnsRenamed({"mes": "mes_ate", "titulares": "of_last"}), "mes_ate")
    so_far = Window.partitionBy("mes_de").orderBy("mes_ate").rowsBetween(Window.unboundedPreceding, 0)
    united = pairs.withColumn("union", F.theta_union_agg("of_last", LOG_ENTRIES).over(so_far))
    return united.select(
        "mes_de", "mes_ate", F.coalesce(F.theta_sketch_estimate("union"), F.lit(0)).cast("double").alias("titulares"),
        F.coalesce(F.theta_sketch_estimate(F.theta_intersection("of_first", "of_last")), F.lit(0)).cast("double").alias("em_ambos"))
