"""Which policies covered a claim's car on the day of the claim."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estrela.functions.dates import with_parsed_date
from estrela.operators.checks import require_valid_dates


def cover_periods(policies: DataFrame) -> DataFrame:
    """The days on which each policy covered its car for a client, as periods that don't overlap.

    Returns ``carro``, ``id_apolice``, ``id_cliente``, ``inicio`` and ``fim``
    (exclusive; null if open-ended).  A policy that is listed several times, also
    with other dates, then covers any one day at most once.  Rows without a
    start or a car, or that end by their start, cover nothing.
    """
    rows = with_parsed_date(with_parsed_date(policies, "DataInicioVigencia", "inicio"), "DataFimVigencia", "fim").select(
        F.col("Carro_CodCarro").alias("carro"), F.col("CodApolice").alias("id_apolice"),
        F.col("Cliente_CodCliente").alias("id_cliente"), "inicio", "fim", F.col("fim").isNull().alias("open"))
    rows = rows.where("carro is not null and inicio is not null and (open or fim > inicio)").distinct()
    same = Window.partitionBy("carro", "id_apolice", "id_cliente").orderBy("inicio", "open", "fim")
    before = same.rowsBetween(Window.unboundedPreceding, -1)
    # A period begins where all earlier rows have ended.
    joined = F.coalesce(F.max("open").over(before), F.lit(False)) | (F.col("inicio") <= F.max("fim").over(before))
    rows = rows.withColumn("begins", F.when(joined, 0).otherwise(1)).withColumn("period", F.sum("begins").over(same))
    return rows.groupBy("carro", "id_apolice", "id_cliente", "period").agg(
        F.min("inicio").alias("inicio"), F.when(~F.max("open"), F.max("fim")).alias("fim")).drop("period")


def claim_cover(claims: DataFrame, policies: DataFrame, how: str = "left") -> DataFrame:
    """One row per claim row and policy that covered its car on the day, or one with null ids if none did.

    Cover has ended on the end date.  An invalid date stops the job.  With ``how``
    as ``inner``, claims without cover are left out.
    """
    require_valid_dates(claims, ["DataSinistro"], "cargas_sinistro")
    require_valid_dates(policies, ["DataInicioVigencia", "DataFimVigencia"], "cargas_apolice")
    rows = with_parsed_date(claims, "DataSinistro", "data_sinistro").select(
        "_ord", "CodSinistro", F.col("Carro_CodCarro").alias("id_carro"), "data_sinistro",
        F.year("data_sinistro").alias("year"))
    # Claims and cover meet by car and year, so a car with many claims doesn't pair each with all its policies.
    first, last = rows.agg(F.min("year"), F.max("year")).first()
    years = cover_periods(policies).withColumn("from", F.greatest(F.year("inicio"), F.lit(first))).withColumn(
        "to", F.least(F.year("fim"), F.lit(last))).where("`from` <= `to`")
    yearly = years.select("carro", "id_apolice", "id_cliente", "inicio", "fim", F.explode(F.sequence("from", "to")).alias("in_year"))
    covered = ((F.col("id_carro") == F.col("carro")) & (F.col("year") == F.col("in_year"))
               & (F.col("inicio") <= F.col("data_sinistro")) & (F.col("fim").isNull() | (F.col("data_sinistro") < F.col("fim"))))
    return rows.join(yearly, covered, how).select(
        "_ord", "CodSinistro", "id_carro", "data_sinistro", "id_apolice", "id_cliente")


def car_cover_periods(policies: DataFrame) -> DataFrame:
    """The unbroken periods in which any policy covered a car, and the days without cover before each.

    Returns ``id_carro``, ``inicio`` and ``fim`` (exclusive; null if open-ended),
    ``apolices`` and ``titulares`` (distinct policies and clients) and
    ``dias_sem_cobertura`` (null for a car's first period).  Rows without a start
    or a car, or that end by their start, cover nothing.  An invalid date stops the job.
    """
    require_valid_dates(policies, ["DataInicioVigencia", "DataFimVigencia"], "policies")
    rows = with_parsed_date(with_parsed_date(policies, "DataInicioVigencia", "inicio"), "DataFimVigencia", "fim").select(
        F.col("Carro_CodCarro").alias("id_carro"), "CodApolice", "Cliente_CodCliente", "inicio", "fim",
        F.col("fim").isNull().alias("open")).where("id_carro is not null and inicio is not null and (open or fim > inicio)").distinct()
    in_order = Window.partitionBy("id_carro").orderBy("inicio", "open", "fim", "CodApolice", "Cliente_CodCliente")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    joined = F.coalesce(F.max("open").over(before), F.lit(False)) | (F.col("inicio") <= F.max("fim").over(before))
    numbered = rows.withColumn("begins", F.when(joined, 0).otherwise(1)).withColumn("period", F.sum("begins").over(in_order))
    periods = numbered.groupBy("id_carro", "period").agg(
        F.min("inicio").alias("inicio"), F.when(~F.max("open"), F.max("fim")).alias("fim"),
        F.count_distinct("CodApolice").alias("apolices"), F.count_distinct("Cliente_CodCliente").alias("titulares"))
    previous = F.lag("fim").over(Window.partitionBy("id_carro").orderBy("inicio"))
    return periods.select("id_carro", "inicio", "fim", "apolices", "titulares",
                          F.date_diff("inicio", previous).alias("dias_sem_cobertura"))
