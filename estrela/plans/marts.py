"""Marts and reports over the facts, and policy timelines.

All of them aggregate with map-side partial aggregation; the top-ten reports
use Spark's ordered take (a top-k per task, merged), so no task ever holds
more than ten candidate rows per partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estrela.functions.dates import expiry_flag, weekday_name, with_parsed_date
from estrela.operators.aggregates import drop_null_keys
from estrela.operators.joins import lookup_join


def _ranked(top: DataFrame, order: list, name: str = "posicao") -> DataFrame:
    # ``top`` holds at most the k rows kept by an ordered take, so numbering
    # them in one window is bounded work.
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def claims_by_city_year(fact: DataFrame, cities: DataFrame) -> DataFrame:
    """Total claims and fact rows per (city, year); the null city member gives null."""
    per_key = fact.groupBy("sk_cidade", (F.col("sk_data") / 10000).cast("int").alias("ano")).agg(
        F.sum("qtde_sinistros").alias("q"), F.count(F.lit(1)).alias("n"))
    rows = lookup_join(per_key, cities, "sk_cidade", "id_cidade", ["cidade"])
    return rows.groupBy("cidade", "ano").agg(
        F.sum("q").cast("long").alias("qtde_sinistros"), F.sum("n").cast("long").alias("linhas_fato"))


def claims_by_brand_month(fact: DataFrame, brands: DataFrame) -> DataFrame:
    """Total claims per (brand, yyyyMM)."""
    per_key = fact.groupBy("sk_carro_marca", (F.col("sk_data") / 100).cast("int").alias("ano_mes")).agg(
        F.sum("qtde_sinistros").alias("q"))
    rows = lookup_join(per_key, brands, "sk_carro_marca", "id_carro_marca", ["marca"])
    return rows.groupBy("marca", "ano_mes").agg(F.sum("q").cast("long").alias("qtde_sinistros"))


def claims_by_weekday(fact: DataFrame) -> DataFrame:
    """Total claims and fact rows per weekday name of the claim date.

    The fact is pre-aggregated per date key first (bounded by the number of
    days), and only then turned into dates and weekday names.
    """
    per_day = fact.groupBy("sk_data").agg(
        F.sum("qtde_sinistros").alias("q"), F.count(F.lit(1)).alias("n")
    )
    day = F.to_date(F.col("sk_data").cast("string"), "yyyyMMdd")
    return per_day.groupBy(weekday_name(day).alias("nome_dia_semana")).agg(
        F.sum("q").cast("long").alias("qtde_sinistros"),
        F.sum("n").cast("long").alias("linhas_fato"),
    )


def top_cities_by_claims(fact: DataFrame, cities: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` cities with most claims; ties by city text, null last."""
    per_key = fact.groupBy("sk_cidade").agg(F.sum("qtde_sinistros").alias("q"))
    named = lookup_join(per_key, cities, "sk_cidade", "id_cidade", ["cidade"])
    totals = named.groupBy("cidade").agg(F.sum("q").cast("long").alias("qtde_sinistros"))
    order = [F.col("qtde_sinistros").desc(), F.col("cidade").asc_nulls_last()]
    top = totals.orderBy(*order).limit(k)
    return _ranked(top, order).select("posicao", "cidade", "qtde_sinistros")


def top_cars_by_claims(claims: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` car ids with most claim rows (unknown cars included); ties by id."""
    per_car = claims.where(F.col("Carro_CodCarro").isNotNull()).groupBy(
        F.col("Carro_CodCarro").alias("id_carro")
    ).agg(F.count(F.lit(1)).alias("sinistros"))
    order = [F.col("sinistros").desc(), F.col("id_carro").asc()]
    return _ranked(per_car.orderBy(*order).limit(k), order).select("posicao", "id_carro", "sinistros")


def claims_by_client(fact: DataFrame) -> DataFrame:
    """Per policyholder: claims counted in the claims fact, cars with claims and fact rows."""
    per_car = fact.groupBy("sk_cliente", "sk_carro").agg(
        F.sum("qtde_sinistros").alias("q"), F.count(F.lit(1)).alias("n"))
    return per_car.groupBy("sk_cliente").agg(
        F.sum("q").cast("long").alias("qtde_sinistros"),
        F.count(F.lit(1)).alias("carros"),
        F.sum("n").cast("long").alias("linhas_fato"),
    )


def client_portfolio(policies_fact: DataFrame) -> DataFrame:
    """Per policyholder: cars insured, policies held and expired policies."""
    return policies_fact.groupBy("sk_cliente").agg(
        F.count(F.lit(1)).alias("carros"),
        F.sum("qtde_apolices").cast("long").alias("apolices"),
        F.sum("qtde_apolices_vigentes").cast("long").alias("vencidas"),
    )


def policies_ending_by_month(policies: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Policies with an end date per end month, and how many had ended by ``as_of``."""
    rows = with_parsed_date(policies, "DataFimVigencia", "fim").where(F.col("fim").isNotNull())
    return rows.groupBy((F.year("fim") * 100 + F.month("fim")).cast("int").alias("ano_mes")).agg(
        F.count(F.lit(1)).alias("apolices"),
        F.sum(expiry_flag(F.col("fim"), as_of)).cast("long").alias("vencidas"),
    )


def expired_policies_by_month_end(policies: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Expired-policy count replayed at noon of every month end from ``first`` to ``last``.

    A policy has expired at noon of month end ``m`` exactly when it ends on or
    before ``m``, i.e. when the month end of its end date is at most ``m``.  So
    the policies are counted once per end month (a table bounded by the number
    of months), and each month end takes a running sum over that small table;
    no policy is paired with month ends.
    """
    rows = drop_null_keys(
        with_parsed_date(policies, "DataFimVigencia", "fim"), ["Cliente_CodCliente", "Carro_CodCarro"]
    )
    per_month = rows.groupBy(F.last_day("fim").alias("m")).agg(F.count(F.lit(1)).alias("n"))
    spine = rows.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))).alias("d")
    ).select(F.last_day("d").alias("m"), F.lit(0).cast("long").alias("n"), F.lit(True).alias("_spine"))
    # Policies without an end (m is null) sort last: they count as policies but
    # never as expired.  Both windows run over the small per-month table.
    timeline = per_month.withColumn("_spine", F.lit(False)).unionByName(spine)
    ordered = Window.orderBy(F.col("m").asc_nulls_last(), "_spine").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return timeline.select(
        F.col("m").alias("data_corte"),
        F.sum("n").over(whole).cast("long").alias("apolices"),
        F.sum("n").over(ordered).cast("long").alias("vencidas"),
        "_spine",
    ).where("_spine").drop("_spine")


def holder_changes(policies: DataFrame) -> DataFrame:
    """Cars insured by two or more distinct clients, with their policy count."""
    rows = drop_null_keys(policies, ["Cliente_CodCliente", "Carro_CodCarro"])
    per_pair = rows.groupBy("Carro_CodCarro", "Cliente_CodCliente").agg(F.count(F.lit(1)).alias("n"))
    return per_pair.groupBy(F.col("Carro_CodCarro").alias("id_carro")).agg(
        F.count(F.lit(1)).alias("titulares"), F.sum("n").cast("long").alias("apolices")
    ).where(F.col("titulares") >= 2)




def _earned_cover(policies: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Distinct policy rows with their cover clipped to ``as_of``: start and earned end."""
    day = F.lit(as_of.date())
    rows = with_parsed_date(with_parsed_date(policies.distinct(), "DataInicioVigencia", "inicio"),
                            "DataFimVigencia", "fim")
    earned_end = F.least(F.coalesce(F.col("fim"), day), day)
    return rows.where(F.col("inicio").isNotNull()).select("inicio", earned_end.alias("fim_ganho")) \
        .where(F.col("fim_ganho") >= F.col("inicio"))


def exposure_by_year(policies: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Earned exposure per calendar year: policies in force and days of cover up to ``as_of``.

    Each policy row (exact repeats once) covers its start to its end, both
    included, an open or later end being cut at the ``as_of`` day.  A policy
    spans only a few calendar years, so exploding it per year is bounded work
    per row; the per-year sums then aggregate map-side.
    """
    cover = _earned_cover(policies, as_of)
    years = cover.select(
        "inicio", "fim_ganho",
        F.explode(F.sequence(F.year("inicio"), F.year("fim_ganho"))).alias("ano"),
    )
    first = F.greatest(F.col("inicio"), F.make_date(F.col("ano"), F.lit(1), F.lit(1)))
    last = F.least(F.col("fim_ganho"), F.make_date(F.col("ano"), F.lit(12), F.lit(31)))
    return years.groupBy(F.col("ano").cast("int").alias("ano")).agg(
        F.count(F.lit(1)).alias("apolices"),
        F.sum(F.datediff(last, first) + 1).cast("long").alias("dias_cobertura"),
    )


def claim_frequency_by_year(claims: DataFrame, policies: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Distinct claims per exposure-year of earned cover, per calendar year.

    ``frequencia`` = distinct claim ids dated in the year / (days of cover in
    the year / 365.25); null for a year without cover.  Both sides are reduced
    to one row per year before they meet, so the join is between two tables of
    at most a few dozen rows.
    """
    exposure = exposure_by_year(policies, as_of)
    per_year = with_parsed_date(claims, "DataSinistro", "data").where(F.col("CodSinistro").isNotNull()) \
        .groupBy(F.year("data").cast("int").alias("ano")).agg(F.countDistinct("CodSinistro").alias("sinistros"))
    joined = per_year.join(exposure, "ano", "full_outer")
    dias = F.col("dias_cobertura")
    return joined.select(
        "ano",
        F.coalesce(F.col("sinistros"), F.lit(0)).alias("sinistros"),
        F.coalesce(dias, F.lit(0)).cast("long").alias("dias_cobertura"),
        F.when(dias > 0, F.coalesce(F.col("sinistros"), F.lit(0)) / (dias / F.lit(365.25))).alias("frequencia"),
    ).where(F.col("ano").isNotNull())


__all__ = [
    "claims_by_city_year", "claims_by_brand_month", "claims_by_weekday", "top_cities_by_claims",
    "top_cars_by_claims", "claims_by_client", "client_portfolio", "policies_ending_by_month",
    "expired_policies_by_month_end", "holder_changes", "exposure_by_year", "claim_frequency_by_year",
]


def claims_cube(rows: DataFrame, cities: DataFrame, brands: DataFrame) -> DataFrame:
    """Claims by year, city and brand with every subtotal.

    ``todos_anos``, ``todas_cidades`` and ``todas_marcas`` tell a row that sums over
    all values from the null member.  ``carros`` counts distinct cars, so
    subtotals can be less than the sum of their parts.

    A car counts once per combination of the values that a grouping keeps.  Sorted
    by those values, its first row of each combination is marked to count; three
    orders serve all groupings.  So only the sums per year, city and brand are
    multiplied by the eight groupings, and not the rows of every car.
    """
    keys = ["ano", "sk_cidade", "sk_carro_marca"]
    per_car = rows.groupBy(F.floor(F.col("sk_data") / 10000).cast("int").alias("ano"), *keys[1:], "sk_carro").agg(
        F.sum("qtde_sinistros").alias("qtde"), F.count(F.lit(1)).alias("linhas"))
    flags = [(F.grouping(key) == 1).alias(flag) for key, flag in zip(keys, ("todos_anos", "todas_cidades", "todas_marcas"))]
    marked = per_car.withColumn("_cars0", F.lit(1).cast("long"))
    for start in range(3):
        order = keys[start:] + keys[:start]
        for kept in range(1 if start else 0, 3):
            level = sum(4 >> keys.index(key) for key in order[kept:])  # the grouping_id of the cube below
            place = F.row_number().over(Window.partitionBy("sk_carro", *order[:kept]).orderBy(*order[kept:]))
            marked = marked.withColumn(f"_cars{level}", (place == 1).cast("long"))
    sums = ["qtde", "linhas", *[f"_cars{level}" for level in range(8)]]
    cube = marked.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in sums]).cube(*keys).agg(
        *flags, F.grouping_id().alias("_level"), *[F.sum(name).alias(name) for name in sums]).withColumns({
            "qtde_sinistros": F.col("qtde"), "linhas_fato": F.col("linhas"),
            "carros": F.get(F.array(*sums[2:]), F.col("_level").cast("int"))})
    named = cube.join(cities.select("cidade", F.col("id_cidade").alias("sk_cidade")), "sk_cidade", "left").join(
        brands.select("marca", F.col("id_carro_marca").alias("sk_carro_marca")), "sk_carro_marca", "left")
    return named.select("todos_anos", "todas_cidades", "todas_marcas", "ano", "cidade", "marca",
                        "qtde_sinistros", "linhas_fato", "carros")
