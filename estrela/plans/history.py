"""Every version of cars and clients across loads, with the days on which it held."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estrela.functions.text import clean, clean_name, id_to_text, na_to_null


def _client_state() -> Column:
    # The capital sharp s is read as the small one, as files of the extracts' encoding have it.
    name = F.replace(F.col("Nome"), F.lit("\u1e9e"), F.lit("\xdf"))
    return F.struct(clean_name(name).alias("nome"), na_to_null(id_to_text(F.col("CPF"))).alias("cpf"))


def versions(first: DataFrame, later: DataFrame, first_day: dt.date, later_day: dt.date) -> DataFrame:
    """``id``, ``versao``, ``state``, ``valido_de`` and ``valido_ate`` (exclusive; null while it holds).

    Both tables have ``id``, ``state`` and ``rank``.  An id starts with its state of
    the highest rank.  In the later load it keeps that state if it is among
    those given, else takes the one of the highest rank there; an id that is
    missing keeps its state.
    """
    start = first.groupBy("id").agg(F.max_by("state", "rank").alias("old"), F.lit(True).alias("known"))
    given = later.join(start, "id", "left").groupBy("id").agg(
        F.max_by("state", "rank").alias("new"), F.bool_or(F.col("state").eqNullSafe(F.col("old"))).alias("kept"))
    both = start.join(given, "id", "full")
    is_old, is_new = F.coalesce("known", F.lit(False)), ~F.coalesce("kept", F.col("known"))
    changed = F.coalesce(is_new, F.lit(True))
    day = F.lit(later_day)
    rows = F.array(
        F.when(is_old, F.struct(F.lit(1).alias("versao"), F.col("old").alias("state"), F.lit(first_day).alias("valido_de"),
                                F.when(changed, day).alias("valido_ate"))),
        F.when(changed, F.struct(F.when(is_old, 2).otherwise(1).alias("versao"), F.col("new").alias("state"),
                                 day.alias("valido_de"), F.lit(None).cast("date").alias("valido_ate"))))
    return both.select("id", F.explode(F.array_compact(rows)).alias("v")).select("id", "v.*")


def dimension_history(first: dict[str, DataFrame], later: dict[str, DataFrame],
                      first_day: dt.date, later_day: dt.date) -> DataFrame:
    """One row per version of each car and client; from its first load on, an id has one version on any day.

    Of several plates that a load gives a car, the last row's counts; of several
    names and tax ids of a client, the one it has already or else the greatest.
    """
    def cars(x: dict[str, DataFrame]) -> DataFrame:
        return x["cargas_carro"].select(F.col("ID").alias("id"), F.struct(clean(F.col("Placa")).alias("placa")).alias("state"),
                                        F.col("_ord").alias("rank"))

    def last_plate(x: dict[str, DataFrame]) -> DataFrame:
        return cars(x).groupBy("id").agg(F.max_by("state", "rank").alias("state"), F.max("rank").alias("rank"))

    def clients(x: dict[str, DataFrame]) -> DataFrame:
        return x["cargas_cliente"].select(F.col("CodCliente").alias("id"), _client_state().alias("state")).withColumn("rank", F.col("state"))

    columns = ["entidade", "id", "versao", "placa", "nome", "cpf", "valido_de", "valido_ate"]
    none = F.lit(None).cast("string")
    of_cars = versions(last_plate(first), last_plate(later), first_day, later_day).select(
        "*", "state.placa", none.alias("nome"), none.alias("cpf"), F.lit("carro").alias("entidade"))
    of_clients = versions(clients(first), clients(later), first_day, later_day).select(
        "*", "state.nome", "state.cpf", none.alias("placa"), F.lit("cliente").alias("entidade"))
    return of_cars.select(columns).unionByName(of_clients.select(columns))
