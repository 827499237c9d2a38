"""The six dimensions of the car-insurance warehouse.

* ``dim_carros``: car id and cleaned plate (natural key, distinct pairs).
* ``dim_carros_marcas`` / ``dim_carros_modelos`` / ``dim_cidades``: cleaned text
  values with first-seen surrogate keys (1 + smallest file position).
* ``dim_clientes``: client id, folded name and tax id text (distinct triples).
* ``dim_calendario``: one row per day with Portuguese names and a yyyyMMdd key.

Every builder is lazy apart from the empty-input guard, and every shuffle is a
hash aggregation with map-side partial aggregation, so skewed values (a brand
or a city holding most rows) are combined before they cross the network.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estrela.functions.dates import date_attributes, date_spine, parse_date, stamp_load_date
from estrela.functions.text import clean, clean_name, id_to_text, na_to_null
from estrela.operators.checks import require_rows
from estrela.operators.keys import first_seen_key

CALENDAR_START = dt.date(2000, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)

# Output columns of each dimension, in stored order.
DIMENSION_COLUMNS = {
    "dim_carros": ["id_carro", "placa", "data_criacao"],
    "dim_carros_marcas": ["marca", "data_criacao", "id_carro_marca"],
    "dim_carros_modelos": ["modelo", "data_criacao", "id_carro_modelo"],
    "dim_clientes": ["id_cliente", "nome", "cpf", "data_criacao"],
    "dim_cidades": ["cidade", "data_criacao", "id_cidade"],
    "dim_calendario": ["data", "ano", "mes", "dia", "nome_dia_semana", "nome_mes",
                       "id_calendario"],
}

# The surrogate or natural key column of each dimension.
DIMENSION_KEYS = {
    "dim_carros": "id_carro",
    "dim_carros_marcas": "id_carro_marca",
    "dim_carros_modelos": "id_carro_modelo",
    "dim_clientes": "id_cliente",
    "dim_cidades": "id_cidade",
    "dim_calendario": "id_calendario",
}


def _value_dimension(raw: DataFrame, source: str, value: str, key: str,
                     as_of: dt.datetime) -> DataFrame:
    values = raw.select("_ord", clean(F.col(source)).alias(value))
    keyed = first_seen_key(values, [value], "_ord", key)
    return stamp_load_date(keyed, as_of).select(value, "data_criacao", key)


def dim_cars(cars: DataFrame, as_of: dt.datetime, check: bool = True) -> DataFrame:
    """Distinct (id, cleaned plate) pairs; an id seen with two plates gives two rows."""
    if check:
        require_rows(cars, "cargas_carro")
    pairs = cars.select(F.col("ID").alias("id_carro"), clean(F.col("Placa")).alias("placa")).distinct()
    return stamp_load_date(pairs, as_of)


def dim_brands(cars: DataFrame, as_of: dt.datetime, check: bool = True) -> DataFrame:
    """Cleaned brands with first-seen keys; the null brand is a member like any other."""
    if check:
        require_rows(cars, "cargas_carro")
    return _value_dimension(cars, "Marca", "marca", "id_carro_marca", as_of)


def dim_models(cars: DataFrame, as_of: dt.datetime, check: bool = True) -> DataFrame:
    """Cleaned models with first-seen keys; a model name shared by brands is one member."""
    if check:
        require_rows(cars, "cargas_carro")
    return _value_dimension(cars, "Modelo", "modelo", "id_carro_modelo", as_of)


def dim_cities(claims: DataFrame, as_of: dt.datetime, check: bool = True) -> DataFrame:
    """Cleaned claim cities with first-seen keys, accents kept; blank-only is ``''``."""
    if check:
        require_rows(claims, "cargas_sinistro")
    return _value_dimension(claims, "Local_Sinistro", "cidade", "id_cidade", as_of)


def dim_cities_from_groups(groups: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The city dimension from pre-aggregated claims (``facts.claim_groups`` or ``facts.claims_by_city``)."""
    keyed = first_seen_key(groups, ["cidade"], "_first", "id_cidade")
    return stamp_load_date(keyed, as_of).select("cidade", "data_criacao", "id_cidade")


def dim_clients(clients: DataFrame, as_of: dt.datetime, check: bool = True) -> DataFrame:
    """Distinct (id, folded name, tax id text); an id written two ways gives two rows."""
    if check:
        require_rows(clients, "cargas_cliente")
    rows = clients.select(
        F.col("CodCliente").alias("id_cliente"),
        clean_name(F.col("Nome")).alias("nome"),
        na_to_null(id_to_text(F.col("CPF"))).alias("cpf"),
    ).distinct()
    return stamp_load_date(rows, as_of)


def calendar(spark: SparkSession, start: dt.date = CALENDAR_START,
             end: dt.date = CALENDAR_END) -> DataFrame:
    """Every day from ``start`` to ``end`` with its parts, Portuguese names and key."""
    return date_attributes(date_spine(spark, start, end), "data").select(
        *DIMENSION_COLUMNS["dim_calendario"]
    )


def calendar_for_claims(claims: DataFrame) -> DataFrame:
    """A calendar from the earliest to the latest claim date, gaps filled.

    The range comes from one global min/max aggregate (partial per task), so
    only two dates reach the final task before the days are generated.
    """
    bounds = claims.select(parse_date(F.col("DataSinistro")).alias("d")).agg(
        F.min("d").alias("lo"), F.max("d").alias("hi")
    )
    days = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("data")
    )
    return date_attributes(days, "data").select(*DIMENSION_COLUMNS["dim_calendario"])


def build_dimensions(extracts: dict[str, DataFrame], as_of: dt.datetime,
                     spark: SparkSession, claim_groups: DataFrame | None = None) -> dict[str, DataFrame]:
    """The six dimensions from the cars, clients and claims extracts.

    ``claim_groups`` may pass the claims already pre-aggregated by the fact
    plan, so the city dimension does not scan the claims again.  Fails with
    ``EmptyTableError`` if any of the three inputs has no rows.
    """
    cars = require_rows(extracts["cargas_carro"], "cargas_carro")
    clients = require_rows(extracts["cargas_cliente"], "cargas_cliente")
    claims = require_rows(extracts["cargas_sinistro"], "cargas_sinistro")
    cities = (dim_cities(claims, as_of, check=False) if claim_groups is None
              else dim_cities_from_groups(claim_groups, as_of))
    return {
        "dim_carros": dim_cars(cars, as_of, check=False),
        "dim_carros_marcas": dim_brands(cars, as_of, check=False),
        "dim_carros_modelos": dim_models(cars, as_of, check=False),
        "dim_clientes": dim_clients(clients, as_of, check=False),
        "dim_cidades": cities,
        "dim_calendario": calendar(spark),
    }
