"""Jobs for marts, data-quality reports and the single steps of the load.

Each takes a session and the folder holding the raw extracts as Parquet
tables, and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estrela.functions.dates import date_attributes, expiry_flag, with_parsed_date
from estrela.functions.text import clean, clean_identity
from estrela.jobs.warehouse_tables import AS_OF, LATER_AS_OF
from estrela.operators.checks import require_rows, require_valid_dates
from estrela.operators.joins import surrogate_lookup
from estrela.plans import dimensions as dims
from estrela.plans import cover, facts, history, holders, marts, quality, refresh, reporting_delay
from estrela.session import cut_lineage
from estrela.sources.tables import (CARS, CLAIMS, CLIENTS, LATER, POLICIES, read_extract, read_extracts,
                                    read_later_extracts)

# The month ends the expiry replay covers.
REPLAY_FIRST = dt.date(2014, 1, 31)
REPLAY_LAST = dt.date(2022, 5, 31)

# The months for which policyholders are counted.
HOLDERS_FIRST, HOLDERS_LAST = dt.date(2014, 1, 1), dt.date(2022, 5, 1)


def _claims_fact_rows(spark: SparkSession, folder: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Unnumbered claims fact rows, the extracts, and the city dimension.

    The claims are cleaned and pre-aggregated once; the date check, the city
    keys and the fact rows all read that table.
    """
    x = read_extracts(spark, folder, (CARS, POLICIES, CLAIMS))
    groups = cut_lineage(facts.claim_groups(x[CLAIMS]), "claim-groups")
    keyed = facts.keyed_claim_groups(facts.require_valid_groups(groups), x[CARS], x[POLICIES])
    x["dim_cidades"] = dims.dim_cities_from_groups(groups, AS_OF)
    return facts.claims_fact_rows(keyed), x


# --- single steps -------------------------------------------------------------------

def clean_car_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every car row with its text fields cleaned."""
    cars = read_extract(spark, folder, CARS)
    return cars.select("_ord", "ID", *[clean(F.col(c)).alias(c.lower())
                                       for c in ("Marca", "Modelo", "Chassi", "Placa", "Cor")])


def clean_client_identity(spark: SparkSession, folder: str) -> DataFrame:
    """Every client row with its name folded to upper-case ASCII and the tax id as text."""
    clients = read_extract(spark, folder, CLIENTS)
    return clean_identity(clients, "Nome", "CPF").select("CodCliente", "nome", "cpf")


def claim_date_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Every claim's date with its key, parts and Portuguese names; a bad date fails."""
    claims = require_valid_dates(read_extract(spark, folder, CLAIMS), ["DataSinistro"], CLAIMS)
    parsed = with_parsed_date(claims, "DataSinistro", "data")
    return date_attributes(parsed, "data", key="id_data").select(
        "_ord", "data", "id_data", "ano", "mes", "dia", "nome_dia_semana", "nome_mes")


def expiry_flag_rows(spark: SparkSession, folder: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Every policy with its end date and whether it had expired at ``as_of``."""
    policies = require_valid_dates(read_extract(spark, folder, POLICIES), ["DataFimVigencia"], POLICIES)
    parsed = with_parsed_date(policies, "DataFimVigencia", "data_fim")
    return parsed.select("CodApolice", "data_fim",
                         expiry_flag(F.col("data_fim"), as_of).cast("int").alias("vencida"))


def enrich_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every claim with the cleaned brand and model of each car row of its car."""
    x = read_extracts(spark, folder, (CARS, CLAIMS))
    return facts.enrich_claims(x[CLAIMS], x[CARS])


def bridge_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every claim with each client who ever insured its car."""
    x = read_extracts(spark, folder, (POLICIES, CLAIMS))
    return facts.claims_with_holders(x[CLAIMS], x[POLICIES])


def surrogate_lookup_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Every claim's cleaned city with its city-dimension key."""
    claims = read_extract(spark, folder, CLAIMS)
    city_dim = cut_lineage(dims.dim_cities(claims, AS_OF), "cities")  # stored, so its size is known to the join
    rows = claims.select("_ord", clean(F.col("Local_Sinistro")).alias("cidade"))
    return surrogate_lookup(rows, city_dim, "cidade", "cidade", "id_cidade")


def require_claim_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The claims extract unchanged, or a named error if it is empty."""
    return require_rows(read_extract(spark, folder, CLAIMS), CLAIMS)


def date_check(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of present, invalid and missing date texts of claims and policies."""
    x = read_extracts(spark, folder, (POLICIES, CLAIMS))
    return quality.date_check({
        CLAIMS: (x[CLAIMS], ["DataSinistro"]),
        POLICIES: (x[POLICIES], ["DataInicioVigencia", "DataFimVigencia"]),
    })


# --- marts --------------------------------------------------------------------------

def claims_by_city_year(spark: SparkSession, folder: str) -> DataFrame:
    """Total claims per city and year."""
    rows, x = _claims_fact_rows(spark, folder)
    return marts.claims_by_city_year(rows, x["dim_cidades"])


def claims_by_brand_month(spark: SparkSession, folder: str) -> DataFrame:
    """Total claims per car brand and calendar month."""
    rows, x = _claims_fact_rows(spark, folder)
    return marts.claims_by_brand_month(rows, dims.dim_brands(x[CARS], AS_OF, check=False))


def claims_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Total claims per weekday name."""
    rows, _ = _claims_fact_rows(spark, folder)
    return marts.claims_by_weekday(rows)


def top_cities_by_claims(spark: SparkSession, folder: str) -> DataFrame:
    """The ten cities with most claims in the claims fact."""
    rows, x = _claims_fact_rows(spark, folder)
    return marts.top_cities_by_claims(rows, x["dim_cidades"])


def top_cars_by_claims(spark: SparkSession, folder: str) -> DataFrame:
    """The ten cars with most claim rows in the raw claims."""
    return marts.top_cars_by_claims(read_extract(spark, folder, CLAIMS))


def claims_by_client(spark: SparkSession, folder: str) -> DataFrame:
    """Per policyholder: claims counted in the claims fact, cars with claims and fact rows."""
    rows, _ = _claims_fact_rows(spark, folder)
    return marts.claims_by_client(rows)


def client_portfolio(spark: SparkSession, folder: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Per policyholder: cars, policies and expired policies."""
    policies = require_valid_dates(read_extract(spark, folder, POLICIES),
                                   ["DataInicioVigencia", "DataFimVigencia"], POLICIES)
    return marts.client_portfolio(facts.policies_fact_rows(policies, as_of))


def policies_ending_by_month(spark: SparkSession, folder: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Policies ending per calendar month."""
    policies = require_valid_dates(read_extract(spark, folder, POLICIES), ["DataFimVigencia"], POLICIES)
    return marts.policies_ending_by_month(policies, as_of)


def expired_policies_by_month_end(spark: SparkSession, folder: str) -> DataFrame:
    """The expired-policy count replayed at every month end."""
    policies = require_valid_dates(read_extract(spark, folder, POLICIES), ["DataFimVigencia"], POLICIES)
    return marts.expired_policies_by_month_end(policies, REPLAY_FIRST, REPLAY_LAST)


def policy_exposure_by_year(spark: SparkSession, folder: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Policies in force and days of earned cover per calendar year."""
    policies = require_valid_dates(read_extract(spark, folder, POLICIES),
                                   ["DataInicioVigencia", "DataFimVigencia"], POLICIES)
    return marts.exposure_by_year(policies, as_of)


def claim_frequency_by_year(spark: SparkSession, folder: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Distinct claims per exposure-year of earned cover, per calendar year."""
    x = read_extracts(spark, folder, (POLICIES, CLAIMS))
    policies = require_valid_dates(x[POLICIES], ["DataInicioVigencia", "DataFimVigencia"], POLICIES)
    claims = require_valid_dates(x[CLAIMS], ["DataSinistro"], CLAIMS)
    return marts.claim_frequency_by_year(claims, policies, as_of)


def holder_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Cars insured by more than one client over time."""
    return marts.holder_changes(read_extract(spark, folder, POLICIES))


# --- data quality -------------------------------------------------------------------

def raw_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls, NA tokens, padded text and distinct values of every raw column."""
    return quality.raw_profile(read_extracts(spark, folder))


def duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated records per raw extract, ignoring file position."""
    return quality.duplicate_rows(read_extracts(spark, folder))


def conflicting_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Car and client ids carried more than once by their dimension."""
    x = read_extracts(spark, folder, (CARS, CLIENTS))
    return quality.conflicting_ids(dims.dim_cars(x[CARS], AS_OF), dims.dim_clients(x[CLIENTS], AS_OF))


def city_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Raw spellings per cleaned city and the cities equal up to accents."""
    return quality.city_spelling_variants(read_extract(spark, folder, CLAIMS))


def orphan_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Claims whose car is missing or unknown."""
    x = read_extracts(spark, folder, (CARS, CLAIMS))
    return quality.orphan_claims(x[CLAIMS], x[CARS])


def cars_without_policy(spark: SparkSession, folder: str) -> DataFrame:
    """Cars no policy ever covered, with their claim rows."""
    x = read_extracts(spark, folder, (CARS, POLICIES, CLAIMS))
    return quality.cars_without_policy(x[CARS], x[POLICIES], x[CLAIMS])


def claim_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """How many keyed rows each claim yields."""
    x = read_extracts(spark, folder, (CARS, POLICIES, CLAIMS))
    return quality.claim_fanout(x[CLAIMS], x[CARS], x[POLICIES])


def fact_key_orphans(spark: SparkSession, folder: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Fact keys missing from the car, client and calendar dimensions."""
    rows, x = _claims_fact_rows(spark, folder)
    clients = read_extract(spark, folder, CLIENTS)
    policies = require_valid_dates(x[POLICIES], ["DataInicioVigencia", "DataFimVigencia"], POLICIES)
    return quality.fact_key_orphans(
        rows, facts.policies_fact_rows(policies, as_of),
        dims.dim_cars(x[CARS], as_of), dims.dim_clients(clients, as_of), dims.calendar(spark),
    )


def late_claim_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Claims of the later load per year of the claim and full years until it was reported."""
    return reporting_delay.late_claim_reports(read_extract(spark, folder, LATER[CLAIMS]))


def claim_cover(spark: SparkSession, folder: str) -> DataFrame:
    """Every claim with the policies that covered its car on the day."""
    x = read_extracts(spark, folder, (POLICIES, CLAIMS))
    return cover.claim_cover(x[CLAIMS], x[POLICIES])


def claims_fact_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of the claims fact that the next load adds, removes or counts anew."""
    kinds = (CARS, POLICIES, CLAIMS)
    return refresh.claims_fact_delta(read_extracts(spark, folder, kinds), read_later_extracts(spark, folder, kinds))


def car_cover_periods(spark: SparkSession, folder: str) -> DataFrame:
    """The unbroken periods of cover of each car over both loads, and the gaps between them."""
    return cover.car_cover_periods(
        read_extract(spark, folder, POLICIES).unionByName(read_extract(spark, folder, LATER[POLICIES])))


def claims_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Claims by year, city and brand with every subtotal."""
    rows, x = _claims_fact_rows(spark, folder)
    return marts.claims_cube(rows, x["dim_cidades"], dims.dim_brands(x[CARS], AS_OF, check=False))


def unreported_claims_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Claims per year that have happened but are not reported yet, from the later load's delays."""
    return reporting_delay.unreported_claims_estimate(
        read_extract(spark, folder, CLAIMS), read_extract(spark, folder, LATER[CLAIMS]))


def dimension_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each car and client over both loads, with its days."""
    kinds = (CARS, CLIENTS)
    return history.dimension_history(read_extracts(spark, folder, kinds), read_later_extracts(spark, folder, kinds),
                                     AS_OF.date(), LATER_AS_OF.date())


def holders_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct policyholders of every period of months, estimated from monthly summaries."""
    return holders.holders_by_period(read_extract(spark, folder, POLICIES), HOLDERS_FIRST, HOLDERS_LAST)
