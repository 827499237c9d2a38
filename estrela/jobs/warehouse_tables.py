"""Jobs that build the eight warehouse tables from an extract folder.

Each job takes a session and the folder holding the raw extracts as Parquet
tables, and returns a DataFrame.  The run instant is fixed by ``as_of``; jobs
never read the clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from estrela.plans import dimensions as dims
from estrela.plans import facts
from estrela.session import cut_lineage
from estrela.sources.tables import CARS, CLAIMS, CLIENTS, POLICIES, read_extract, read_extracts

AS_OF = dt.datetime(2022, 6, 15, 12, 0, 0)
LATER_AS_OF = dt.datetime(2022, 6, 22, 12, 0, 0)  # of the run that takes in the next load


def dim_cars(spark: SparkSession, folder: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Car dimension: each car id with its cleaned plate."""
    return dims.dim_cars(read_extract(spark, folder, CARS), as_of)


def dim_brands(spark: SparkSession, folder: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Brand dimension with first-seen keys."""
    return dims.dim_brands(read_extract(spark, folder, CARS), as_of)


def dim_models(spark: SparkSession, folder: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Model dimension with first-seen keys."""
    return dims.dim_models(read_extract(spark, folder, CARS), as_of)


def dim_cities(spark: SparkSession, folder: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """City dimension with first-seen keys, accents kept."""
    return dims.dim_cities(read_extract(spark, folder, CLAIMS), as_of)


def dim_clients(spark: SparkSession, folder: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Client dimension: id, folded name, tax id text."""
    return dims.dim_clients(read_extract(spark, folder, CLIENTS), as_of)


def dim_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar dimension for 2000-01-01 to 2030-12-31 (the folder is not read)."""
    return dims.calendar(spark)


def calendar_for_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar spanning exactly the claim dates present."""
    return dims.calendar_for_claims(read_extract(spark, folder, CLAIMS))


def _claims_fact(spark: SparkSession, folder: str, lenient: bool) -> facts.ClaimsFact:
    x = read_extracts(spark, folder, (CARS, POLICIES, CLAIMS))
    return facts.build_fact_claims(x[CLAIMS], x[CARS], x[POLICIES], lenient=lenient)


def fact_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Claims fact; fails on an invalid claim date or an empty result."""
    return _claims_fact(spark, folder, lenient=False).fact


def fact_claims_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """Claims fact that drops claims with an unreadable date instead of failing."""
    return _claims_fact(spark, folder, lenient=True).fact


def claims_keyed(spark: SparkSession, folder: str) -> DataFrame:
    """Claim rows resolved to the six fact keys before aggregation, nothing dropped."""
    x = read_extracts(spark, folder, (CARS, POLICIES, CLAIMS))
    return facts.claims_keyed(x[CLAIMS], x[CARS], x[POLICIES])


def claims_dropped_count(spark: SparkSession, folder: str) -> DataFrame:
    """How many keyed claim rows and claim ids the claims fact drops for a null key."""
    x = read_extracts(spark, folder, (CARS, POLICIES, CLAIMS))
    # Claims are cleaned and pre-aggregated once; city keys and keyed groups share it.
    groups = cut_lineage(facts.claim_groups(x[CLAIMS]), "claim-groups")
    return facts.dropped_report(facts.keyed_claim_groups(groups, x[CARS], x[POLICIES]))


def fact_policies(spark: SparkSession, folder: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Policies fact: policies and expired policies per holder and car."""
    return facts.build_fact_policies(read_extract(spark, folder, POLICIES), as_of)


def fact_policies_in_force(spark: SparkSession, folder: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Policies fact counting the policies still in force at ``as_of``."""
    return facts.build_fact_policies(read_extract(spark, folder, POLICIES), as_of, in_force=True)
