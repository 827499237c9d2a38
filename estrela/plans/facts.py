"""The two facts of the warehouse: claims and policies.

Claims fact semantics: every claim row is paired with every car row of its car
(or none) and with every distinct (client, car) pair of the policies (or none),
ids matching null to null; city, brand and model texts resolve to first-seen
dimension keys, null taking the null member's key.  Keyed rows with any null
key are dropped, the rest are counted per six-key grain, and the fact rows are
numbered densely in key order.

Plan for scale.  Few claims share their date, city and car, so grouping them
first would move them all and save little.  Each claim is shuffled twice: to
meet its car, and to be summed up and numbered in key order.  Car rows are
grouped by (id, brand, model) with their multiplicity and merged with the
holders of each car first, so the claims meet the car key in a single join that
Spark can split: a fleet car can hold a tenth of all claims.  That keyed table is
materialised once; the dropped-row report and the fact both read it.  Its rows
are then ranged by all six keys, which spreads the fleet car again, and summed
up where they are sorted.

Where the claims are kept between loads or compared with another one, they are
grouped by (date, city, car) instead (``claim_groups``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estrela.errors import InvalidDateError
from estrela.functions.dates import date_key, expiry_flag, in_force_flag, invalid_date, with_parsed_date
from estrela.functions.text import clean
from estrela.operators.aggregates import any_null, drop_null_keys, grain_count_sum
from estrela.operators.checks import require_rows, require_valid_dates
from estrela.operators.joins import lookup_join, merge_tables, surrogate_lookup
from estrela.operators.keys import first_seen_key, sequence_key
from estrela.session import cut_lineage

CLAIM_KEYS = ["sk_data", "sk_cidade", "sk_carro_marca", "sk_carro_modelo", "sk_cliente", "sk_carro"]
POLICY_KEYS = ["sk_cliente", "sk_carro"]

FACT_COLUMNS = {
    "fato_sinistros": [*CLAIM_KEYS, "qtde_sinistros", "id_sinistro"],
    "fato_apolices": [*POLICY_KEYS, "qtde_apolices", "qtde_apolices_vigentes", "id_apolice"],
}
FACT_KEYS = {"fato_sinistros": "id_sinistro", "fato_apolices": "id_apolice"}
FACT_MEASURES = {"fato_sinistros": "qtde_sinistros", "fato_apolices": "qtde_apolices"}


# --- inputs shaped for the joins ---------------------------------------------------

def claim_rows(claims: DataFrame) -> DataFrame:
    """Claim rows with the date key, the cleaned city, the car id and a bad-date flag."""
    parsed = with_parsed_date(claims, "DataSinistro", "_date", "_bad_date")
    return parsed.select(
        "_ord", "CodSinistro",
        date_key(F.col("_date")).alias("sk_data"),
        clean(F.col("Local_Sinistro")).alias("cidade"),
        F.col("Carro_CodCarro").alias("sk_carro"),
        "_bad_date",
    )


def car_rows(cars: DataFrame, *others: str) -> DataFrame:
    """Car rows with cleaned brand and model, and with the columns named in ``others``."""
    return cars.select(*others, "ID", clean(F.col("Marca")).alias("marca"), clean(F.col("Modelo")).alias("modelo"))


def holder_pairs(policies: DataFrame) -> DataFrame:
    """Distinct (client, car) pairs of the policies; a null client is a value."""
    return policies.select(
        F.col("Carro_CodCarro").alias("h_carro"), F.col("Cliente_CodCliente").alias("sk_cliente")
    ).distinct()


@dataclass
class ValueDimensions:
    """The three value dimensions the claims fact resolves text against."""

    cities: DataFrame  # cidade, id_cidade
    brands: DataFrame  # marca, id_carro_marca
    models: DataFrame  # modelo, id_carro_modelo

    @classmethod
    def from_extracts(cls, claims: DataFrame, cars: DataFrame) -> "ValueDimensions":
        cars_ord = cars.select("_ord", clean(F.col("Marca")).alias("marca"),
                               clean(F.col("Modelo")).alias("modelo"))
        return cls(
            cities=first_seen_key(claims.select("_ord", clean(F.col("Local_Sinistro")).alias("cidade")),
                                  ["cidade"], "_ord", "id_cidade"),
            brands=first_seen_key(cars_ord.select("_ord", "marca"), ["marca"], "_ord", "id_carro_marca"),
            models=first_seen_key(cars_ord.select("_ord", "modelo"), ["modelo"], "_ord", "id_carro_modelo"),
        )

    @classmethod
    def from_tables(cls, dims: dict[str, DataFrame]) -> "ValueDimensions":
        return cls(
            cities=dims["dim_cidades"].select("cidade", "id_cidade"),
            brands=dims["dim_carros_marcas"].select("marca", "id_carro_marca"),
            models=dims["dim_carros_modelos"].select("modelo", "id_carro_modelo"),
        )

    def stored(self) -> "ValueDimensions":
        """The same tables written once, so that Spark knows their sizes before it plans the lookups."""
        return ValueDimensions(*(cut_lineage(t, "value-keys") for t in (self.cities, self.brands, self.models)))


def _resolve_values(df: DataFrame, dims: ValueDimensions) -> DataFrame:
    return _resolve_cars(surrogate_lookup(df, dims.cities, "cidade", "cidade", "id_cidade", "sk_cidade"), dims)


def _resolve_cars(df: DataFrame, dims: ValueDimensions) -> DataFrame:
    df = surrogate_lookup(df, dims.brands, "marca", "marca", "id_carro_marca", "sk_carro_marca")
    return surrogate_lookup(df, dims.models, "modelo", "modelo", "id_carro_modelo", "sk_carro_modelo")


def _null_key(dim: DataFrame, value: str, key: str) -> int | None:
    """The key of the null member, which claims of unknown cars take; None if there is no such member."""
    return dim.where(F.col(value).isNull()).agg(F.max(key)).first()[0]


# --- claims, row level --------------------------------------------------------------

def enrich_claims(claims: DataFrame, cars: DataFrame) -> DataFrame:
    """Each claim row with the cleaned brand and model of every car row of its car."""
    rows = claims.select("_ord", "CodSinistro", "Carro_CodCarro")
    return lookup_join(rows, car_rows(cars), "Carro_CodCarro", "ID", ["marca", "modelo"])


def claims_with_holders(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Each claim row with every client who ever insured its car (null if none)."""
    rows = claims.select("_ord", "CodSinistro", "Carro_CodCarro")
    return lookup_join(rows, holder_pairs(policies), "Carro_CodCarro", "h_carro", ["sk_cliente"])


def claims_keyed(claims: DataFrame, cars: DataFrame, policies: DataFrame,
                 dims: ValueDimensions | None = None) -> DataFrame:
    """Claim rows resolved to the six fact keys, nothing dropped.

    One row per claim row, car row of its car and holder pair of its car, so a
    claim can appear several times and keys can be null.
    """
    dims = dims or ValueDimensions.from_extracts(claims, cars).stored()
    links = merge_tables(car_rows(cars), holder_pairs(policies), "ID", "h_carro", "carro")
    rows = claim_rows(claims).drop("_bad_date")
    rows = lookup_join(rows, links, "sk_carro", "carro", ["marca", "modelo", "sk_cliente"])
    rows = _resolve_values(rows, dims)
    return rows.select("_ord", "CodSinistro", *CLAIM_KEYS)


# --- claims, pre-aggregated ---------------------------------------------------------

def claim_groups(claims: DataFrame) -> DataFrame:
    """Claims pre-aggregated by (date key, cleaned city, car).

    Columns: ``n_ids`` (non-null claim ids), ``n_rows`` (claim rows),
    ``n_bad_date`` (date texts that are not a valid day) and ``_first`` (the
    smallest file position, from which first-seen city keys follow).  The
    shuffle hashes the whole triple, so a hot car spreads over all tasks.
    """
    return claim_rows(claims).groupBy("sk_data", "cidade", "sk_carro").agg(
        F.count("CodSinistro").alias("n_ids"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("_bad_date"), 1)).alias("n_bad_date"),
        F.min("_ord").alias("_first"),
    )


def claims_by_city(claims: DataFrame) -> DataFrame:
    """What the city keys and the date check need of the claims, a row per cleaned city.

    Has the columns ``cidade``, ``n_bad_date`` and ``_first`` of ``claim_groups``.
    """
    # Each spelling is cleaned once, not once a claim.
    spellings = claims.groupBy("Local_Sinistro").agg(
        F.count(F.when(invalid_date(F.col("DataSinistro")), 1)).alias("n_bad_date"), F.min("_ord").alias("_first"))
    return spellings.groupBy(clean(F.col("Local_Sinistro")).alias("cidade")).agg(
        F.sum("n_bad_date").alias("n_bad_date"), F.min("_first").alias("_first"))


def single_claims(claims: DataFrame) -> DataFrame:
    """Each claim as a group of its own, with the columns of ``claim_groups``."""
    return claim_rows(claims).select(
        "sk_data", "cidade", "sk_carro", F.col("CodSinistro").isNotNull().cast("long").alias("n_ids"),
        F.lit(1).cast("long").alias("n_rows"), F.col("_bad_date").cast("long").alias("n_bad_date"),
        F.col("_ord").alias("_first"))


def require_valid_groups(groups: DataFrame, table: str = "cargas_sinistro") -> DataFrame:
    """Return ``groups``, or raise ``InvalidDateError`` if any of their claims has no valid date."""
    bad = groups.agg(F.coalesce(F.sum("n_bad_date"), F.lit(0)).alias("n")).first()["n"]
    if bad:
        raise InvalidDateError({f"{table}.DataSinistro": int(bad)})
    return groups


def city_keys(groups: DataFrame) -> DataFrame:
    """First-seen city keys from the claim groups: the min of group minima is the min over rows."""
    return first_seen_key(groups, ["cidade"], "_first", "id_cidade")


def car_variants(cars: DataFrame) -> DataFrame:
    """Car rows per (id, cleaned brand, cleaned model): their number and smallest file position."""
    return car_rows(cars, "_ord").groupBy("ID", "marca", "modelo").agg(F.count(F.lit(1)).alias("n_car"), F.min("_ord").alias("_first"))


def value_keys(groups: DataFrame, variants: DataFrame) -> ValueDimensions:
    """The value dimensions from ``claim_groups`` and ``car_variants``, without scanning the extracts again."""
    return ValueDimensions(
        cities=city_keys(groups),
        brands=first_seen_key(variants, ["marca"], "_first", "id_carro_marca"),
        models=first_seen_key(variants, ["modelo"], "_first", "id_carro_modelo"),
    )


def holder_links(pairs: DataFrame) -> DataFrame:
    """The ``holder_pairs`` with ``n_pairs``, how many each row stands for.

    Pairs without a car reach no fact row and are only counted, so they are summed
    up in at most two rows (with and without a client): the claims without a car,
    which can be many, are not multiplied by them.
    """
    without = pairs.where("h_carro is null").groupBy(F.col("sk_cliente").isNull()).agg(
        F.min("sk_cliente").alias("sk_cliente"), F.count(F.lit(1)).alias("n_pairs"))
    return pairs.where("h_carro is not null").withColumn("n_pairs", F.lit(1).cast("long")).unionByName(
        without.select(F.lit(None).cast("long").alias("h_carro"), "sk_cliente", "n_pairs"), allowMissingColumns=True)


def keyed_claim_groups(groups: DataFrame, cars: DataFrame, policies: DataFrame,
                       dims: ValueDimensions | None = None) -> DataFrame:
    """Claims grouped by (date, city, car) and resolved to the six fact keys, nothing dropped.

    One row per (date, city, car) group, car-row variant (brand, model) and holder
    of its car.  ``n_ids`` (non-null claim ids) and ``n_rows`` (claim rows) count a
    claim once per car row and holder pair that the row stands for.  ``groups`` are
    the ``claim_groups``; they are read twice unless ``dims`` are given.
    """
    variants = car_variants(cars)
    dims = dims or value_keys(groups, variants).stored()
    links = merge_tables(variants.drop("_first"), holder_links(holder_pairs(policies)), "ID", "h_carro", "carro")
    return resolve_groups(groups, links, dims)


def resolve_groups(groups: DataFrame, links: DataFrame, dims: ValueDimensions,
                   group_cols: Sequence[str] = (), link_cols: Sequence[str] = ()) -> DataFrame:
    """``keyed_claim_groups`` from the merged cars and holders (``links``), with further columns of either table."""
    # The city's key replaces its text first, so that the large join moves numbers only.
    g = surrogate_lookup(groups.select("sk_data", "cidade", "sk_carro", "n_ids", "n_rows", *group_cols),
                         dims.cities, "cidade", "cidade", "id_cidade", "sk_cidade").drop("cidade")
    # Brands and models are resolved per car, not per claim.
    car_keys = ["sk_carro_marca", "sk_carro_modelo"]
    links = _resolve_cars(links, dims).withColumn("_linked", F.lit(True))
    g = lookup_join(g, links, "sk_carro", "carro", [*car_keys, "sk_cliente", "n_car", "n_pairs", "_linked", *link_cols])
    nameless = (_null_key(dims.brands, "marca", "id_carro_marca"), _null_key(dims.models, "modelo", "id_carro_modelo"))
    g = g.withColumns({key: F.when(F.col("_linked"), F.col(key)).otherwise(F.lit(null_key).cast("long"))
                       for key, null_key in zip(car_keys, nameless)})
    times = F.coalesce("n_car", F.lit(1)) * F.coalesce("n_pairs", F.lit(1))
    return g.select(
        *CLAIM_KEYS, (F.col("n_ids") * times).alias("n_ids"), (F.col("n_rows") * times).alias("n_rows"),
        *group_cols, *link_cols)


def dropped_report(keyed: DataFrame) -> DataFrame:
    """Keyed claim rows and claim ids that the fact drops for a null key (one row).

    Computed from the counts of the ``keyed_claim_groups``, so the keyed rows
    are counted without being materialised.
    """
    dropped = any_null(CLAIM_KEYS)
    total = {
        "linhas_chaveadas": F.col("n_rows"),
        "linhas_descartadas": F.when(dropped, F.col("n_rows")),
        "sinistros_descartados": F.when(dropped, F.col("n_ids")),
        "sem_titular": F.when(F.col("sk_cliente").isNull(), F.col("n_rows")),
    }
    return keyed.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(k) for k, c in total.items()])


def claims_fact_rows(keyed: DataFrame) -> DataFrame:
    """Unnumbered claims fact rows: one per six-key grain with ``qtde_sinistros``.

    Rows of the ``keyed_claim_groups`` with a null key are dropped.
    """
    return drop_null_keys(keyed, CLAIM_KEYS).select(*CLAIM_KEYS, F.col("n_ids").cast("long").alias("qtde_sinistros"))


def summed_fact_rows(keyed: DataFrame) -> DataFrame:
    """``claims_fact_rows`` of keyed rows that can share a grain.

    Ranging the rows by the grain serves the sum and the sort by the same keys that follows, in one shuffle.
    """
    rows = claims_fact_rows(keyed).repartitionByRange(*CLAIM_KEYS)
    return rows.groupBy(*CLAIM_KEYS).agg(F.sum("qtde_sinistros").alias("qtde_sinistros"))


@dataclass
class ClaimsFact:
    """The numbered claims fact and what the load dropped on the way."""

    fact: DataFrame
    dropped: dict[str, int]


def build_fact_claims(claims: DataFrame, cars: DataFrame, policies: DataFrame,
                      dims: ValueDimensions | None = None, lenient: bool = False,
                      groups: DataFrame | None = None, cities: DataFrame | None = None) -> ClaimsFact:
    """The claims fact ``fato_sinistros`` with its dense ``id_sinistro``.

    Strict mode raises ``InvalidDateError`` if any claim date text is not a valid
    day; lenient mode drops those claims (their date key is null).  Raises
    ``EmptyTableError`` when no fact row remains.  ``groups`` may pass the claims as
    stored ``claim_groups`` or ``single_claims``, ``cities`` their stored ``claims_by_city``.
    """
    if cities is None:
        cities = cut_lineage(claims_by_city(claims), "claim-cities") if groups is None else groups
    if not lenient:
        require_valid_groups(cities)
    dims = dims or value_keys(cities, car_variants(cars)).stored()
    if groups is None:
        groups = single_claims(claims)
    keyed = cut_lineage(keyed_claim_groups(groups, cars, policies, dims), "keyed-groups")
    dropped = dropped_report(keyed).first().asDict()
    fact = sequence_key(summed_fact_rows(keyed), CLAIM_KEYS, "id_sinistro")
    require_rows(fact, "fato_sinistros")
    return ClaimsFact(fact.select(*FACT_COLUMNS["fato_sinistros"]), dropped)


# --- policies -------------------------------------------------------------------------

def policy_rows(policies: DataFrame, as_of: dt.datetime, in_force: bool = False) -> DataFrame:
    """Policies with the end date parsed and the 0/1 measure flag."""
    parsed = with_parsed_date(policies, "DataFimVigencia", "data_fim")
    end = F.col("data_fim")
    flag = in_force_flag(end, as_of) if in_force else expiry_flag(end, as_of)
    return parsed.select(
        F.col("Cliente_CodCliente").alias("sk_cliente"),
        F.col("Carro_CodCarro").alias("sk_carro"),
        "CodApolice", "data_fim", flag.alias("_flag"),
    )


def policies_fact_rows(policies: DataFrame, as_of: dt.datetime, in_force: bool = False) -> DataFrame:
    """Unnumbered policies fact: policy count and flagged count per (client, car)."""
    return grain_count_sum(policy_rows(policies, as_of, in_force), POLICY_KEYS, "CodApolice", "_flag",
                           "qtde_apolices", "qtde_apolices_vigentes")


def build_fact_policies(policies: DataFrame, as_of: dt.datetime, in_force: bool = False,
                        check_dates: bool = True) -> DataFrame:
    """The policies fact ``fato_apolices`` with its dense ``id_apolice``.

    ``qtde_apolices_vigentes`` counts **expired** policies (end date before
    ``as_of``), despite the name, for compatibility with existing reports; ``in_force=True``
    counts the policies still in force instead.  Raises ``InvalidDateError`` if a
    start or end date text is not a valid day, ``EmptyTableError`` if no row
    remains.
    """
    if check_dates:
        require_valid_dates(policies, ["DataInicioVigencia", "DataFimVigencia"], "cargas_apolice")
    fact = sequence_key(policies_fact_rows(policies, as_of, in_force), POLICY_KEYS, "id_apolice")
    require_rows(fact, "fato_apolices")
    return fact.select(*FACT_COLUMNS["fato_apolices"])
