"""The whole load: raw extracts to the six dimensions and two facts, published as runs.

* ``dimension_stage``: three extracts to the six stored dimensions.
* ``fact_stage``: raw extracts plus the stored value dimensions to the two facts.
* ``warehouse``: both stages with one ``as_of`` and one publish.

Within a warehouse run the dimensions are written first and read back for the
fact stage: the hand-off is lossless (accents, empty text and nulls survive),
and the planner sees the stored sizes when it chooses join strategies.  The
run is marked complete only after the facts are written.
"""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass

from pyspark.sql import DataFrame

from estrela.plans import dimensions as dims
from estrela.plans import facts
from estrela.session import cut_lineage, scratch_scope
from estrela.sources import warehouse as wh
from estrela.sources.months import Layout, write_months

logger = logging.getLogger(__name__)

DIMENSIONS = ["dim_carros", "dim_carros_marcas", "dim_carros_modelos", "dim_clientes", "dim_cidades",
              "dim_calendario"]
FACTS = ["fato_sinistros", "fato_apolices"]
TABLE_KEYS = {**dims.DIMENSION_KEYS, **facts.FACT_KEYS}


@dataclass
class Run:
    """A published run: where it is, and what the claims fact dropped."""

    root: str
    run_id: str
    dropped: dict[str, int]


def _fact_tables(extracts: dict[str, DataFrame], stored_dims: dict[str, DataFrame],
                 as_of: dt.datetime, groups: DataFrame | None = None, cities: DataFrame | None = None
                 ) -> tuple[dict[str, DataFrame], dict[str, int]]:
    # The two facts are independent, so their jobs are submitted concurrently.
    with ThreadPoolExecutor(max_workers=2) as pool:
        claims_job = pool.submit(
            copy_context().run, facts.build_fact_claims, extracts["cargas_sinistro"], extracts["cargas_carro"],
            extracts["cargas_apolice"], facts.ValueDimensions.from_tables(stored_dims), groups=groups, cities=cities)
        policies_job = pool.submit(copy_context().run, facts.build_fact_policies, extracts["cargas_apolice"], as_of)
    claims = claims_job.result()
    logger.info("claims fact: rows dropped for a null key: %s", claims.dropped)
    return {"fato_sinistros": claims.fact, "fato_apolices": policies_job.result()}, claims.dropped


def dimension_stage(extracts: dict[str, DataFrame], root: str, as_of: dt.datetime) -> Run:
    """Build the six dimensions and publish them as one run under ``root``."""
    spark = extracts["cargas_carro"].sparkSession
    tables = dims.build_dimensions(extracts, as_of, spark)
    return Run(root, wh.publish(tables, root), {})


def fact_stage(extracts: dict[str, DataFrame], dims_root: str, root: str, as_of: dt.datetime) -> Run:
    """Build both facts against the newest stored dimensions and publish them under ``root``."""
    spark = extracts["cargas_carro"].sparkSession
    with scratch_scope(spark):
        stored = wh.read_run(spark, dims_root)
        tables, dropped = _fact_tables(extracts, stored, as_of)
        run_id = wh.publish(tables, root, notes=dropped)
    return Run(root, run_id, dropped)


def write_claims_by_month(fact: DataFrame, root: str, run_id: str) -> Layout:
    """Write the numbered claims fact of a run by month of the claim."""
    return write_months(fact, wh.run_path(root, run_id, "fato_sinistros"), run_id, "sk_data", "id_sinistro")


def warehouse(extracts: dict[str, DataFrame], root: str, as_of: dt.datetime,
              groups: DataFrame | None = None, by_month: bool = False) -> Run:
    """Build all eight tables with one ``as_of`` and publish them as one run.

    Any failure (empty input or fact, invalid date, failed write) raises before
    the run is marked, so the previous complete run stays current.  ``groups`` may
    pass the claims as stored ``claim_groups`` or ``single_claims``.  ``by_month`` stores the claims
    fact by month, so that a refresh can keep the months that don't change.
    """
    spark = extracts["cargas_carro"].sparkSession
    run_id = wh.new_run_id()
    with scratch_scope(spark):
        # The city dimension and the date check share one pass over the claims, the largest extract.
        cities = groups
        if cities is None:
            cities = cut_lineage(facts.claims_by_city(extracts["cargas_sinistro"]), "claim-cities")
        dim_tables = dims.build_dimensions(extracts, as_of, spark, claim_groups=cities)
        wh.write_tables(dim_tables, root, run_id)
        stored = {t: wh.read_table(spark, root, t, run_id) for t in dim_tables}
        fact_tables, dropped = _fact_tables(extracts, stored, as_of, groups, cities)
        months = {}
        if by_month:
            months["fato_sinistros"] = write_claims_by_month(fact_tables["fato_sinistros"], root, run_id)
        wh.write_tables({t: df for t, df in fact_tables.items() if t not in months}, root, run_id)
        wh.mark_complete(spark, root, run_id, [*dim_tables, *fact_tables], dropped, months)
    return Run(root, run_id, dropped)


def run_report(spark, root: str, run_id: str | None = None) -> DataFrame:
    """Rows, key sum and measure sum of every table of the newest complete run."""
    tables = wh.read_run(spark, root, run_id)
    return wh.table_report(tables, TABLE_KEYS, facts.FACT_MEASURES)
