"""Taking in the next load of the extracts, and what it changes.

Loads are appended: file positions of a later load are greater than all earlier
ones, so the first-seen keys of cities, brands and models never change.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estrela.errors import EmptyTableError
from estrela.operators.aggregates import any_null
from estrela.operators.joins import merge_tables
from estrela.operators.keys import sequence_key
from estrela.plans import dimensions as dims
from estrela.plans import facts, warehouse
from estrela.session import cut_lineage, scratch_scope
from estrela.sources import warehouse as published
from estrela.sources.months import Layout, month_of

# Columns that a new run gives anew to rows that are otherwise the same.
RUN_COLUMNS = ("data_criacao", *facts.FACT_KEYS.values())


def both_loads(first: dict[str, DataFrame], later: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Each extract with the rows of the later load after its own."""
    return {name: df.unionByName(later[name]) for name, df in first.items()}


def group_both_loads(before: DataFrame, added: DataFrame) -> DataFrame:
    """The ``claim_groups`` of two loads together; ``n_ids_before`` and so on count the claims of the first alone.

    Either load may come as groups or as ``single_claims``.
    """
    counts = ("n_ids", "n_rows", "n_bad_date")
    loads = before.withColumns({f"{c}_before": F.col(c) for c in counts}).unionByName(
        added.withColumns({f"{c}_before": F.lit(0).cast("long") for c in counts}))
    return loads.groupBy("sk_data", "cidade", "sk_carro").agg(
        *[F.sum(c).alias(c) for name in counts for c in (name, f"{name}_before")], F.min("_first").alias("_first"))


def _variants_of_both(first: DataFrame, later: DataFrame) -> DataFrame:
    """The ``car_variants`` of two loads of cars together; ``n_car_before`` counts the rows of the first alone.

    A car that only the later load has was without brand and model before, which is
    a variant that it no longer has (``n_car`` is 0).
    """
    def variants(cars: DataFrame, now: int, before: int) -> DataFrame:
        return facts.car_rows(cars, "_ord").withColumns({"_now": F.lit(now), "_before": F.lit(before)})

    unknown = later.join(first.select("ID"), "ID", "left_anti").select("ID").distinct().select(
        F.lit(None).cast("long").alias("_ord"), "ID", F.lit(None).cast("string").alias("marca"),
        F.lit(None).cast("string").alias("modelo"), F.lit(0).alias("_now"), F.lit(1).alias("_before"))
    return reduce(DataFrame.unionByName, [variants(first, 1, 1), variants(later, 1, 0), unknown]).groupBy(
        "ID", "marca", "modelo").agg(F.sum("_now").alias("n_car"), F.sum("_before").alias("n_car_before"),
                                     F.min("_ord").alias("_first"))


def _holders_of_both(first: DataFrame, later: DataFrame) -> DataFrame:
    """The ``holder_links`` of two loads of policies together; ``held_before``: whether the first has the pair."""
    loads = first.withColumn("_before", F.lit(True)).unionByName(later.withColumn("_before", F.lit(False)))
    return facts.holder_links(loads.groupBy(
        F.col("Carro_CodCarro").alias("h_carro"), F.col("Cliente_CodCliente").alias("sk_cliente")
    ).agg(F.max("_before").alias("held_before")))


def compared_claims(groups: DataFrame, first: dict[str, DataFrame], later: dict[str, DataFrame],
                    keys: facts.ValueDimensions | None = None) -> DataFrame:
    """The ``keyed_claim_groups`` of both loads, with their count in the claims fact before and after the later one.

    ``qtde_anterior`` and ``qtde_atual`` are null where the fact lacks the row.
    ``groups`` come from ``group_both_loads``.  Cars and holders are merged with
    their state in either load first, so that one join gives both counts and the
    two facts need not be built and compared.
    """
    variants = cut_lineage(_variants_of_both(first["cargas_carro"], later["cargas_carro"]), "car-variants")
    keys = keys or facts.value_keys(groups, variants.where("n_car > 0")).stored()
    # Cars without brand and model are only in the fact if some car row has a null brand, and one a null model.
    nameless = facts.car_rows(first["cargas_carro"]).agg(
        *[F.coalesce(F.max(F.col(c).isNull()), F.lit(False)).alias(c) for c in ("marca", "modelo")]).first()
    links = merge_tables(variants.drop("_first"), _holders_of_both(first["cargas_apolice"], later["cargas_apolice"]),
                         "ID", "h_carro", "carro").withColumn(
        "_named", (F.col("marca").isNotNull() | F.lit(nameless["marca"])) & (F.col("modelo").isNotNull() | F.lit(nameless["modelo"])))
    keyed = facts.resolve_groups(groups, links, keys, ["n_ids_before", "n_rows_before"],
                                 ["n_car_before", "held_before", "_named"])
    whole = ~any_null(facts.CLAIM_KEYS)
    times_before = F.coalesce("n_car_before", F.lit(1))
    return keyed.select(
        *facts.CLAIM_KEYS, "n_ids", "n_rows",
        F.when(whole & F.col("held_before") & F.col("_named") & (F.col("n_rows_before") > 0) & (times_before > 0),
               F.col("n_ids_before") * times_before).alias("qtde_anterior"),
        F.when(whole & (F.col("n_rows") > 0), F.col("n_ids")).alias("qtde_atual"))


def _changed() -> Column:
    return ~F.col("qtde_anterior").eqNullSafe(F.col("qtde_atual"))


def claims_fact_delta(first: dict[str, DataFrame], later: dict[str, DataFrame]) -> DataFrame:
    """Groups of the claims fact that differ once the ``later`` load is taken in.

    Returns the six fact keys, ``qtde_anterior`` and ``qtde_atual`` (null where
    the group is absent) and ``diferenca``.  Earlier claims change too, when a
    car gets another holder or another row, or when unknown cars first get keys.
    An invalid claim date stops the job.
    """
    groups = cut_lineage(group_both_loads(*(facts.single_claims(x["cargas_sinistro"]) for x in (first, later))), "claim-groups")
    facts.require_valid_groups(groups.select(F.col("n_bad_date_before").alias("n_bad_date")))
    return compared_claims(facts.require_valid_groups(groups), first, later).where(_changed()).select(
        *facts.CLAIM_KEYS, "qtde_anterior", "qtde_atual",
        (F.coalesce("qtde_atual", F.lit(0)) - F.coalesce("qtde_anterior", F.lit(0))).alias("diferenca"))


def count_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """``novas``: rows of ``new`` that ``old`` lacks; ``removidas``: the reverse; null equals null."""
    columns = [c for c in new.columns if c not in RUN_COLUMNS]
    sides = old.select(*columns, F.lit(-1).alias("_side")).unionByName(new.select(*columns, F.lit(1).alias("_side")))
    surplus = sides.groupBy(*columns).agg(F.sum("_side").alias("_n"))
    return surplus.agg(F.coalesce(F.sum(F.greatest("_n", F.lit(0))), F.lit(0)).alias("novas"),
                       F.coalesce(F.sum(F.greatest(-F.col("_n"), F.lit(0))), F.lit(0)).alias("removidas"))


def take_in(first: dict[str, DataFrame], later: dict[str, DataFrame], groups: DataFrame,
            run: warehouse.Run, as_of: dt.datetime) -> warehouse.Run:
    """Publish the warehouse of both loads as a new run, beside ``run``, which holds the ``first`` load by month.

    Of the claims fact, only the months in which a row changed are written; the others
    stay in the files where they are.  The dimensions carry the run's date and
    the policies fact has no month, so those tables are written in full.
    ``groups`` are the stored ``claim_groups`` of the first load.
    """
    spark, root, run_id = groups.sparkSession, run.root, published.new_run_id()
    both = both_loads(first, later)
    merged = facts.require_valid_groups(cut_lineage(
        group_both_loads(groups, facts.single_claims(later["cargas_sinistro"])), "claim-groups"))
    tables = dims.build_dimensions(both, as_of, spark, claim_groups=merged)
    tables["fato_apolices"] = facts.build_fact_policies(both["cargas_apolice"], as_of)
    published.write_tables(tables, root, run_id)
    keys = facts.ValueDimensions.from_tables({t: published.read_table(spark, root, t, run_id) for t in tables})
    keyed = cut_lineage(compared_claims(merged, first, later, keys), "keyed-groups")
    dropped = facts.dropped_report(keyed).first().asDict()
    layout = _changed_months(keyed, run, run_id)
    if not layout.partes:
        raise EmptyTableError("fato_sinistros")
    published.mark_complete(spark, root, run_id, [*tables, "fato_sinistros"], dropped, {"fato_sinistros": layout})
    return warehouse.Run(root, run_id, dropped)


def _changed_months(keyed: DataFrame, run: warehouse.Run, run_id: str) -> Layout:
    """Write the months of the claims fact that differ from ``run``; returns where all months are."""
    changed = {row["mes"] for row in keyed.where(_changed()).select(month_of("sk_data").alias("mes")).distinct().collect()}
    layout = published.month_layouts(keyed.sparkSession, run.root, run.run_id)["fato_sinistros"]
    if not changed:
        return layout
    rows = keyed.where(F.col("qtde_atual").isNotNull() & month_of("sk_data").isin(sorted(changed))).select(
        *facts.CLAIM_KEYS, F.col("qtde_atual").alias("qtde_sinistros"))
    fact = sequence_key(rows, facts.CLAIM_KEYS, "id_sinistro").select(*facts.FACT_COLUMNS["fato_sinistros"])
    written = warehouse.write_claims_by_month(fact, run.root, run_id)
    return Layout(layout.numero, [part for part in layout.partes if part.mes not in changed] + written.partes)


def refresh(first: dict[str, DataFrame], later: dict[str, DataFrame], root: str,
            first_as_of: dt.datetime, later_as_of: dt.datetime) -> tuple[warehouse.Run, warehouse.Run]:
    """Publish the warehouse of the ``first`` load, then that of both loads, as two runs under ``root``.

    The first run stays readable, and current until the second is complete.
    Earlier claims are read and pre-aggregated once for both runs.
    """
    spark = first["cargas_sinistro"].sparkSession
    with scratch_scope(spark):
        groups = cut_lineage(facts.claim_groups(first["cargas_sinistro"]), "claim-groups")
        old = warehouse.warehouse(first, root, first_as_of, groups, by_month=True)
        new = take_in(first, later, groups, old, later_as_of)
    return old, new


def change_report(spark, root: str, old: str, new: str) -> DataFrame:
    """Per table of the run ``new``: rows, key sum, measure sum, and rows new or removed since the run ``old``."""
    before, after = published.read_run(spark, root, old), published.read_run(spark, root, new)
    changes = reduce(DataFrame.unionByName, [
        count_changes(before[name], table).withColumn("tabela", F.lit(name)) for name, table in after.items()])
    return warehouse.run_report(spark, root, new).join(changes, "tabela").select(
        "tabela", "linhas", "soma_chave", "soma_medida", "novas", "removidas")
