"""Jobs that run the load end to end and publish or export the warehouse.

Each takes a session and the folder holding the raw extracts as Parquet
tables.  The warehouse is written under a new folder inside the session's
shared checkpoint folder, and every job returns what it reads back from the
newest complete run.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estrela.jobs.warehouse_tables import AS_OF, LATER_AS_OF
from estrela.plans import refresh
from estrela.plans import warehouse as pipeline
from estrela.plans.dimensions import DIMENSION_COLUMNS, DIMENSION_KEYS
from estrela.plans.facts import FACT_COLUMNS
from estrela.session import checkpoint_dir
from estrela.sources import csv as csvio
from estrela.sources import warehouse as wh
from estrela.sources.tables import CARS, CLAIMS, CLIENTS, read_extracts, read_later_extracts

# Export order: facts by their dense id, surrogate-key dimensions by their key,
# the calendar by date and the car and client dimensions by their natural keys.
EXPORT_ORDER = {
    "dim_carros": ["id_carro", "placa"],
    "dim_carros_marcas": ["id_carro_marca"],
    "dim_carros_modelos": ["id_carro_modelo"],
    "dim_clientes": ["id_cliente", "nome", "cpf"],
    "dim_cidades": ["id_cidade"],
    "dim_calendario": ["data"],
    "fato_sinistros": ["id_sinistro"],
    "fato_apolices": ["id_apolice"],
}
COLUMNS = {**DIMENSION_COLUMNS, **FACT_COLUMNS}


def new_output_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder inside the session's shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), f"estrela-{label}-{uuid.uuid4().hex}")


def _report(spark: SparkSession, root: str, measures: bool = True) -> DataFrame:
    report = pipeline.run_report(spark, root)
    return report if measures else report.drop("soma_medida")


def build_warehouse(spark: SparkSession, folder: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Raw extracts to the eight tables as one published run; returns per-table figures."""
    root = new_output_folder(spark, "warehouse")
    pipeline.warehouse(read_extracts(spark, folder), root, as_of)
    return _report(spark, root)


def refresh_warehouse(spark: SparkSession, folder: str, as_of: dt.datetime = AS_OF,
                      later_as_of: dt.datetime = LATER_AS_OF) -> DataFrame:
    """Publish the warehouse, bring it up to date with the next load, and report what changed per table."""
    root = new_output_folder(spark, "warehouse")
    old, new = refresh.refresh(read_extracts(spark, folder), read_later_extracts(spark, folder), root, as_of, later_as_of)
    return refresh.change_report(spark, root, old.run_id, new.run_id)


def publish_table_set(spark: SparkSession, folder: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The eight tables published as one set, read back from the newest complete run."""
    root = new_output_folder(spark, "warehouse")
    pipeline.warehouse(read_extracts(spark, folder), root, as_of)
    return _report(spark, root, measures=False)


def build_dimensions(spark: SparkSession, folder: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The dimension stage alone: six stored dimensions; returns rows and key sums."""
    root = new_output_folder(spark, "dimensions")
    pipeline.dimension_stage(read_extracts(spark, folder, (CARS, CLIENTS, CLAIMS)), root, as_of)
    return _report(spark, root, measures=False)


def build_facts(spark: SparkSession, folder: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The fact stage alone, against dimensions stored by the dimension stage."""
    extracts = read_extracts(spark, folder)
    dims_root = new_output_folder(spark, "dimensions")
    pipeline.dimension_stage(extracts, dims_root, as_of)
    facts_root = new_output_folder(spark, "facts")
    pipeline.fact_stage(extracts, dims_root, facts_root, as_of)
    return _report(spark, facts_root)


def reload_dimensions(spark: SparkSession, folder: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Five stored dimensions read back, each checked equal to what was stored."""
    extracts = read_extracts(spark, folder, (CARS, CLIENTS, CLAIMS))
    root = new_output_folder(spark, "dimensions")
    pipeline.dimension_stage(extracts, root, as_of)
    stored = wh.read_run(spark, root)
    built = pipeline.dims.build_dimensions(extracts, as_of, spark)
    frames = []
    for name in ["dim_carros", "dim_carros_marcas", "dim_carros_modelos", "dim_clientes", "dim_cidades"]:
        back, original = stored[name], built[name]
        same = (_types(back) == _types(original) and back.exceptAll(original).isEmpty()
                and original.exceptAll(back).isEmpty())
        frames.append(back.agg(
            F.count(F.lit(1)).alias("linhas"), F.sum(DIMENSION_KEYS[name]).cast("long").alias("soma_chave")
        ).select(F.lit(name).alias("tabela"), "linhas", "soma_chave", F.lit(same).alias("igual")))
    return reduce(DataFrame.unionByName, frames)


def _types(df: DataFrame) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]


def export_csv(spark: SparkSession, folder: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The eight tables exported as headed ``;``-separated UTF-8 text and checked on read-back."""
    root = new_output_folder(spark, "warehouse")
    pipeline.warehouse(read_extracts(spark, folder), root, as_of)
    tables = wh.read_run(spark, root)
    out = new_output_folder(spark, "export")
    frames = []
    for name, order in EXPORT_ORDER.items():
        table = tables[name].select(*COLUMNS[name])
        path = os.path.join(out, f"{name}.csv")
        csvio.export_csv(table, path, order)
        checked = _compare_as_text(table, csvio.read_export(spark, path, table))
        frames.append(checked.select(F.lit(name).alias("tabela"), "linhas", "igual"))
    return reduce(DataFrame.unionByName, frames)


def _compare_as_text(table: DataFrame, back: DataFrame) -> DataFrame:
    """One row: ``linhas`` of ``back``, and whether it has exactly the rows of ``table`` (``igual``).

    An empty text and a null are taken as equal.  Both sides are read once.
    """
    def norm(df: DataFrame) -> DataFrame:
        return df.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) if t == "string" else F.col(c)
                           for c, t in df.dtypes])
    sides = norm(table).withColumn("_back", F.lit(0)).unionByName(norm(back).withColumn("_back", F.lit(1)))
    rows = sides.groupBy(*table.columns).agg(F.count(F.lit(1)).alias("_n"), F.sum("_back").alias("_n_back"))
    return rows.agg(F.coalesce(F.sum("_n_back"), F.lit(0)).alias("linhas"),
                    F.coalesce(F.every(F.col("_n") == 2 * F.col("_n_back")), F.lit(True)).alias("igual"))

