"""The four raw extracts as typed DataFrames, bound by column name.

An extract folder holds one Parquet table per extract.  Columns are selected by
name and cast to the declared types, so extra columns are ignored and a missing
one is reported; the scan then reads only the columns a plan uses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estrela.errors import MissingColumnError

CARS = "cargas_carro"
CLIENTS = "cargas_cliente"
POLICIES = "cargas_apolice"
CLAIMS = "cargas_sinistro"
# The next load's extract of each kind; its claims stand in the order of filing.
LATER = {CARS: "cargas2_carro", CLIENTS: "cargas2_cliente", POLICIES: "cargas2_apolice", CLAIMS: "cargas2_sinistro"}

# Declared column types of each extract, in file order.
SCHEMAS: dict[str, dict[str, str]] = {
    CARS: {"_ord": "bigint", "ID": "bigint", "Marca": "string", "Modelo": "string",
           "Chassi": "string", "Placa": "string", "Cor": "string"},
    CLIENTS: {"CodCliente": "bigint", "Nome": "string", "CPF": "string"},
    POLICIES: {"CodApolice": "bigint", "DataInicioVigencia": "string",
               "DataFimVigencia": "string", "Cliente_CodCliente": "bigint",
               "Carro_CodCarro": "bigint"},
    CLAIMS: {"_ord": "bigint", "CodSinistro": "bigint", "DataSinistro": "string",
             "Local_Sinistro": "string", "Carro_CodCarro": "bigint"},
}
SCHEMAS |= {later: SCHEMAS[name] for name, later in LATER.items()}


def bind_columns(df: DataFrame, schema: dict[str, str], source: str) -> DataFrame:
    """Select ``schema``'s columns by name, cast to their types; raise if one is missing."""
    present = set(df.columns)
    missing = [c for c in schema if c not in present]
    if missing:
        raise MissingColumnError(source, missing)
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in schema.items()])


def read_extract(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw extract from ``folder/<name>.parquet``."""
    path = os.path.join(folder, f"{name}.parquet")
    return bind_columns(spark.read.parquet(path), SCHEMAS[name], path)


def read_extracts(spark: SparkSession, folder: str,
                  names: tuple[str, ...] = (CARS, CLIENTS, POLICIES, CLAIMS)) -> dict[str, DataFrame]:
    """The raw extracts of ``folder`` keyed by table name."""
    return {n: read_extract(spark, folder, n) for n in names}


def read_later_extracts(spark: SparkSession, folder: str,
                        names: tuple[str, ...] = (CARS, CLIENTS, POLICIES, CLAIMS)) -> dict[str, DataFrame]:
    """The next load's extracts, keyed by the name of the first load's table of the same kind."""
    return {n: read_extract(spark, folder, LATER[n]) for n in names}
