"""Tables stored by month, so that a later run writes only the months that changed.

A run lists for every month which run's files hold it.  The rows are numbered
over the whole table in month order.  A month keeps the numbers that it was
written with; reading moves them by what the months before it have gained since.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MONTH = "mes"
LAYOUT = "struct<numero: string, partes: array<struct<mes: int, run_id: string, primeiro: bigint, linhas: bigint>>>"


class Month(NamedTuple):
    """Where the rows of one month are."""

    mes: int  # year * 100 + month
    run_id: str
    primeiro: int  # the number that its first row was written with
    linhas: int


class Layout(NamedTuple):
    """The months of a table and the column that numbers its rows."""

    numero: str
    partes: list[Month]


def month_of(date_key: str) -> Column:
    """The month of a date key such as 20220615."""
    return F.floor(F.col(date_key) / 100).cast("int")


def write_months(table: DataFrame, path: str, run_id: str, date_key: str, number: str) -> Layout:
    """Write ``table``, numbered by ``number`` in order of ``date_key``, under ``path`` by month."""
    dated = table.withColumn(MONTH, month_of(date_key))
    dated.write.mode("errorifexists").partitionBy(MONTH).parquet(path)
    figures = table.sparkSession.read.schema(dated.schema).parquet(path).groupBy(MONTH).agg(
        F.min(number).alias("primeiro"), F.count(F.lit(1)).alias("linhas"))
    # One row per month of the calendar, however large the table is.
    return Layout(number, [Month(row[MONTH], run_id, row["primeiro"], row["linhas"]) for row in figures.collect()])


def read_months(spark: SparkSession, layout: Layout, path_of: Callable[[str], str]) -> DataFrame:
    """The rows of the months in ``layout``, numbered 1..N over all of them; ``path_of`` finds a run's files."""
    moved: dict[str, list[tuple[int, int]]] = {}
    before = 0
    for part in sorted(layout.partes):
        moved.setdefault(part.run_id, []).append((part.mes, before + 1 - part.primeiro))
        before += part.linhas
    tables = []
    for run_id, months in moved.items():
        rows = spark.read.parquet(path_of(run_id)).where(F.col(MONTH).isin([mes for mes, _ in months]))
        if any(by for _, by in months):
            shifts = spark.createDataFrame(months, f"{MONTH} int, _by bigint")
            rows = rows.join(F.broadcast(shifts), MONTH).withColumn(
                layout.numero, F.col(layout.numero) + F.col("_by")).drop("_by")
        tables.append(rows.drop(MONTH))
    return reduce(DataFrame.unionByName, tables)
