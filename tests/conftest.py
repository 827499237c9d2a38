"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import pytest
from pyspark.sql import SparkSession

TABLES = [f"{load}_{kind}" for load in ("cargas", "cargas2") for kind in ("carro", "cliente", "apolice", "sinistro")]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("estrela-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == int(v) else float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df) -> Counter:
    """A Spark DataFrame's rows as a multiset of plain tuples."""
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def duck_rows(sql: str, folder: str, columns: list[str] | None = None) -> Counter:
    """Rows of ``sql`` run by DuckDB over the extracts of ``folder``."""
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    data = rel.fetchall()
    if columns is not None:
        idx = [names.index(c) for c in columns]
        data = [tuple(r[i] for i in idx) for r in data]
    return Counter(tuple(_norm(v) for v in r) for r in data)


def diff(a: Counter, b: Counter, n: int = 5) -> str:
    extra = list((a - b).elements())[:n]
    missing = list((b - a).elements())[:n]
    return f"only in spark: {extra}\nonly in sql: {missing}"
