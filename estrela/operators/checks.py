"""Guards that stop a load: empty tables and invalid date text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estrela.errors import EmptyTableError, InvalidDateError
from estrela.functions.dates import invalid_date


def require_rows(df: DataFrame, name: str) -> DataFrame:
    """Return ``df`` unchanged, or raise ``EmptyTableError`` naming it when it is empty.

    ``isEmpty`` reads at most one row, so the check is cheap on any size.
    """
    if df.isEmpty():
        raise EmptyTableError(name)
    return df


def count_invalid_dates(df: DataFrame, cols: list[str]) -> dict[str, int]:
    """Invalid date texts per column, in one aggregate that reads only those columns."""
    row = df.agg(*[
        F.count(F.when(invalid_date(F.col(c)), 1)).alias(c) for c in cols
    ]).first()
    return {c: int(row[c]) for c in cols}


def require_valid_dates(df: DataFrame, cols: list[str], table: str) -> DataFrame:
    """Return ``df``, or raise ``InvalidDateError`` if any of ``cols`` holds a non-date."""
    bad = {f"{table}.{c}": n for c, n in count_invalid_dates(df, cols).items() if n}
    if bad:
        raise InvalidDateError(bad)
    return df
