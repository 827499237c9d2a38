"""What the operators on document tables share: Python workers that find the library, and keys for rows."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_library(df: DataFrame) -> DataFrame:
    """``df``, once Python workers on this machine can import the library from where this process found it.

    Executors elsewhere need it installed or sent along with ``--py-files``.
    """
    df.sparkSession.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).parents[2]))
    return df


def row_key(id_col: str | Column, text_hash: str | Column) -> Column:
    """A key of a row's id (which may be null or repeated) and the hash of its text."""
    number = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.concat_ws(":", F.coalesce(number.cast("string"), F.lit("-")), text_hash)


def keyed_rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Each row of ``docs`` as the struct ``row`` with its ``row_key``, so that column names can't clash."""
    return docs.select(F.struct("*").alias("row"), row_key(id_col, F.xxhash64(text_col)).alias("row_key"))
