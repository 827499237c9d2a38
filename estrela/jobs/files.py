"""Jobs over raw CSV files: the load as deployed, from a raw folder to a warehouse folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from estrela.jobs.warehouse_tables import AS_OF
from estrela.plans import warehouse as pipeline
from estrela.sources.csv import read_csv_extracts


def build_warehouse_from_files(spark: SparkSession, raw_folder: str, out_folder: str,
                               as_of: dt.datetime = AS_OF, multiline: bool = False) -> DataFrame:
    """Read the four Latin-1 CSV extracts of ``raw_folder`` and publish the warehouse.

    The eight tables become one complete run under ``out_folder``; returns the
    per-table figures read back from it.  A missing file or column raises
    before anything is written; a failed write leaves the previous run current.
    Each extract is a file or a folder of files; ``multiline`` allows line breaks
    in quoted fields, but then no file is split between tasks.
    """
    pipeline.warehouse(read_csv_extracts(spark, raw_folder, multiline), out_folder, as_of)
    return pipeline.run_report(spark, out_folder)
