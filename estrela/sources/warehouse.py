"""Publishing a set of tables as one run, and reading the newest complete run.

A run writes every table under ``<root>/runs/<run id>/<table>`` and only then
appends one marker row to ``<root>/_runs``.  Readers take the newest run that
has a marker, so they never see a partial or mixed set; a failed run leaves
its folders unmarked and the previous complete run stays current.  Nothing is
ever deleted by publishing, so a failure cannot remove good data.

A table can be stored by month; then the marker lists the run that holds each
month, and months that did not change stay in the files of an earlier run.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from estrela.errors import PublishError
from estrela.session import parquet_options
from estrela.sources.months import LAYOUT, Layout, Month, read_months

MARKERS = "_runs"
MARKER_SCHEMA = ("run_id string, tabelas array<string>, publicado timestamp, notas map<string,bigint>, "
                 f"meses map<string, {LAYOUT}>")


def new_run_id() -> str:
    """A run id that sorts by creation time and is unique across writers."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def run_path(root: str, run_id: str, table: str | None = None) -> str:
    base = os.path.join(root, "runs", run_id)
    return os.path.join(base, table) if table else base


def write_tables(tables: dict[str, DataFrame], root: str, run_id: str, parallel: int = 4) -> None:
    """Write each table of the run; raise ``PublishError`` naming a table that failed.

    The tables are independent, so up to ``parallel`` writes are submitted at
    once as concurrent Spark jobs; small tables then do not leave the cluster
    idle while they run one after another.
    """
    def write(name: str) -> None:
        tables[name].write.options(**parquet_options(tables[name])).mode("errorifexists").parquet(run_path(root, run_id, name))

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = {name: pool.submit(write, name) for name in tables}
    for name, future in futures.items():
        exc = future.exception()
        if exc is not None:
            raise PublishError(f"run {run_id}: writing {name} failed; the previous run stays current") from exc


def mark_complete(spark: SparkSession, root: str, run_id: str, tables: list[str],
                  notes: dict[str, int] | None = None, months: dict[str, Layout] | None = None) -> None:
    """Append the run's marker row: from now on readers see this run.

    ``months`` says where the months of the tables stored by month are.
    """
    row = [(run_id, tables, dt.datetime.now(), {k: int(v) for k, v in (notes or {}).items()}, months or {})]
    spark.createDataFrame(row, MARKER_SCHEMA).coalesce(1).write.mode("append").json(
        os.path.join(root, MARKERS))


def publish(tables: dict[str, DataFrame], root: str, run_id: str | None = None,
            notes: dict[str, int] | None = None) -> str:
    """Write ``tables`` as one new run under ``root`` and mark it complete last."""
    if not tables:
        raise PublishError("nothing to publish")
    spark = next(iter(tables.values())).sparkSession
    run_id = run_id or new_run_id()
    write_tables(tables, root, run_id)
    mark_complete(spark, root, run_id, list(tables), notes)
    return run_id


def runs(spark: SparkSession, root: str) -> DataFrame | None:
    """The marker rows of every complete run, or None when nothing was published."""
    try:
        return spark.read.schema(MARKER_SCHEMA).json(os.path.join(root, MARKERS))
    except AnalysisException:
        return None


def latest_run(spark: SparkSession, root: str, table: str | None = None) -> str | None:
    """Id of the run completed last (holding ``table``, if given), or None."""
    markers = runs(spark, root)
    if markers is None:
        return None
    if table:
        markers = markers.where(F.array_contains("tabelas", table))
    row = markers.agg(F.max(F.struct("publicado", "run_id")).alias("r")).first()
    return row["r"]["run_id"] if row and row["r"] else None


def month_layouts(spark: SparkSession, root: str, run_id: str) -> dict[str, Layout]:
    """Where the months of a run's tables are, for those stored by month."""
    markers = runs(spark, root)
    row = markers.where(F.col("run_id") == run_id).first() if markers is not None else None
    return _layouts(row)


def _layouts(marker: Row | None) -> dict[str, Layout]:
    stored = (marker["meses"] if marker else None) or {}
    return {table: Layout(layout["numero"], [Month(*part) for part in layout["partes"]])
            for table, layout in stored.items()}


def _stored_table(spark: SparkSession, root: str, table: str, run_id: str, layouts: dict[str, Layout]) -> DataFrame:
    if table in layouts:
        return read_months(spark, layouts[table], lambda run: run_path(root, run, table))
    return spark.read.parquet(run_path(root, run_id, table))


def read_table(spark: SparkSession, root: str, table: str, run_id: str | None = None) -> DataFrame:
    """A table of the newest complete run that holds it (or of ``run_id``)."""
    run_id = run_id or latest_run(spark, root, table)
    if run_id is None:
        raise PublishError(f"no complete run under {root} holds {table}")
    return _stored_table(spark, root, table, run_id, month_layouts(spark, root, run_id))


def read_run(spark: SparkSession, root: str, run_id: str | None = None) -> dict[str, DataFrame]:
    """Every table of the newest complete run (or of ``run_id``)."""
    run_id = run_id or latest_run(spark, root)
    if run_id is None:
        raise PublishError(f"no complete run under {root}")
    row = runs(spark, root).where(F.col("run_id") == run_id).first()
    layouts = _layouts(row)
    return {t: _stored_table(spark, root, t, run_id, layouts) for t in row["tabelas"]}


def table_report(tables: dict[str, DataFrame], keys: dict[str, str],
                 measures: dict[str, str] | None = None) -> DataFrame:
    """Per table: rows, sum of its key column and, where given, sum of its measure."""
    measures = measures or {}
    frames = []
    for name, df in tables.items():
        measure = F.sum(measures[name]) if name in measures else F.lit(None)
        frames.append(df.agg(
            F.count(F.lit(1)).alias("linhas"),
            F.sum(keys[name]).cast("long").alias("soma_chave"),
            measure.cast("long").alias("soma_medida"),
        ).select(F.lit(name).alias("tabela"), "linhas", "soma_chave", "soma_medida"))
    return reduce(DataFrame.unionByName, frames)
