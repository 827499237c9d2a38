"""Delimited text files: the raw extracts' CSV reader and the warehouse CSV export.

The raw files are headed, ``;``-separated ISO-8859-1 text with ``"`` quoting.
Columns bind by header name, so column order may differ and extra columns are
ignored; a missing column raises.  File positions are recovered without
reading a file in one task: rows are tagged with their split and their index
within it, the per-split row counts (one row per split, a bounded table) give
each split its offset, and the position is offset plus index.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estrela.errors import MissingColumnError, MissingFileError
from estrela.functions.text import NA_TOKENS, na_to_null
from estrela.session import cut_lineage
from estrela.sources.tables import SCHEMAS

RAW_OPTIONS = {
    "header": "true",
    "sep": ";",
    "encoding": "ISO-8859-1",
    "quote": '"',
    "escape": '"',
    "inferSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}

EXPORT_OPTIONS = {
    "header": "true",
    "sep": ";",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_text_table(spark: SparkSession, path: str, multiline: bool = False,
                    options: dict[str, str] | None = None) -> DataFrame:
    """Every field of a headed delimited file as text, columns named by the header.

    ``multiline`` allows quoted line breaks, but makes each file a single split.
    """
    opts = {**RAW_OPTIONS, **(options or {}), "multiLine": str(multiline).lower()}
    try:
        return spark.read.options(**opts).csv(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            raise MissingFileError(path) from exc
        raise


def with_file_positions(df: DataFrame, name: str = "_ord") -> DataFrame:
    """Add the 0-based position of each row among the data lines of all files, in name order.

    The tagged scan is materialised once, so the counting pass and the
    numbering pass see the same rows in the same splits.
    """
    tagged = cut_lineage(df.select(
        *[f"`{column}`" for column in df.columns if column != "_metadata"],
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
    ), "positions")
    splits = tagged.groupBy("_file", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    offsets = splits.select(
        "_file", "_block", "_first",
        (F.sum("_n").over(Window.orderBy("_file", "_block")) - F.col("_n")).alias("_base"),
    )
    return (
        tagged.join(cut_lineage(offsets, "offsets"), ["_file", "_block"])
        .withColumn(name, (F.col("_base") + F.col("_mid") - F.col("_first")).cast("long"))
        .drop("_file", "_block", "_mid", "_first", "_base")
    )


def csv_scan(spark: SparkSession, path: str, schema: dict[str, str],
             source_names: dict[str, str] | None = None, positions: str | None = None,
             multiline: bool = False) -> DataFrame:
    """Read a raw extract file, binding ``schema``'s columns by header name.

    ``source_names`` maps an output column to its header spelling when they
    differ (``Local_Sinistro`` is ``Local Sinistro`` in the file).  Text keeps
    its exact value except that an empty field or an NA token becomes null;
    id columns are cast to their declared types.  ``positions`` names a column
    to receive each row's file position.
    """
    raw = read_text_table(spark, path, multiline)
    header = set(raw.columns)
    names = {c: (source_names or {}).get(c, c) for c in schema if c != positions}
    missing = [src for src in names.values() if src not in header]
    if missing:
        raise MissingColumnError(path, missing)
    if positions:
        raw = with_file_positions(raw.select(*[f"`{source}`" for source in names.values()], "_metadata"), positions)
    cols = []
    for out, t in schema.items():
        if out == positions:
            cols.append(F.col(out).cast(t))
        else:
            cols.append(na_to_null(F.col(f"`{names[out]}`")).cast(t).alias(out))
    return raw.select(*cols)


def infer_column_types(df: DataFrame, table: str) -> DataFrame:
    """Per text column: the type its values fit and how many fields are empty or NA tokens.

    ``bigint`` when every other field is an optionally signed integer that fits
    64 bits; else ``double`` when every other field is a decimal number; else
    ``string``.  A column of only nulls is ``double``.  One aggregate covers all
    columns in a single scan.
    """
    int_text = r"^[+-]?[0-9]+$"
    num_text = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
    aggs = []
    for i, c in enumerate(df.columns):
        v = F.col(f"`{c}`")
        present = v.isNotNull() & ~v.isin(*NA_TOKENS)
        fits_long = v.rlike(int_text) & v.try_cast("bigint").isNotNull()
        aggs += [
            F.count(F.when(~present | v.isNull(), 1)).alias(f"n{i}"),
            F.count(F.when(present & ~fits_long, 1)).alias(f"l{i}"),
            F.count(F.when(present & ~v.rlike(num_text), 1)).alias(f"d{i}"),
            F.count(F.when(present, 1)).alias(f"p{i}"),
        ]
    cells = F.array(*[
        F.struct(
            F.lit(c).alias("coluna"),
            F.when(F.col(f"p{i}") == 0, "double").when(F.col(f"l{i}") == 0, "bigint")
            .when(F.col(f"d{i}") == 0, "double").otherwise("string").alias("tipo"),
            F.col(f"n{i}").alias("nulos"),
        )
        for i, c in enumerate(df.columns)
    ])
    return df.agg(*aggs).select(F.inline(cells)).select(F.lit(table).alias("tabela"), "coluna", "tipo", "nulos")


def export_csv(df: DataFrame, path: str, order_by: list[str]) -> None:
    """Write ``df`` as one headed ``;``-separated UTF-8 file at ``path``, in ``order_by`` order.

    The rows are range-partitioned on the order key, sorted and formatted in
    parallel as part files beside ``path``; only finished bytes are then put
    together behind the header line.  Fields with ``;``, ``"`` or a line break are
    quoted with inner quotes doubled; null is an empty field; dates are ISO;
    whitespace is kept.
    """
    parts = f"{path}.parts"
    df.orderBy(*order_by).write.options(**{**EXPORT_OPTIONS, "header": "false"}).mode("errorifexists").csv(parts)
    spark = df.sparkSession
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    folder, target = jvm.org.apache.hadoop.fs.Path(parts), jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(conf)
    written = sorted((status.getPath() for status in files.listStatus(folder) if status.getPath().getName().startswith("part-")),
                     key=lambda part: part.getName())
    out = files.create(target, False)
    try:
        out.write(bytearray(EXPORT_OPTIONS["sep"].join(df.columns).encode() + b"\n"))
        for part in written:
            source = files.open(part)
            try:
                jvm.org.apache.hadoop.io.IOUtils.copyBytes(source, out, 1 << 20, False)
            finally:
                source.close()
    finally:
        out.close()
    files.delete(folder, True)


def read_export(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read an exported table back with the column types of ``like``.

    The file is split between tasks unless a text of ``like``, the exported table, holds a line break.
    """
    return spark.read.options(**EXPORT_OPTIONS, multiLine=str(_needs_whole_file(like)).lower()).schema(like.schema).csv(path)


def _needs_whole_file(table: DataFrame) -> bool:
    """Whether a line of the exported ``table`` can be other than one row."""
    texts = [F.col(name) for name, kind in table.dtypes if kind == "string"]
    if not texts:
        return False
    if len(table.columns) == 1:
        return True  # a blank text would be a blank line, which is skipped when lines are read one by one
    broken = reduce(Column.__or__, [text.contains("\n") | text.contains("\r") for text in texts])
    return not table.where(broken).isEmpty()


# File name of each raw extract in a raw folder, and header spellings that
# differ from the column names.
CSV_FILES = {
    "cargas_carro": "CargasCarro.csv",
    "cargas_cliente": "CargasCliente.csv",
    "cargas_apolice": "CargasApolice.csv",
    "cargas_sinistro": "CargasSinistro.csv",
}
HEADER_NAMES = {"cargas_sinistro": {"Local_Sinistro": "Local Sinistro"}}


def read_csv_extract(spark: SparkSession, path: str, name: str, multiline: bool = False) -> DataFrame:
    """One raw extract from its CSV file, with file positions where the extract has them."""
    schema = SCHEMAS[name]
    return csv_scan(spark, path, schema, HEADER_NAMES.get(name),
                    positions="_ord" if "_ord" in schema else None, multiline=multiline)


def read_csv_extracts(spark: SparkSession, raw_folder: str, multiline: bool = False) -> dict[str, DataFrame]:
    """The four raw extracts of a raw folder; a missing file or column raises.

    ``multiline`` reads quoted fields that hold line breaks, at the price that a
    file is no longer split between tasks.
    """
    return {name: read_csv_extract(spark, os.path.join(raw_folder, f), name, multiline)
            for name, f in CSV_FILES.items()}
