"""Session-level helpers: where intermediate tables go."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Where the current load notes the intermediate tables it writes.  Threads that
# work for a load run in a copy of its context and so share its list; other
# loads of the process have lists of their own.
_MADE: ContextVar[list[str] | None] = ContextVar("made", default=None)


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder (``spark.checkpoint.dir``).

    A cluster must name a folder shared by all executors.  A local-mode session
    without one uses a folder in its warehouse directory
    (``spark.sql.warehouse.dir``), since its executors share the machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_intermediate")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def parquet_options(df: DataFrame) -> dict[str, str]:
    """Write options that store the whole numbers of ``df`` by their differences.

    Keys and counts are mostly distinct or sorted, so a dictionary of their values
    takes longer to write and is larger.  Texts keep their dictionary.
    """
    numbers = [name for name, kind in df.dtypes if kind in ("int", "bigint")]
    return {"parquet.writer.version": "PARQUET_2_0"} | {f"parquet.enable.dictionary#{name}": "false" for name in numbers}


def cut_lineage(df: DataFrame, label: str = "table") -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and read it back.

    The plan above it runs exactly once; later reads see the same rows even if
    executors are lost, and the written table is columnar, so a later pass reads
    only the columns it needs.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_dir(spark), f"estrela-{label}-{uuid.uuid4().hex}")
    made = _MADE.get()
    if made is not None:
        made.append(path)
    df.write.options(**parquet_options(df)).parquet(path)
    return spark.read.parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Remove the intermediate tables written inside the block when it ends.

    Only folders that ``cut_lineage`` created within the block, or in threads
    that run in a copy of its context, are removed.  Use it around work whose
    results are written elsewhere before it ends.
    """
    made: list[str] = []
    token = _MADE.set(made)
    try:
        yield
    finally:
        _MADE.reset(token)
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        for path in made:
            target = jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(conf).delete(target, True)
