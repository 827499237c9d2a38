"""Keep the claims fact current while claim rows arrive as a stream.

The stream only counts claims per (date, cleaned city, car), the same groups
from which a batch load builds its fact.  Spark's state store holds the counts
and updates them in place; its checkpoint makes a stop and restart resume from
the last committed offsets without losing or double-counting a row.  The counts
are kept in RocksDB, on disk, since there are nearly as many groups as claims.

Each micro-batch emits the groups it changed (update mode), and ``foreachBatch``
writes them to a change log, one folder per batch id, overwritten if a batch is
replayed.  ``compact`` stores the latest row of every group, after which reads
pass over the log up to that batch.  Cars, holders and keys are resolved when the fact
is read, where adaptive execution can split a hot car, so new cars and policies
count for earlier claims too.  The smallest file position of each group gives the
first-seen city keys, which never change when claims arrive in file order.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from estrela.plans import facts
from estrela.session import cut_lineage
from estrela.sources import warehouse

CHANGES = "changes"
COMPACTED = "compacted"
GROUP_KEYS = ["sk_data", "cidade", "sk_carro"]
COUNTS = ["n_ids", "n_rows", "n_bad_date"]

_STORE = "spark.sql.streaming.stateStore"
STATE_STORE = {
    f"{_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STORE}.rocksdb.trackTotalNumberOfRows": "false",  # counting them costs a look-up for every write
    f"{_STORE}.rocksdb.boundedMemoryUsage": "true",  # one limit for all partitions of an executor
}


class ChangeLog:
    """``foreachBatch`` sink: write the groups a batch changed under its batch id."""

    def __init__(self, state: str):
        self.state = state

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(os.path.join(self.state, CHANGES, f"batch={batch_id}"))


def _latest(spark: SparkSession, state: str) -> DataFrame:
    """The latest counts of every group, with the ``batch`` that wrote them.

    Counts only grow and first positions only fall, so the latest are the extremes.
    """
    log = spark.read.parquet(os.path.join(state, CHANGES)).withColumn("batch", F.col("batch").cast("long"))
    base = os.path.join(state, COMPACTED)
    run = warehouse.latest_run(spark, base)
    if run is not None:
        stored = warehouse.read_table(spark, base, "groups", run)
        done = warehouse.runs(spark, base).where(F.col("run_id") == run).first()["notas"]["batch"]
        log = log.where(F.col("batch") > done).unionByName(stored)
    return log.groupBy(*GROUP_KEYS).agg(
        *[F.max(c).alias(c) for c in COUNTS], F.min("_first").alias("_first"), F.max("batch").alias("batch"))


def current_groups(spark: SparkSession, state: str) -> DataFrame:
    """The ``claim_groups`` of all claims up to the last committed batch."""
    return _latest(spark, state).drop("batch")


def compact(spark: SparkSession, state: str) -> None:
    """Store the current groups, so that later reads need only the batches after them.

    Call it while the stream is stopped or between batches.  The older folders of
    the log are no longer read; removing them is left to the store's retention rules.
    """
    groups = cut_lineage(_latest(spark, state), "groups")
    last = groups.agg(F.max("batch").alias("last")).first()["last"]
    if last is not None:
        warehouse.publish({"groups": groups}, os.path.join(state, COMPACTED), notes={"batch": last})


def current_fact(spark: SparkSession, state: str, cars: DataFrame, policies: DataFrame) -> DataFrame:
    """The claims fact as of the last committed batch, without the dense row id.

    Raises ``InvalidDateError`` if a claim arrived whose date text is not a valid day.
    """
    groups = facts.require_valid_groups(cut_lineage(current_groups(spark, state), "claim-groups"))
    return facts.claims_fact_rows(facts.keyed_claim_groups(groups, cars, policies))


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for the block; a streaming query keeps those that it was started with."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def start_claims_fact_stream(claims_stream: DataFrame, state: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """Start the stream that keeps the claim groups under ``state`` current.

    ``claims_stream`` is a streaming DataFrame of claim rows with the raw
    extract's columns.  With ``available_now`` the query processes what has
    arrived and stops; otherwise it runs until stopped.  A query that resumes
    stays with the kind of state store that its checkpoint names.
    """
    writer = (
        facts.claim_groups(claims_stream)
        .writeStream.outputMode("update")
        .foreachBatch(ChangeLog(state))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with _settings(claims_stream.sparkSession, STATE_STORE):
        return writer.start()
