"""Match claims with the policies that cover them while both arrive as streams.

A claim may arrive before its policy.  The stream join keeps claims and policies
for a week after they were filed and then forgets them, so its state doesn't grow
with the history.  Matches and claims are appended to tables, once each, also
across restarts.  Policies from before the stream are joined when the result is
read, and only then is a claim without a match called uncovered.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from estrela.functions.dates import with_parsed_date
from estrela.plans.cover import claim_cover

FILED = "filed_at"
WAIT = "7 days"
CLAIM = ["_ord", "CodSinistro", "id_carro", "data_sinistro"]


def _valid(day: str) -> Column:
    """The parsed date, or an error that stops the stream."""
    return F.when(F.col(f"{day}_bad"), F.raise_error(F.lit(f"invalid date text ({day})")).cast("date")).otherwise(F.col(day)).alias(day)


def match_streams(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Claims with each policy row that covers their car on the day, both filed within a week of each other.

    Both streams have the columns of their extracts and the time ``filed_at``.
    """
    claimed = with_parsed_date(claims, "DataSinistro", "data_sinistro", "data_sinistro_bad").select(
        "_ord", "CodSinistro", F.col("Carro_CodCarro").alias("id_carro"), _valid("data_sinistro"),
        F.col(FILED).alias("claimed_at")).withWatermark("claimed_at", WAIT)
    dated = with_parsed_date(with_parsed_date(policies, "DataInicioVigencia", "inicio", "inicio_bad"),
                             "DataFimVigencia", "fim", "fim_bad")
    insured = dated.select(
        F.col("Carro_CodCarro").alias("carro"), F.col("CodApolice").alias("id_apolice"),
        F.col("Cliente_CodCliente").alias("id_cliente"), _valid("inicio"), _valid("fim"),
        F.col(FILED).alias("insured_at")).withWatermark("insured_at", WAIT)
    covers = ((F.col("id_carro") == F.col("carro")) & (F.col("inicio") <= F.col("data_sinistro"))
              & (F.col("fim").isNull() | (F.col("data_sinistro") < F.col("fim"))))
    near = (F.col("insured_at") <= F.col("claimed_at") + F.expr(f"interval {WAIT}")) & (
        F.col("claimed_at") <= F.col("insured_at") + F.expr(f"interval {WAIT}"))
    return claimed.join(insured, covers & near).select(*CLAIM, "id_apolice", "id_cliente")


def start_cover_streams(claims: DataFrame, policies: DataFrame, state: str) -> list[StreamingQuery]:
    """Process what has arrived: append the claims and their matches to tables under ``state``, then stop."""
    parts = {"claims": claims, "matches": match_streams(claims, policies)}
    return [part.writeStream.outputMode("append").format("parquet").option("path", os.path.join(state, name)).option(
        "checkpointLocation", os.path.join(state, "checkpoints", name)).trigger(availableNow=True).start()
        for name, part in parts.items()]


def current_cover(spark: SparkSession, state: str, earlier_policies: DataFrame) -> DataFrame:
    """``claim_cover`` of all claims that have arrived, by the streamed policies and the earlier ones."""
    claims = spark.read.parquet(os.path.join(state, "claims"))
    matches = spark.read.parquet(os.path.join(state, "matches")).unionByName(
        claim_cover(claims, earlier_policies, how="inner")).distinct()
    rows = with_parsed_date(claims, "DataSinistro", "data_sinistro").withColumnRenamed("Carro_CodCarro", "id_carro").select(*CLAIM)
    found = matches.select(*[F.col(c).alias(f"m_{c}") for c in CLAIM], "id_apolice", "id_cliente")
    same = [F.col(c).eqNullSafe(F.col(f"m_{c}")) for c in CLAIM]
    return rows.join(found, same, "left").select(*CLAIM, "id_apolice", "id_cliente")
