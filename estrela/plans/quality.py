"""Data-quality reports on the raw extracts and the warehouse tables.

They make visible what the load does silently: padded or NA-token text,
repeated records, ids carried twice, spellings merged by cleaning, claims that
never reach the fact, and fact keys absent from their dimension.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estrela.functions.dates import invalid_date
from estrela.functions.text import NA_TOKENS, clean, is_padded, na_to_null, strip_accents
from estrela.operators.joins import lookup_join, merge_tables


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def raw_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per (table, column): rows, nulls, NA tokens, padded text and distinct values.

    Each table is unpivoted to (column, value) pairs and counted per distinct
    pair first, so repeated values collapse in the map-side partial aggregate
    before anything is shuffled; the per-column figures come from that.
    """
    frames = []
    for name, df in tables.items():
        types = dict(df.dtypes)
        cells = F.array(*[
            F.struct(F.lit(c).alias("coluna"), F.col(c).cast("string").alias("valor"),
                     F.lit(types[c] == "string").alias("texto"))
            for c in df.columns
        ])
        pairs = df.select(F.inline(cells)).groupBy("coluna", "valor", "texto").agg(
            F.count(F.lit(1)).alias("n")
        )
        # One row per column without a count, so that an empty table is reported too.
        named = df.sparkSession.createDataFrame(
            [(c, None, types[c] == "string", 0) for c in df.columns], "coluna string, valor string, texto boolean, n long")
        pairs = pairs.unionByName(named)
        valor = F.col("valor")
        text = F.col("texto")
        frames.append(pairs.groupBy("coluna").agg(
            F.sum("n").alias("linhas"),
            F.sum(F.when(valor.isNull(), F.col("n")).otherwise(0)).alias("nulos"),
            F.sum(F.when(text & valor.isin(*NA_TOKENS), F.col("n")).otherwise(0)).alias("na_tokens"),
            F.sum(F.when(text & is_padded(valor), F.col("n")).otherwise(0)).alias("com_espaco"),
            F.count(valor).alias("distintos"),
        ).select(F.lit(name).alias("tabela"), "coluna",
                 *[F.col(c).cast("long").alias(c)
                   for c in ("linhas", "nulos", "na_tokens", "com_espaco", "distintos")]))
    return _union(frames)


def duplicate_rows(tables: dict[str, DataFrame], ignore: tuple[str, ...] = ("_ord",)) -> DataFrame:
    """Per table: rows, distinct rows (ignoring file position) and repeats."""
    frames = []
    for name, df in tables.items():
        cols = [c for c in df.columns if c not in ignore]
        per_row = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
        frames.append(per_row.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("linhas"),
            F.count(F.lit(1)).alias("distintas"),
        ).select(F.lit(name).alias("tabela"), "linhas", "distintas",
                 (F.col("linhas") - F.col("distintas")).alias("repetidas")))
    return _union(frames)


def conflicting_ids(dim_cars: DataFrame, dim_clients: DataFrame) -> DataFrame:
    """Car and client ids carried by more than one dimension row."""
    def versions(dim: DataFrame, key: str, entity: str) -> DataFrame:
        return dim.groupBy(F.col(key).alias("id")).agg(F.count(F.lit(1)).alias("versoes")) \
            .where(F.col("versoes") > 1).select(F.lit(entity).alias("entidade"), "id", "versoes")
    return versions(dim_cars, "id_carro", "carro").unionByName(versions(dim_clients, "id_cliente", "cliente"))


def city_spelling_variants(claims: DataFrame) -> DataFrame:
    """Per cleaned city: raw spellings (a raw null is one), claim rows and accent-free form."""
    spellings = claims.groupBy("Local_Sinistro").agg(F.count(F.lit(1)).alias("n"))
    per_city = spellings.groupBy(clean(F.col("Local_Sinistro")).alias("cidade")).agg(
        F.count(F.lit(1)).alias("grafias"), F.sum("n").cast("long").alias("linhas")
    )
    return per_city.withColumn("sem_acento", strip_accents(F.col("cidade")))


def orphan_claims(claims: DataFrame, cars: DataFrame) -> DataFrame:
    """Claim rows whose car is null (``sem_carro``) or absent from the cars (``carro_desconhecido``)."""
    no_car = claims.where(F.col("Carro_CodCarro").isNull()).select(
        "_ord", "CodSinistro", "Carro_CodCarro", F.lit("sem_carro").alias("motivo"))
    known = cars.select(F.col("ID").alias("Carro_CodCarro")).distinct()
    unknown = claims.where(F.col("Carro_CodCarro").isNotNull()).join(known, "Carro_CodCarro", "left_anti") \
        .select("_ord", "CodSinistro", "Carro_CodCarro", F.lit("carro_desconhecido").alias("motivo"))
    return no_car.unionByName(unknown)


def cars_without_policy(cars: DataFrame, policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Car ids no policy ever covered, with their claim rows (0 if none)."""
    insured = policies.where(F.col("Carro_CodCarro").isNotNull()).select(
        F.col("Carro_CodCarro").alias("id_carro")).distinct()
    uncovered = cars.select(F.col("ID").alias("id_carro")).distinct().join(insured, "id_carro", "left_anti")
    per_car = claims.where(F.col("Carro_CodCarro").isNotNull()).groupBy(
        F.col("Carro_CodCarro").alias("id_carro")).agg(F.count(F.lit(1)).alias("sinistros"))
    return uncovered.join(per_car, "id_carro", "left").select(
        "id_carro", F.coalesce(F.col("sinistros"), F.lit(0)).alias("sinistros"))


def claim_fanout(claims: DataFrame, cars: DataFrame, policies: DataFrame) -> DataFrame:
    """Per claim row: matching car rows, distinct holders, and the keyed rows it yields."""
    car_counts = cars.groupBy("ID").agg(F.count(F.lit(1)).alias("carros"))
    holders = policies.select("Carro_CodCarro", "Cliente_CodCliente").distinct() \
        .groupBy(F.col("Carro_CodCarro").alias("h_carro")).agg(F.count(F.lit(1)).alias("titulares"))
    rows = claims.select("_ord", "CodSinistro", "Carro_CodCarro")
    per_car = merge_tables(car_counts, holders, "ID", "h_carro", "carro")
    rows = lookup_join(rows, per_car, "Carro_CodCarro", "carro", ["carros", "titulares"])
    carros = F.coalesce(F.col("carros"), F.lit(0))
    titulares = F.coalesce(F.col("titulares"), F.lit(0))
    return rows.select(
        "_ord", "CodSinistro", carros.alias("carros"), titulares.alias("titulares"),
        (F.greatest(carros, F.lit(1)) * F.greatest(titulares, F.lit(1))).alias("linhas"),
    )


def fact_key_orphans(fact_claims: DataFrame, fact_policies: DataFrame, dim_cars: DataFrame,
                     dim_clients: DataFrame, dim_calendar: DataFrame) -> DataFrame:
    """Per (fact, key column): fact rows whose key is missing from its dimension."""
    def check(fact: DataFrame, fato: str, chave: str, dim: DataFrame, dim_key: str,
              measure: str | None) -> DataFrame:
        keys = dim.select(F.col(dim_key).alias("_k")).distinct().withColumn("_found", F.lit(True))
        per_key = fact.groupBy(chave).agg(
            F.count(F.lit(1)).alias("n"), (F.sum(measure) if measure else F.lit(None)).cast("long").alias("q"))
        rows = lookup_join(per_key, keys, chave, "_k", ["_found"])
        orphan = F.col("_found").isNull()
        qty = F.sum(F.when(orphan, F.col("q"))).cast("long")
        return rows.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("linhas"),
            F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).alias("orfas"),
            qty.alias("sinistros_orfaos"),
        ).select(F.lit(fato).alias("fato"), F.lit(chave).alias("chave"), "linhas", "orfas",
                 F.when(F.col("orfas") > 0, F.col("sinistros_orfaos"))
                 .otherwise(F.lit(0) if measure else F.lit(None)).cast("long").alias("sinistros_orfaos"))
    return _union([
        check(fact_claims, "fato_sinistros", "sk_carro", dim_cars, "id_carro", "qtde_sinistros"),
        check(fact_claims, "fato_sinistros", "sk_cliente", dim_clients, "id_cliente", "qtde_sinistros"),
        check(fact_claims, "fato_sinistros", "sk_data", dim_calendar, "id_calendario", "qtde_sinistros"),
        check(fact_policies, "fato_apolices", "sk_carro", dim_cars, "id_carro", None),
        check(fact_policies, "fato_apolices", "sk_cliente", dim_clients, "id_cliente", None),
    ])


def date_check(columns: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Per (table, column): present date texts, invalid ones among them, and nulls or NA tokens.

    One aggregate per table covers all of its date columns in a single scan.
    """
    frames = []
    for table, (df, cols) in columns.items():
        aggs = []
        for i, c in enumerate(cols):
            text = na_to_null(F.col(c))
            aggs += [F.count(text).alias(f"v{i}"),
                     F.count(F.when(invalid_date(F.col(c)), 1)).alias(f"i{i}"),
                     F.count(F.when(text.isNull(), 1)).alias(f"n{i}")]
        row = F.array(*[F.struct(F.lit(c).alias("coluna"), F.col(f"v{i}").alias("valores"),
                                 F.col(f"i{i}").alias("invalidos"), F.col(f"n{i}").alias("nulos"))
                        for i, c in enumerate(cols)])
        frames.append(df.agg(*aggs).select(F.inline(row)).select(
            F.lit(table).alias("tabela"), "coluna", "valores", "invalidos", "nulos"))
    return _union(frames)
