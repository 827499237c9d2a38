"""Client registrations that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estrela.functions.text import clean_name, id_to_text, na_to_null
from estrela.operators.components import component_roots
from estrela.session import cut_lineage


def _evidence(registrations: DataFrame, covers: DataFrame) -> DataFrame:
    """``id_cadastro`` with everything that only registrations of one person share."""
    digits = F.regexp_replace(na_to_null(id_to_text(F.col("CPF"))), "[^0-9]", "")
    # Folding has no capital for the sharp s, so both of its forms are read as the small one.
    name = clean_name(F.replace(F.col("Nome"), F.lit("ẞ"), F.lit("ß")))
    by_tax_id = registrations.select("id_cadastro", digits.alias("value"), F.lit(None).cast("long").alias("car"))
    names = registrations.select("id_cadastro", name.alias("value")).where("value <> ''").distinct()
    cars = covers.select("id_cadastro", F.col("Carro_CodCarro").alias("car")).where("car is not null").distinct()
    return by_tax_id.where("value <> ''").unionByName(names.join(cars, "id_cadastro")).distinct()


def same_people(registrations: DataFrame, covers: DataFrame) -> DataFrame:
    """Which person each registration belongs to.

    ``registrations`` has ``id_cadastro`` (long), ``Nome`` and ``CPF``, any number
    of rows each; ``covers`` has ``id_cadastro`` and ``Carro_CodCarro``.  Two
    registrations are one person's if they share a tax id, by its digits, or a
    folded name and an insured car, also through others.  Missing values
    match nothing.  Returns ``id_cadastro``, ``id_pessoa`` (the person's smallest
    registration) and ``cadastros`` (the person's registrations).

    Each registration is linked to the smallest one with the same evidence, so
    a value that very many share costs a link for each and no pairs.
    """
    evidence = cut_lineage(_evidence(registrations, covers), "evidence")
    smallest = evidence.groupBy("value", "car").agg(F.min("id_cadastro").alias("b"), F.max("id_cadastro").alias("last")).where("b < last")
    shared = (F.col("e.value") == F.col("s.value")) & F.col("e.car").eqNullSafe(F.col("s.car"))
    links = evidence.alias("e").join(smallest.alias("s"), shared).select(F.col("e.id_cadastro").alias("a"), "s.b")
    roots = component_roots(links)
    people = roots.groupBy("root").agg(F.min("node").alias("id_pessoa"), F.count(F.lit(1)).alias("cadastros"))
    linked = roots.join(people, "root").select(F.col("node").alias("id_cadastro"), "id_pessoa", "cadastros")
    return registrations.select("id_cadastro").distinct().join(linked, "id_cadastro", "left").select(
        "id_cadastro", F.coalesce("id_pessoa", "id_cadastro").alias("id_pessoa"),
        F.coalesce("cadastros", F.lit(1)).cast("long").alias("cadastros"))
