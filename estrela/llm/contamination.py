"""Benchmark passages in training documents, found through a positional inverted index.

The index holds, for a term, every place where it stands in a document and the
terms around that place.  It is only needed for the terms a search starts from:
every window of a benchmark item is looked up by its rarest term, so frequent
words have no postings.  Where the term is found, the terms on both sides are
held against those of the item, which gives exact phrases; places that share
many of the terms around them without being a phrase are near matches.  Near
matches are sought from further rare terms too, as the rarest may be reworded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estrela.llm.rows import keyed_rows, row_key, with_library
from estrela.llm.terms import document_counts, hash_terms, passes, term_filter, terms_of
from estrela.session import cut_lineage

WINDOW = 13


def item_terms(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``item`` (row number), ``item_id`` and ``terms`` (array of string) of every item with terms, stored once."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [[term.decode("utf-8", "replace") for term in terms_of(t)] for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(terms, pa.list_(pa.string()))], ["item_id", "terms"])

    source = items.select(F.col(id_col).alias("item_id"), text_col)
    kind = source.schema[0].dataType.simpleString()
    return cut_lineage(with_library(source).mapInArrow(split, f"item_id {kind}, terms array<string>").where(
        "size(terms) > 0").withColumn("item", F.monotonically_increasing_id()), "items")


def search_terms(items: DataFrame, counts: DataFrame, window: int = WINDOW, seeds: int = 1) -> DataFrame:
    """The places of ``items`` to search from: in every window, those of its ``seeds`` rarest terms.

    Returns ``term``, ``item``, ``item_id``, ``place``, ``n_terms`` and the terms
    before (nearest first) and after the place, ``window - 1`` at most.
    """
    placed = items.select("item", F.size("terms").alias("n_terms"), F.posexplode("terms").alias("place", "word")).select(
        "item", "n_terms", "place", F.xxhash64("word").alias("term"))
    ahead = Window.partitionBy("item").orderBy("place").rowsBetween(0, window - 1)
    rarest = placed.join(counts, "term", "left").select(
        "item", "n_terms", "place", F.slice(F.sort_array(F.collect_list(
            F.struct(F.coalesce("documents", F.lit(0)).alias("documents"), "place", "term")).over(ahead)), 1, seeds)
        .alias("rarest")).where((F.col("place") == 0) | (F.col("place") <= F.col("n_terms") - window))
    starts = rarest.select("item", "n_terms", F.explode("rarest").alias("rarest")).select(
        "item", "n_terms", "rarest.place", "rarest.term").distinct()
    before = F.slice("terms", F.greatest(F.col("place") - (window - 2), F.lit(1)), F.least("place", F.lit(window - 1)))
    after = F.slice("terms", F.col("place") + 2, F.lit(window - 1))
    return starts.join(items, "item").select(
        "term", "item", "item_id", "place", "n_terms", F.reverse(before).alias("before"), after.alias("after"))


def build_index(docs: DataFrame, starts: DataFrame, window: int = WINDOW,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One stored row per row of ``docs``: ``number``, ``id_col``, ``text_hash``, ``n_words`` and its ``postings``.

    A posting has a ``term`` of ``starts``, its ``place`` in the text and the
    terms before (nearest first) and after it.
    """
    wanted = term_filter(starts)
    around = window - 1
    posting = pa.struct([("term", pa.int64()), ("place", pa.int32()),
                         ("before", pa.list_(pa.string())), ("after", pa.list_(pa.string()))])

    def post(text: str | None) -> tuple[int, list[dict]]:
        terms = terms_of(text)
        distinct = list(set(terms))
        hashes = hash_terms(distinct)
        found = {distinct[i]: int(hashes[i]) for i in np.flatnonzero(passes(wanted.value, hashes))}
        def words(part: list[bytes]) -> list[str]:
            return [term.decode("utf-8", "replace") for term in part]
        return len(terms), [
            {"term": found[term], "place": i, "before": words(terms[max(0, i - around):i][::-1]),
             "after": words(terms[i + 1:i + 1 + around])}
            for i, term in enumerate(terms) if term in found] if found else []

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, batch.num_rows, 500):
                rows = batch.slice(part, 500)
                sizes, postings = zip(*map(post, rows.column(2).to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), rows.column(1), pa.array(sizes, pa.int64()), pa.array(postings, pa.list_(posting))],
                    [id_col, "text_hash", "n_words", "postings"])

    source = docs.select(id_col, F.xxhash64(text_col).alias("text_hash"), text_col)
    kind = source.schema[0].dataType.simpleString()
    return cut_lineage(with_library(source).mapInArrow(
        index, f"`{id_col}` {kind}, text_hash long, n_words long, postings array<struct<term: long, place: int, "
               "before: array<string>, after: array<string>>>").withColumn(
                   "number", F.monotonically_increasing_id()), "index")


def _equal_terms(left: Column, right: Column) -> Column:
    """How many terms two arrays have in common from their start on."""
    same = F.zip_with(left, right, lambda a, b: a.eqNullSafe(b))
    end = F.array_position(same, False)
    return F.when(end > 0, end - 1).otherwise(F.size(same)).cast("int")


def find_passages(index: DataFrame, starts: DataFrame, window: int = WINDOW, near_terms: int = 9) -> DataFrame:
    """Where the items stand in the indexed documents: ``number``, ``item``, ``item_id``, ``start``, ``end``, ``kind``.

    ``start`` and ``end`` (inclusive) are places in the document.  A ``phrase``
    has ``window`` terms or more in the item's order, or all terms of a shorter
    item.  A ``near`` match shares at least ``near_terms`` of the different terms
    around the place, in any order.
    """
    postings = index.select("number", F.inline("postings").alias("term", "at", "doc_before", "doc_after"))
    met = postings.join(starts, "term").select(
        "number", "item", "item_id", "at", "place", "n_terms",
        _equal_terms(F.col("doc_before"), F.col("before")).alias("left"),
        _equal_terms(F.col("doc_after"), F.col("after")).alias("right"),
        F.size(F.array_intersect(F.concat("doc_before", "doc_after"), F.concat("before", "after"))).alias("shared"))
    phrase = F.col("left") + F.col("right") + 1 >= F.least(F.lit(window), F.col("n_terms"))
    return met.select("number", "item", "item_id", (F.col("at") - F.col("left")).alias("start"),
                      (F.col("at") + F.col("right")).alias("end"),
                      F.when(phrase, "phrase").when(F.col("shared") + 1 >= near_terms, "near").alias("kind")
                      ).where("kind is not null").distinct()


def contaminated_documents(docs: DataFrame, items: DataFrame, window: int = WINDOW, min_percent: int = 5,
                           id_col: str = "doc_id", text_col: str = "text", seeds: int = 2) -> DataFrame:
    """What share of every document consists of benchmark passages, one row per row of ``docs``.

    Returns ``id_col``, ``text_hash``, ``n_words``, ``n_hit`` (words inside exact
    passages), ``item_ids`` (distinct, sorted as strings; an item without an id
    is not named), ``near_ids`` (items of which only a reworded passage was found)
    and ``contaminated``: at least ``min_percent`` of the words are hit.  Null and
    empty texts have no words and aren't contaminated.  Near matches are sought
    from the ``seeds`` rarest terms of each window; exact ones need only one.
    """
    benchmark = item_terms(items, text_col=text_col)
    wanted = term_filter(benchmark.select(F.explode("terms").alias("word")).select(F.xxhash64("word").alias("term")))
    starts = cut_lineage(search_terms(benchmark, document_counts(docs, wanted, text_col), window, seeds), "starts")
    index = build_index(docs, starts, window, id_col, text_col)
    exact, item_id = F.col("kind") == "phrase", F.col("item_id").cast("string")
    hits = find_passages(index, starts, window).groupBy("number").agg(
        F.sort_array(F.collect_set(F.when(exact, F.struct("start", "end")))).alias("spans"),
        F.sort_array(F.collect_set(F.when(exact, item_id))).alias("item_ids"),
        F.sort_array(F.collect_set(F.when(~exact, item_id))).alias("near_ids"))
    covered = F.aggregate(
        "spans", F.struct(F.lit(-1).alias("end"), F.lit(0).cast("long").alias("words")),
        lambda done, span: F.struct(
            F.greatest(done["end"], span["end"]).alias("end"),
            (done["words"] + F.greatest(span["end"] - F.greatest(span["start"] - 1, done["end"]), F.lit(0))).alias("words")),
        lambda done: done["words"])
    hits = cut_lineage(hits.select("number", covered.alias("n_hit"), "item_ids",
                                   F.array_except("near_ids", "item_ids").alias("near_ids")), "hits")
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return index.select("number", id_col, "text_hash", "n_words").join(hits, "number", "left").select(
        id_col, "text_hash", "n_words", n_hit.alias("n_hit"),
        *[F.coalesce(ids, F.array().cast("array<string>")).alias(ids) for ids in ("item_ids", "near_ids")],
        ((n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))).alias("contaminated"))


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW, min_percent: int = 5,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that ``contaminated_documents`` names."""
    found = contaminated_documents(docs, items, window, min_percent, id_col, text_col, seeds=1)
    dropped = cut_lineage(found.where("contaminated").select(
        row_key(id_col, "text_hash").alias("row_key")).distinct(), "contaminated")
    return keyed_rows(docs, id_col, text_col).join(dropped, "row_key", "left_anti").select("row.*")
