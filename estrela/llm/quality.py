"""Quality rules for documents, in Spark's own functions only.

A document is first held against plain rules on its length and repetition.
What passes is judged by hashed n-grams: words and word pairs are hashed into a
fixed number of buckets, whose frequencies in trusted documents and in the whole
corpus form two multinomials.  The log-likelihood ratio of a document under the
two, per n-gram, says how much more it resembles the trusted ones.  Ratios are
whole thousandths, so a score never depends on the order of summation.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 14
TRUSTED_DOCUMENTS = 20_000
THRESHOLD = -0.09  # in nats per n-gram
PRIOR = 10  # n-grams that a bucket is taken to have in trusted documents, as often as in all
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = "#*$%&|<>"
_SPACES = "\t\n\x0b\x0c\r"

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def words_of(text: Column) -> Column:
    """The text's words, which ASCII white space separates."""
    for space in _SPACES:
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def count_symbols(text: Column) -> Column:
    """How many of the text's characters are symbols of markup and tables."""
    rest = text
    for symbol in SYMBOLS:
        rest = F.replace(rest, F.lit(symbol), F.lit(""))
    return F.octet_length(text) - F.octet_length(rest)


def count_repeated_lines(text: Column) -> Column:
    """Lines with a word in them that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return F.size(lines) - F.size(F.array_distinct(lines))


def hashes_of(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def neighbours(left: Column, right: Column, apart: int) -> Column:
    """A hash for each element of ``left`` with the one of ``right`` that stands ``apart`` places on."""
    count = F.greatest(F.size(right) - F.lit(apart), F.lit(0))
    return F.zip_with(F.slice(left, 1, count), F.slice(right, apart + 1, count), lambda a, b: F.xxhash64(a, b))


def bucket_of(gram: Column) -> Column:
    return gram.bitwiseAND(F.lit(BUCKETS - 1))


def _with_grams(docs: DataFrame, text_col: str, measures: dict[str, Column] | None = None) -> DataFrame:
    """Each row of ``docs`` as ``row``, with ``measures`` of its text and the hashes of words and word pairs.

    The measures may use the columns ``text`` (empty for a null) and ``words``.
    Steps that several others use are projections of their own, so Spark works
    them out once.
    """
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows = rows.withColumn("words", words_of(F.col("text"))).select(
        "row", *[value.cast("long").alias(name) for name, value in (measures or {}).items()],
        hashes_of(F.col("words")).alias("singles"))
    return rows.withColumn("pairs", neighbours(F.col("singles"), F.col("singles"), 1))


def _with_repeats(rows: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: words in three-word windows found twice or more, the first one included.

    Only texts in which a window comes back need its places.  Sorted by hash,
    equal windows are neighbours; sorted again by place, each covers three
    words less those under the next one.
    """
    rows = rows.withColumn("windows", neighbours(F.col("pairs"), F.col("singles"), 2))
    windows = F.col("windows")
    placed = F.when(F.size(F.array_distinct(windows)) < F.size(windows), F.sort_array(
        F.transform(windows, lambda window, i: F.struct(window.alias("window"), i.alias("place")))))
    rows = rows.withColumn("placed", placed).drop("windows")
    equal = F.zip_with("placed", F.slice("placed", 2, F.greatest(F.size("placed"), F.lit(1))), lambda a, b: F.when(
        a["window"] == b["window"], F.array(a["place"], b["place"])))
    places = F.sort_array(F.array_distinct(F.flatten(F.filter(equal, lambda pair: pair.isNotNull()))))
    repeated = F.aggregate(
        places, F.struct(F.lit(-3).alias("last"), F.lit(0).alias("words")),
        lambda done, place: F.struct(
            place.alias("last"), (done["words"] + F.least(F.lit(3), place - done["last"])).alias("words")),
        lambda done: done["words"])
    return rows.withColumn("n_repeat_words", F.coalesce(repeated, F.lit(0))).drop("placed")


def trusted_ids(labels: DataFrame, limit: int = TRUSTED_DOCUMENTS) -> DataFrame:
    """Ids of documents labelled good and not toxic: all of them, or the ``limit`` with the smallest hashes.

    The limit bounds what describes the target; the corpus is always counted whole.
    """
    good = labels.where("quality = 1 and coalesce(toxic, 0) = 0 and doc_id is not null").select("doc_id").distinct()
    return good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)


def bucket_ratios(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> list[int]:
    """Per bucket, the log-ratio of its frequency in trusted documents to that in all, in thousandths.

    ``trusted`` holds at most ``TRUSTED_DOCUMENTS`` ids, so it is broadcast; one
    row per bucket comes back.  ``PRIOR`` draws buckets with little evidence to 0,
    so that rare words don't count against a document when few are trusted.
    Without a trusted document all ratios are 0.
    """
    ids = F.broadcast(trusted.select(F.col("doc_id").alias("trusted_id")))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # The outer explode keeps Spark from adding a filter that would work out the n-grams twice.
    grams = _with_grams(texts, "text").select(
        F.col("row.id").alias("id"), F.explode_outer(F.concat("singles", "pairs")).alias("gram"))
    counts = grams.join(ids, F.col("id") == F.col("trusted_id"), "left").select(
        bucket_of(F.col("gram")).alias("bucket"), F.col("trusted_id").isNotNull().cast("long").alias("trusted")
    ).groupBy("bucket").agg(F.sum("trusted").alias("trusted"), F.count(F.lit(1)).alias("all")
                            ).where("bucket is not null").collect()
    all_trusted, total = sum(r["trusted"] for r in counts), sum(r["all"] for r in counts)
    ratios = [0] * BUCKETS
    for row in counts if all_trusted else ():
        expected = row["all"] * all_trusted / total
        ratios[row["bucket"]] = round(1000 * math.log((row["trusted"] + PRIOR) / (expected + PRIOR)))
    return ratios


def judge_documents(docs: DataFrame, ratios: list[int], threshold: float = THRESHOLD,
                    text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` as the struct ``row``, with its measures and verdict.

    Adds ``MEASURES`` (long), ``base_failed`` (too short or too repetitive),
    ``ratio`` (nats per n-gram, 0 without words) and ``kept``.  A null text has
    no words.  Repeated rows stay, and columns of any name may stand in ``row``.
    """
    table = F.from_json(F.lit(json.dumps(ratios)), "array<bigint>")
    grams = F.concat("singles", "pairs")
    total = F.aggregate(grams, F.lit(0).cast("long"), lambda done, gram: done + F.get(table, bucket_of(gram)))
    measures = {
        "n_words": F.size("words"), "word_chars": F.char_length(F.array_join("words", "")),
        "n_symbols": count_symbols(F.col("text")), "n_dup_lines": count_repeated_lines(F.col("text")),
    }
    rows = _with_repeats(_with_grams(docs, text_col, measures)).select(
        "row", *measures, F.col("n_repeat_words").cast("long").alias("n_repeat_words"),
        F.coalesce(total / F.nullif(F.size(grams) * F.lit(1000), F.lit(0)), F.lit(0.0)).alias("ratio"))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return rows.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("ratio") >= threshold))


def good_documents(docs: DataFrame, ratios: list[int], threshold: float = THRESHOLD,
                   text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``judge_documents`` keeps, with their own columns.

    The row number in the condition stops Spark from moving it below the steps
    that work out the verdict, which would repeat them.
    """
    judged = judge_documents(docs, ratios, threshold, text_col).select(
        "row", "kept", F.monotonically_increasing_id().alias("number"))
    return judged.where("kept and number >= 0").select("row.*")
