"""The operators applied to the tables of a folder, each to its whole table."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estrela.llm import alignment, bpe, contamination, licenses, personal_data, quality, set_join, sharding, simhash
from estrela.llm import token_counts, url_filter, vector_codes, warc
from estrela.session import checkpoint_dir

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SHARDS = 8
RANK_FILE = "byte_bpe_50k.tiktoken"
VOCABULARY_FILE = "piece_bpe_32k.model"
TOKENIZER_FILE = "byte_bpe_50k.json"
SITE_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the smallest id of its group of near duplicates."""
    groups = simhash.near_duplicates(_table(spark, folder, "documents"), SHINGLE_WORDS, MAX_DISTANCE)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Characters and unigram tokens of every document."""
    vocabulary = token_counts.read_vocabulary(tokenizer_file(VOCABULARY_FILE))
    return token_counts.count_tokens(_table(spark, folder, "documents"), vocabulary)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    ratios = quality.bucket_ratios(docs, quality.trusted_ids(labels))
    return quality.judge_documents(docs, ratios).select(
        "row.doc_id", *quality.MEASURES, "base_failed", "kept", "ratio")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    return url_filter.judge_urls(_table(spark, folder, "pages"), SITE_RULES)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices in every document."""
    return licenses.scan_licenses(_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's record, after writing all pages to web archives and reading those back."""
    archive = f"{checkpoint_dir(spark)}/estrela-archive-{uuid.uuid4().hex}"
    packages = warc.write_packages(_table(spark, folder, "pages"), archive)
    return warc.read_packages(packages, archive).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document consists of benchmark passages, and of which items."""
    found = contamination.contaminated_documents(
        _table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated", "near_ids")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the bytes they decode to."""
    encoded = bpe.encode_texts(_table(spark, folder, "documents"), tokenizer_file(RANK_FILE), decode=True)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def _written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined, by start and then by kind."""
    order = F.array(*[F.lit(kind) for kind in (*personal_data.KINDS, "generalised", "removed")])
    placed = F.sort_array(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(order, s["kind"]).alias("order"), s["end"].alias("end"),
        s["kind"].alias("kind"))))
    return F.array_join(F.transform(placed, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind and where all of it stands."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(_written(F.col("spans")), 256).alias("base_sha256"),
                        _written(F.concat("spans", "more")).alias("spans"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document and its place there; shards are nearly equal in bytes."""
    placed = sharding.shard_documents(_table(spark, folder, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer correspond in every document."""
    return alignment.align_tokenizers(
        _table(spark, folder, "documents"), tokenizer_file(TOKENIZER_FILE), tokenizer_file(VOCABULARY_FILE))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of distinct 5-word shingles and the smallest id of its group of similar documents."""
    return set_join.similar_texts(_table(spark, folder, "documents"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's code and error, with a digest of the codebooks that the codes refer to."""
    coded, codebooks = vector_codes.encode_vectors(_table(spark, folder, "embeddings"))
    return coded.select("vec_id", "code", "error", "label_error",
                        F.lit(vector_codes.codebook_digest(codebooks)).alias("codebooks_sha256"))
