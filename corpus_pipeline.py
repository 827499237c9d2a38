"""From raw documents to token ids: the stages of a training corpus.

Each stage takes the documents that the one before it kept, and its result is
written before the next one reads it, so a lost executor costs one stage at
most.  ``run`` applies all stages to the documents of a folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estrela.llm import bpe, contamination, personal_data, quality, simhash
from estrela.llm.queries import MAX_DISTANCE, RANK_FILE, SHINGLE_WORDS, tokenizer_file
from estrela.session import checkpoint_dir


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, judged against the folder's labelled documents."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return quality.good_documents(docs, quality.bucket_ratios(docs, quality.trusted_ids(labels)))


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs, SHINGLE_WORDS, MAX_DISTANCE)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't consist of the folder's benchmark passages to a twentieth or more."""
    return contamination.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def remove_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, their texts without personal data and what gives it away."""
    return personal_data.redact_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with a digest of the bytes that they decode to."""
    encoded = bpe.encode_texts(docs, tokenizer_file(RANK_FILE), decode=True)
    return encoded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_distinct),
    ("benchmark decontamination", keep_uncontaminated),
    ("personal data", remove_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The token ids of the documents that all stages keep."""
    root = f"{checkpoint_dir(spark)}/estrela-corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
