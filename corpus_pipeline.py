"""From raw documents to tokens for training: clean, deduplicate, decontaminate, redact, encode.

Each stage takes the documents that the one before it kept, as a table read from Parquet, and works on all of
them. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.llm import bpe, contamination, quality_model, secret_scan, similar_texts
from loadcast.session import checkpoint_root


def _recounted(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, with the length of a text that a stage may have changed."""
    return docs.select(*[F.length("text").cast("long").alias(c) if c == "n_chars" else F.col(c) for c in columns])


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that read like the trusted text of their language; rows without an id stay."""
    judged = quality_model.classify_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.join(judged.where("NOT accepted").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the least id of each group of similar ones.

    Rows that share an id are one document and stay together; rows without an id stay.
    """
    later = similar_texts.join_similar(docs).where("class_id <> doc_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark passages; those that mostly consist of such passages go."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return _recounted(contamination.decontaminate(docs, benchmark), docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a placeholder in place of each credential."""
    return _recounted(secret_scan.find_secrets(docs, redact="[SECRET]"), docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and whether decoding them gives its text back."""
    tokenizer = bpe.read_tokenizer()
    digest = F.xxhash64(F.coalesce("text", F.lit("")))
    encoded = bpe.encode_texts(docs.withColumn("_digest", digest), tokenizer)
    decoded = bpe.decode_ids(encoded, tokenizer).withColumn("round_trip", digest == F.col("_digest"))
    return decoded.withColumn("n_tokens", F.size("ids")).drop("_digest", "text")


STAGES = [
    ("quality classifier", drop_low_quality),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmarks),
    ("secret scan", redact_secrets),
    ("BPE encoding and decoding", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each writes its table below the checkpoint folder, in a folder of this run."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
