"""Cleans a document corpus and encodes what is left.

Stages run in order; each gets the documents that its predecessor kept, and
writes its own before the next one starts, so a lost run resumes from a table.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resaleflow.llm import byte_bpe, decontaminate, quality_model, secret_scan, simhash
from resaleflow.llm.queries import LEAST_QUALITY, MAX_BITS, SHINGLE_WORDS, table
from resaleflow.session import run_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality model rejects."""
    score = quality_model.scorer(quality_model.train(docs, table(spark, sf_dir, "labels")))
    return docs.filter(score("text") >= LEAST_QUALITY)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate group."""
    return simhash.keep_one_of_each_group(docs, SHINGLE_WORDS, MAX_BITS).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return decontaminate.without_leaks(docs, table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets in the texts and counts the characters anew."""
    name = "_".join(["secrets", *docs.columns])  # a name that no column has
    found = docs.withColumn(name, secret_scan.secrets()("text"))
    clean = found.withColumn("text", secret_scan.redact(F.col("text"), F.col(name)))
    changed = F.size(name) > 0
    return clean.withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, and whether they decode to its text."""
    ranks = byte_bpe.read_ranks()
    encoded = docs.select("doc_id", "text", byte_bpe.encoder(spark, ranks)("text").alias("ids"))
    original = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return encoded.select("doc_id", "ids", F.size("ids").alias("n_tokens"), (byte_bpe.decoder(spark, ranks)("ids") == original).alias("restored"))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table; each stage's table stays in
    the run's folder."""
    folder = run_folder(spark, "corpus")
    docs = table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}-{name}")
        docs = spark.read.parquet(f"{folder}/{number}-{name}")
    return docs
