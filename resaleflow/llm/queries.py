"""Named jobs over the stored tables ``documents``, ``benchmark``, ``labels``,
``pages`` and ``embeddings``. Each takes a session and the folder of the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resaleflow.llm import byte_bpe, collocations, decontaminate, hard_negatives, quality_model, quality_rules, secret_scan, sharding, simhash, toxicity, warc_bundles
from resaleflow.llm.labelled import held_out
from resaleflow.session import run_folder

URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
SHINGLE_WORDS, MAX_BITS = 3, 2
LEAST_QUALITY, LEAST_TOXICITY = 0.7, 0.3


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item."""
    return decontaminate.leaked_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, by kind and place."""
    return secret_scan.secret_digests(table(spark, folder, "documents"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to WARC bundles, and what the bundles say when read."""
    archives = run_folder(spark, "warc")
    index = warc_bundles.write_bundles(table(spark, folder, "pages"), archives)
    return warc_bundles.read_records(index, archives, with_payload=False)


def token_digests(docs: DataFrame) -> DataFrame:
    """Number and digest of each document's tokens, and the digest of the
    bytes that they decode to."""
    spark, ranks = docs.sparkSession, byte_bpe.read_ranks()
    encoded = docs.select("doc_id", byte_bpe.encoder(spark, ranks)("text").alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decoder(spark, ranks)("ids"), 256).alias("decoded_sha256"),
    )


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again."""
    return token_digests(table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and the near-duplicate group of every document."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), SHINGLE_WORDS, MAX_BITS)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The learned quality of every document."""
    docs = table(spark, folder, "documents")
    score = quality_model.scorer(quality_model.train(docs, table(spark, folder, "labels")))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_QUALITY).cast("int"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, broken rules and verdict for every document."""
    return quality_rules.judge_documents(table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, with the labelled examples nearest to it."""
    docs = table(spark, folder, "documents")
    judge = toxicity.scorer(spark, toxicity.train(docs, table(spark, folder, "labels")))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), judge("text").alias("found"))
    return scored.select("doc_id", "held_out", "found.score", (F.col("found.score") >= LEAST_TOXICITY).cast("int").alias("predicted"), "found.evidence")


def phrase_table(spark: SparkSession, folder: str) -> DataFrame:
    """The words that belong together most in each language of the documents."""
    return collocations.best_of_each_language(collocations.collocations(table(spark, folder, "documents")), 2000)


def contrast_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth vector, near vectors of its own label and the ones of
    other labels that come close to them. Every seventh vector counts under the
    next label, as mislabelled data would; components are taken in 256ths."""
    rows = table(spark, folder, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    steps = F.when(finite, F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))))
    vectors = rows.select("vec_id", label.alias("label"), steps.alias("vector"))
    return hard_negatives.mine(vectors, vectors.filter("vec_id % 50 = 0"))


def training_shards(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """All documents shuffled into shards of equal numbers of rows, and where
    each one lies. Another number of shards cuts the order anew, so no row has
    a place that would stay."""
    target = run_folder(spark, "shards")
    sharding.write_shuffled(table(spark, folder, "documents"), target)
    text = F.coalesce("record.text", F.lit(""))
    return sharding.read_shards(spark, target, shards).select(
        "record.doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
