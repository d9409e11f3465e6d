"""Training shards in a random order, by a two-pass external shuffle.

The first pass scatters the rows over buckets by a seeded hash. Each bucket
fits into a task's memory, so the second pass shuffles it whole (Spark's
``shuffle`` is a Fisher-Yates shuffle) and writes it as a file of its own. The
files in the order of their buckets are the shuffled table. Shards are equal
runs of that order and are cut when read, so another number of shards needs no
new files. Only Spark expressions, a shuffle and aggregates are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def write_shuffled(rows: DataFrame, folder: str, size_col: str = "text", bucket_bytes: int = 24 << 20, seed: int = 1) -> None:
    """Writes every row, in random order, below the new folder ``folder``.

    ``rows`` is a stored table. The hash covers a row's place in it besides
    the seed, so that repeated rows and ids are spread like others. Buckets
    hold about ``bucket_bytes`` bytes of the string column ``size_col``, or one
    larger row. Null and empty strings are kept as they are, and so are columns
    of any name; an empty table gives an empty folder of shards.
    """
    total = rows.agg(F.sum(F.coalesce(F.octet_length(size_col), F.lit(0)) + 200)).first()[0] or 0
    buckets = max(1, -(-total // bucket_bytes))
    place = F.xxhash64(F.lit(seed), F.monotonically_increasing_id())
    scattered = rows.select(F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("record"), F.pmod(place, F.lit(buckets)).cast("int").alias("bucket"))
    whole = scattered.repartitionById(buckets, "bucket").groupBy("bucket").agg(F.collect_list("record").alias("records"))
    shuffled = whole.select("bucket", F.posexplode(F.shuffle("records", seed)).alias("place", "record"))
    shuffled.write.parquet(f"{folder}/rows")
    # One row for each bucket, which stands for megabytes of text.
    sizes = rows.sparkSession.read.parquet(f"{folder}/rows").groupBy("bucket").agg(F.count("*").alias("n"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    starts = sizes.select("bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"), F.sum("n").over(everything).alias("total"))
    starts.write.parquet(f"{folder}/starts")


def read_shards(spark: SparkSession, folder: str, shards: int) -> DataFrame:
    """``shard`` (from 0), ``slot`` (the row's place in its shard, from 0 and
    without gaps) and ``record``, the row as it was written. The numbers of
    rows in any two shards differ by one at most."""
    rows = spark.read.parquet(f"{folder}/rows")
    # The stored table tells Spark its size, by which Spark decides on a broadcast.
    starts = spark.read.parquet(f"{folder}/starts")
    at = F.col("start") + F.col("place")
    placed = rows.join(starts, "bucket").withColumns({"at": at, "shard": F.expr(f"(start + place) * {shards} div total").cast("int")})
    first = F.expr(f"(shard * total + {shards - 1}) div {shards}")
    return placed.select("shard", (F.col("at") - first).alias("slot"), "record")
