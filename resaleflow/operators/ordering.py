"""Ordered output helpers: numbering rows in a global order and head/tail
previews, without funnelling the table through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# monotonically_increasing_id puts the partition index above bit 33.
_ROW_BITS = 33


def number_rows(df: DataFrame, order: list[Column], position: str = "position",
                partitions: int | None = None) -> DataFrame:
    """Add the 1-based place of each row in ``order``.

    The rows are range-partitioned on the order and sorted within each
    partition; each row's place is its partition's offset plus its index
    inside the partition. The partitioned table is checkpointed to the
    shared checkpoint folder first, so the partition sizes used for the
    offsets are those of the very rows being numbered. The offset table
    has one row per partition, a bound fixed by ``partitions``, so it is
    broadcast.
    """
    spark = df.sparkSession
    from resaleflow.session import checkpoint_root

    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .select("*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid"))
        .checkpoint(eager=True)
    )
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _ROW_BITS)
    return (
        ranged.join(F.broadcast(offsets), "_pid")
        .withColumn(position, (F.col("_offset") + local + 1).cast("bigint"))
        .drop("_pid", "_mid", "_offset")
    )


def head_tail(df: DataFrame, order: list[Column], reverse: list[Column], n: int = 5,
              part: str = "part", position: str = "position") -> DataFrame:
    """First and last ``n`` rows in a total ``order`` with their places in
    the whole order. ``reverse`` is the same order reversed. Each end is a
    distributed top-n; the row count comes from a scalar subquery."""
    total = df.select(F.count(F.lit(1))).scalar()
    head = (df.orderBy(*order).limit(n)
            .withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
            .withColumn(part, F.lit("head")))
    tail = (df.orderBy(*reverse).limit(n)
            .withColumn(position, (total - F.row_number().over(Window.orderBy(*reverse)) + 1).cast("bigint"))
            .withColumn(part, F.lit("tail")))
    cols = df.columns + [part, position]
    return head.select(*cols).unionByName(tail.select(*cols))
