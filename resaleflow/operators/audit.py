"""Checks over finished outputs: identifier format, lengths, uniqueness,
absent columns, reconciled counts and an inventory of written tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_true(cond: Column) -> Column:
    """True when ``cond`` holds for every row where it is not null; true
    over no rows."""
    return F.coalesce(F.bool_and(cond), F.lit(True))


def format_check(transformed: DataFrame, hashed: DataFrame,
                 ident: str = "resale_identifier", hashed_col: str = "resale_identifier_hashed",
                 prefix: str = "S", digest_length: int = 64) -> DataFrame:
    hash_ok = hashed.agg(all_true(F.length(hashed_col) == digest_length)).scalar()
    return transformed.agg(all_true(F.col(ident).startswith(prefix)).alias("all_start_with_s")).select(
        "all_start_with_s", hash_ok.alias("all_hash_64")
    )


def length_distribution(df: DataFrame, column: str, label: str) -> DataFrame:
    """Rows per text length among the column's non-null values."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.length(column).cast("int").alias("length"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
        .select(F.lit(label).alias("output"), "length", "rows")
    )


def uniqueness(df: DataFrame, column: str, label: str) -> DataFrame:
    """Row count, exact distinct non-null count and whether they match."""
    return df.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct(column).cast("bigint").alias("distinct_values"),
    ).select(F.lit(label).alias("output"), "rows", "distinct_values",
             (F.col("rows") == F.col("distinct_values")).alias("all_unique"))


def columns_present(df: DataFrame, names: dict[str, str]) -> DataFrame:
    """One row of flags: for each output name, whether ``df`` has the column,
    from its schema alone."""
    return df.sparkSession.range(1).select(
        *[F.lit(col in df.columns).alias(out) for out, col in names.items()]
    )


def stack_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
