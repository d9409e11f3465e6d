"""Grouped price statistics and price anomalies.

Statistics are computed in one pass over all rows, including the ones about
to be rejected, and joined back by group key. With a sample deviation the
absolute z-score of any row is below (n - 1) / sqrt(n), so a group needs at
least 11 rows before the z test can flag anything.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resaleflow.operators.rules import Split, split_on

STAT_COLUMNS = ["price_mean", "price_std", "price_zscore"]


def group_price_stats(df: DataFrame, keys: list[str], price: str = "resale_price") -> DataFrame:
    """Row count, mean and sample deviation of price per group; rows with a
    null key form no group and null prices are ignored."""
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    return (
        df.where(not_null)
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg(price).alias("price_mean"),
            F.stddev_samp(price).alias("price_std"),
        )
    )


def price_zscores(
    df: DataFrame,
    keys: list[str],
    price: str = "resale_price",
    z_limit: float = 3.0,
    price_floor: float = 10000.0,
    stats_bounded: bool = False,
    materialize: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Each row with its group's mean and deviation, its z-score and whether
    it is anomalous: |z| above ``z_limit`` or price at most ``price_floor``.

    The statistics table has one row per group. ``stats_bounded`` says the
    caller has proven the number of groups small (the keys were validated
    against finite lists), so it is broadcast outright; otherwise adaptive
    execution measures it at run time and broadcasts it only if it is small.
    ``materialize`` may store the statistics, so that every reader of the
    result uses the same ones.
    """
    stats = group_price_stats(df, keys, price).drop("rows")
    if materialize is not None:
        stats = materialize(stats)
    if stats_bounded:
        stats = F.broadcast(stats)
    joined = df.join(stats, on=keys, how="left").select(*df.columns, "price_mean", "price_std")
    z = F.try_divide(F.col(price) - F.col("price_mean"), F.nullif(F.col("price_std"), F.lit(0.0)))
    flag = F.coalesce(F.abs(z) > z_limit, F.lit(False)) | F.coalesce(F.col(price) <= price_floor, F.lit(False))
    return joined.withColumn("price_zscore", z).withColumn("is_anomalous", flag)


def price_anomalies(
    df: DataFrame,
    keys: list[str],
    price: str = "resale_price",
    reason: str = "anomalous_price",
    stats_bounded: bool = False,
    **limits,
) -> Split:
    """Split rows into normal prices and anomalies; a null z alone passes."""
    scored = price_zscores(df, keys, price, stats_bounded=stats_bounded, **limits)
    split = split_on(scored, F.col("is_anomalous"), reason)
    drop = STAT_COLUMNS + ["is_anomalous"]
    return Split(split.passed.drop(*drop), split.failed.drop(*drop))
