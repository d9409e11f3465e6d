"""Values judged against the rows of their group that arrived earlier.

Each arrival is first reduced to totals per group, so what earlier arrivals
contribute is summed over a small table, however many rows a group has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SUMS = {"n": F.sum, "total": F.sum, "squares": F.sum, "lowest": F.min, "highest": F.max}


def arrival_totals(rows: DataFrame, keys: list[str], arrival: list[str], value: str) -> DataFrame:
    """Per group and arrival: rows, sum, sum of squares, lowest and highest value."""
    v = F.col(value)
    return rows.groupBy(F.struct(*keys).alias("group"), F.struct(*arrival).alias("arrival")).agg(
        F.count(v).alias("n"), F.sum(v).alias("total"), F.sum(v * v).alias("squares"), F.min(v).alias("lowest"), F.max(v).alias("highest"))


def merged_totals(totals: DataFrame) -> DataFrame:
    """One row of totals per group, of all arrivals together."""
    return totals.groupBy("group").agg(*(merge(name).alias(name) for name, merge in SUMS.items()))


def sample_deviation() -> Column:
    """Of the values that a row of totals stands for; null for fewer than two.
    Equal values give exactly zero, whatever their sums were rounded to."""
    variance = (F.col("squares") - F.col("total") * F.col("total") / F.col("n")) / F.nullif(F.col("n") - 1, F.lit(0))
    spread = F.when(F.col("lowest") == F.col("highest"), 0.0).otherwise(F.sqrt(F.greatest(variance, F.lit(0.0))))
    return F.when(F.col("n") >= 2, spread)


def judge_arrivals(rows: DataFrame, totals: DataFrame, known: DataFrame, keys: list[str], arrival: list[str],
                   value: str, limit: float, floor: float) -> DataFrame:
    """Each row with the number, mean and sample deviation of the values of its
    group in earlier arrivals, and whether its own value is anomalous: further
    than ``limit`` deviations from the mean, or at most ``floor``.

    ``totals`` are the rows' own ``arrival_totals``, ``known`` the
    ``merged_totals`` of all that came before. Arrivals are ordered by the
    columns ``arrival``; rows of one arrival do not affect each other. Nulls in
    keys are equal; a null value is never anomalous and counts nowhere.
    """
    # Known totals have no arrival, and null sorts first.
    earlier = Window.partitionBy("group").orderBy("arrival").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.unionByName(known, allowMissingColumns=True).select(
        "group", "arrival", *(merge(name).over(earlier).alias(name) for name, merge in SUMS.items())).where(F.col("arrival").isNotNull())
    stats = before.select("group", "arrival", F.coalesce("n", F.lit(0)).alias("earlier_rows"),
                          F.try_divide("total", "n").alias("price_mean"), sample_deviation().alias("price_std"))
    found = rows.withColumn("group", F.struct(*keys)).withColumn("arrival", F.struct(*arrival)).join(stats, ["group", "arrival"], "left")
    far = (F.col("price_std") > 0) & (F.abs(F.col(value) - F.col("price_mean")) > limit * F.col("price_std"))
    anomalous = F.coalesce(far, F.lit(False)) | F.coalesce(F.col(value) <= floor, F.lit(False))
    return found.select(*rows.columns, "earlier_rows", "price_mean", "price_std", anomalous.alias("is_anomalous"))
