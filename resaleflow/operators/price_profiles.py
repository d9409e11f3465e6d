"""Mergeable price profiles: stored once for each period and group, then put
together for any longer period without reading the sales again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accuracy of the stored sketches: ranks to well under 1 % of the rows, numbers
# of different values to about 1 %.
QUANTILE_SIZE, DISTINCT_BITS = 1024, 14


def price_profiles(sales: DataFrame, keys: list[str], price: str, thing: Column) -> DataFrame:
    """For each group the number of its ``sales``, their ``total`` price, a
    quantile sketch of prices and a sketch of the different ``thing`` values.
    Sales without a price are left out."""
    priced = sales.where(F.col(price).isNotNull())
    return priced.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("sales"), F.sum(F.col(price).cast("decimal(28,6)")).alias("total"),
        F.kll_sketch_agg_double(F.col(price).cast("double"), QUANTILE_SIZE).alias("prices"), F.hll_sketch_agg(thing, DISTINCT_BITS).alias("things"))


def merged_profiles(profiles: DataFrame, keys: list[str]) -> DataFrame:
    """``sales``, ``price_mean``, ``price_p25``, ``price_p50``, ``price_p75`` and
    the approximate number of different ``things`` of each group's profiles."""
    merged = profiles.groupBy(*keys).agg(
        F.sum("sales").alias("sales"), F.sum("total").alias("total"), F.kll_merge_agg_double("prices").alias("prices"), F.hll_union_agg("things").alias("things"))
    quantiles = [F.kll_sketch_get_quantile_double("prices", F.lit(q / 100)).alias(f"price_p{q}") for q in (25, 50, 75)]
    mean = F.col("total").cast("double") / F.col("sales")
    return merged.select(*keys, "sales", mean.alias("price_mean"), *quantiles, F.hll_sketch_estimate("things").alias("things"))
