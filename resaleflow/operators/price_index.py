"""A price index that holds the mix of goods sold constant.

The index is the time effect of a least-squares fit of the logarithm of price
on size and one effect for each level of every factor. Spark reduces the rows
to the normal equations: sums for each pair of levels. Their number follows
from the levels, not from the rows, so the driver can solve them.
"""

from __future__ import annotations

import math
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sizes are measured from this value, which leaves the fit as it is and keeps
# the sums of squares small.
TYPICAL_SIZE = 100.0
# Directions in which the normal equations are this flat, compared with the
# steepest one, are those that the data leave undetermined.
FLAT = 1e-11


def level_sums(df: DataFrame, factors: list[str], price: str, size: str) -> DataFrame:
    """For each pair of factor levels that occur together (a level also pairs
    with itself): rows and the sums of size, size squared, log price and size
    times log price."""
    s, y = F.col(size) - TYPICAL_SIZE, F.log(price)
    sums = {"n": F.lit(1), "s": s, "ss": s * s, "y": y, "sy": s * y}
    cells = df.groupBy(*[F.col(f).cast("string").alias(f) for f in factors]).agg(
        *[F.sum(v).alias(f"_{name}") for name, v in sums.items()])
    pairs = F.array(*[
        F.struct(F.lit(a).alias("a"), F.col(a).alias("level_a"), F.lit(b).alias("b"), F.col(b).alias("level_b"))
        for a, b in combinations_with_replacement(factors, 2)
    ])
    return (cells.withColumn("_pair", F.explode(pairs)).groupBy("_pair.a", "_pair.level_a", "_pair.b", "_pair.level_b")
            .agg(*[F.sum(f"_{name}").alias(name) for name in sums]))


def mix_adjusted_index(df: DataFrame, time: str, factors: list[str], price: str, size: str) -> DataFrame:
    """Rows and index of each ``time``; the earliest has 100. The index is null
    where the data do not link a time with the earliest one. Factors must be
    free of nulls, prices positive."""
    sums = level_sums(df, [time, *factors], price, size).collect()
    own = {(r["a"], r["level_a"]): r for r in sums if r["a"] == r["b"] and r["level_a"] == r["level_b"]}
    place = {level: i for i, level in enumerate(sorted(own))}
    times = sorted(level for level in own if level[0] == time)
    schema = f"{time} {df.schema[time].dataType.simpleString()}, rows bigint, price_index double"
    if not times:
        return df.sparkSession.createDataFrame([], schema)

    last = len(place)
    normal, right = np.zeros((last + 1, last + 1)), np.zeros(last + 1)
    for r in sums:
        i, j = place[r["a"], r["level_a"]], place[r["b"], r["level_b"]]
        normal[i, j] = normal[j, i] = r["n"]
    total = {name: math.fsum(own[t][name] for t in times) for name in ("n", "s", "ss", "y", "sy")}
    mean = total["y"] / total["n"]
    for level, i in place.items():
        normal[i, last] = normal[last, i] = own[level]["s"]
        right[i] = own[level]["y"] - mean * own[level]["n"]
    normal[last, last], right[last] = total["ss"], total["sy"] - mean * total["s"]

    scale = np.sqrt(np.diag(normal))
    scale[scale == 0] = 1.0
    steepness, directions = np.linalg.eigh(normal / np.outer(scale, scale))
    known = steepness > FLAT * steepness[-1]
    effects = directions[:, known] @ ((directions[:, known].T @ (right / scale)) / steepness[known]) / scale
    rows = []
    for t in times:
        difference = np.zeros(last + 1)
        difference[place[t]] += 1
        difference[place[times[0]]] -= 1
        open_part = np.linalg.norm(directions[:, ~known].T @ (difference / scale))
        fixed = open_part <= 1e-6 * np.linalg.norm(difference / scale)
        index = 100.0 * math.exp(float(difference @ effects)) if fixed else None
        rows.append((t[1], int(own[t]["n"]), index))
    found = df.sparkSession.createDataFrame(rows, f"{time} string, rows bigint, price_index double")
    return found.withColumn(time, F.col(time).cast(df.schema[time].dataType))
