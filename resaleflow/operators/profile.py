"""Table profiles as DataFrames: shape, nulls, types, duplicates, numeric
summaries, text domains and one long report combining them.

Every profile is an aggregation over the whole table; nothing is collected.
Per-column results are computed in a single pass where Spark allows it and
unpivoted afterwards.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from resaleflow.session import checkpoint_root

FIRST_VALUES = 20


def _rows_of(structs: list[Column]) -> Column:
    return F.explode(F.array(*structs)).alias("x")


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def profile_shape(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.col("rows").cast("bigint"), F.lit(len(df.columns)).cast("int").alias("columns")
    )


def profile_nulls(df: DataFrame) -> DataFrame:
    """Nulls per column, zeros included, from one aggregate."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(df.columns)])
    return counts.select(
        _rows_of([
            F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").cast("bigint").alias("nulls"))
            for i, c in enumerate(df.columns)
        ])
    ).select("x.*")


def profile_types(df: DataFrame) -> DataFrame:
    """Name, simple type name and 1-based place of every column, read from
    the table's schema without a scan."""
    structs = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.lit(i + 1).cast("int").alias("position"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return df.sparkSession.range(1).select(_rows_of(structs)).select("x.*")


def row_hashes(df: DataFrame) -> list[Column]:
    """Two 64-bit hashes of a row's values. Hashing passes over nulls, so their
    places are hashed as well."""
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in df.columns])
    return [F.xxhash64(*df.columns, nulls).alias("_h0"), F.xxhash64(nulls, *df.columns).alias("_h1")]


def profile_duplicates(df: DataFrame) -> DataFrame:
    """Rows, distinct rows (nulls equal) and rows repeating an earlier row.

    Rows are grouped by 128 bits of hashes, so that their text is neither held
    in memory nor moved; identical rows combine map-side.
    """
    grouped = df.select(*row_hashes(df)).groupBy("_h0", "_h1").agg(F.count(F.lit(1)).alias("_n"))
    out = grouped.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    )
    return out.withColumn("duplicate_rows", F.col("rows") - F.col("distinct_rows"))


def _numeric_value(df: DataFrame, c: str) -> Column:
    if isinstance(df.schema[c].dataType, T.DateType):
        return F.unix_date(F.col(c)).cast("double")
    return F.col(c).cast("double")


QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def exact_quartiles(df: DataFrame, columns: list[str]) -> DataFrame:
    """``column_name`` and its exact quartiles, interpolated linearly between
    ranks; columns without values are left out.

    Values are counted, then sorted by range over all tasks. Running totals
    within a range, plus those of the ranges before it, give each value its
    ranks, so no task holds all values of a column.
    """
    checkpoint_root(df.sparkSession)
    cells = df.select(_rows_of([F.struct(F.lit(c).alias("column_name"), _numeric_value(df, c).alias("value")) for c in columns]))
    counted = cells.select("x.*").where("value is not null").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    ranged = counted.repartitionByRange("column_name", "value").withColumn("range", F.spark_partition_id()).checkpoint()
    column = Window.partitionBy("column_name")
    before = F.sum("n").over(column.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    # One row per column and range.
    ranges = ranged.groupBy("column_name", "range").agg(F.sum("n").alias("n")).select(
        "column_name", "range", F.coalesce(before, F.lit(0)).alias("before"), F.sum("n").over(column).alias("total"))
    within = F.sum("n").over(Window.partitionBy("column_name", "range").orderBy("value"))
    ranked = ranged.join(F.broadcast(ranges), ["column_name", "range"]).withColumn("end", F.col("before") + within)

    def value_at(rank: Column) -> Column:
        return F.max(F.when((rank >= F.col("end") - F.col("n")) & (rank < F.col("end")), F.col("value")))

    rank = {name: (F.col("total") - 1) * F.lit(q) for name, q in QUARTILES.items()}
    found = ranked.groupBy("column_name", "total").agg(
        *(value_at(F.floor(r)).alias(f"{name}_low") for name, r in rank.items()),
        *(value_at(F.ceil(r)).alias(f"{name}_high") for name, r in rank.items()))
    between = {name: F.col(f"{name}_low") + (r - F.floor(r)) * (F.col(f"{name}_high") - F.col(f"{name}_low")) for name, r in rank.items()}
    return found.select("column_name", *(value.alias(name) for name, value in between.items()))


def profile_numeric(df: DataFrame, columns: list[str], exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per column.

    Dates are profiled as days since 1970-01-01, without a deviation. Exact
    quartiles read ``df`` a second time; the approximate ones use a quantile
    sketch that bounds the rank error by ``1 / accuracy``.
    """
    aggs = []
    for i, c in enumerate(columns):
        v = _numeric_value(df, c)
        q = F.lit(None).cast("array<double>") if exact else F.percentile_approx(v, list(QUARTILES.values()), accuracy)
        std = F.lit(None).cast("double") if isinstance(df.schema[c].dataType, T.DateType) else F.stddev_samp(v)
        aggs += [
            F.count(v).alias(f"n{i}"), F.avg(v).alias(f"m{i}"), std.alias(f"s{i}"),
            F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}"), q.alias(f"q{i}"),
        ]
    wide = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"n{i}").cast("bigint").alias("count"),
            F.col(f"m{i}").alias("mean"),
            F.col(f"s{i}").alias("std"),
            F.col(f"lo{i}").alias("min"),
            F.col(f"q{i}")[0].cast("double").alias("p25"),
            F.col(f"q{i}")[1].cast("double").alias("p50"),
            F.col(f"q{i}")[2].cast("double").alias("p75"),
            F.col(f"hi{i}").alias("max"),
        )
        for i, c in enumerate(columns)
    ]
    profiles = wide.select(_rows_of(structs)).select("x.*")
    if not exact:
        return profiles
    found = exact_quartiles(df, columns)
    return profiles.drop(*QUARTILES).join(found, "column_name", "left").select(*profiles.columns)


def _distinct_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value) for every distinct value of the given columns, null
    included. Each column is scanned and reduced by itself."""
    values = [df.select(F.col(c).cast("string").alias("value")).distinct().select(F.lit(c).alias("column_name"), "value")
              for c in columns]
    return reduce(DataFrame.unionByName, values)


def profile_categories(df: DataFrame, columns: list[str] | None = None, first: int = FIRST_VALUES) -> DataFrame:
    """Distinct non-null count and the ``first`` smallest values (code-point
    order) of each text column.

    The smallest values come from a row-number limit, which Spark applies
    per partition before the shuffle, so a column with many values never
    moves more than ``first`` of them per task.
    """
    columns = text_columns(df) if columns is None else columns
    if not columns:
        return df.sparkSession.createDataFrame([], "column_name string, distinct_values bigint, first_values array<string>")
    distinct = _distinct_values(df, columns)
    counts = distinct.groupBy("column_name").agg(F.count("value").cast("bigint").alias("distinct_values"))
    w = Window.partitionBy("column_name").orderBy(F.col("value").asc_nulls_last())
    smallest = (
        # Nulls stand last and are not collected. Leaving them in lets both
        # readers of the distinct values share them.
        distinct.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= first)
        .groupBy("column_name")
        .agg(F.array_sort(F.collect_list("value")).alias("first_values"))
    )
    return (
        counts.join(smallest, "column_name", "left")
        .select("column_name", "distinct_values",
                F.coalesce("first_values", F.array().cast("array<string>")).alias("first_values"))
    )


def date_span(df: DataFrame, month: str = "month") -> DataFrame:
    return df.agg(
        F.min(month).alias("min_month"), F.max(month).alias("max_month"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
    )


def distinct_counts_approx(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null values per column from HyperLogLog++
    sketches, all columns in one pass."""
    wide = df.agg(*[F.approx_count_distinct(c, rsd).alias(f"c{i}") for i, c in enumerate(df.columns)])
    return wide.select(
        _rows_of([F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").cast("bigint").alias("distinct_values"))
                  for i, c in enumerate(df.columns)])
    ).select("x.*")


REPORT_SCHEMA = "column_name string, metric string, value_long bigint, value_text string, value_list array<string>"


def _report_row(column: Column, metric: str, long_: Column | None = None,
                text: Column | None = None, list_: Column | None = None) -> Column:
    return F.struct(
        column.alias("column_name"),
        F.lit(metric).alias("metric"),
        (long_ if long_ is not None else F.lit(None)).cast("bigint").alias("value_long"),
        (text if text is not None else F.lit(None)).cast("string").alias("value_text"),
        (list_ if list_ is not None else F.lit(None)).cast("array<string>").alias("value_list"),
    )


def profile_report(df: DataFrame) -> DataFrame:
    """One long profile: table shape and duplicates under column '*', type
    and nulls per column, distinct count and first values per text column."""
    star = F.lit("*")
    # The duplicate count's grouping also yields the row count.
    dups = profile_duplicates(df).withColumn("columns", F.lit(len(df.columns)))
    types = profile_types(df)
    nulls = profile_nulls(df)
    cats = profile_categories(df)
    name = F.col("column_name")
    # Each profile is computed once, however many metrics it gives.
    parts = [
        dups.select(_rows_of([_report_row(star, metric, long_=F.col(metric)) for metric in ("rows", "columns", "duplicate_rows")])),
        types.select(_rows_of([_report_row(name, "type", text=F.col("data_type"))])),
        nulls.select(_rows_of([_report_row(name, "nulls", long_=F.col("nulls"))])),
        cats.select(_rows_of([_report_row(name, "distinct_values", long_=F.col("distinct_values")),
                              _report_row(name, "first_values", list_=F.col("first_values"))])),
    ]
    return reduce(DataFrame.unionByName, parts).select("x.*")
