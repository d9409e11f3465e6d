"""Jobs that take the extracts one at a time: strict loads that refuse a bad
extract whole, and a published table that is renewed as each extract arrives."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resaleflow.plans import jobs
from resaleflow.plans import preset as P
from resaleflow.plans import tables
from resaleflow.plans.default_order import IDENTIFIER, DefaultRun
from resaleflow.session import run_folder, stored
from resaleflow.sources import extracts as X
from resaleflow.sources import stage_io as io


def load_strictly(spark: SparkSession, extracts: list[X.Source], root: str) -> DataFrame:
    """Writes each extract's combined rows as a new version of its own table
    below ``root``. An extract with a malformed month is refused whole: it writes
    nothing, its earlier versions stay, and the others are loaded all the same.
    Returns one row per extract: its malformed rows, whether it was loaded and
    the rows written."""
    failures = X.month_parse_failures(spark, extracts).groupBy(X.SOURCE_TABLE).agg(F.sum("rows").alias("rows"))
    malformed = {r[X.SOURCE_TABLE]: r["rows"] for r in failures.collect()}
    report = []
    for extract in extracts:
        bad, written = malformed.get(extract.name, 0), 0
        if not bad:
            path = io.write_version(tables.combined_from(spark, [extract], strict=True), root, extract.name)
            written = io.read_table(spark, path, jobs.COMBINED_SCHEMA).count()
        report.append((extract.name, bad, not bad, written))
    return spark.createDataFrame(report, "source_table string, malformed_rows bigint, loaded boolean, rows_written bigint")


def table_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Keys whose row was added, removed or replaced between two versions of a
    table with one row per key, with the row before and after; null where there
    is none. Nulls count as equal."""
    old = before.select(key, F.struct(*before.columns).alias("before"))
    new = after.select(key, F.struct(*before.columns).alias("after"))
    change = (F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed")
              .when(~F.col("before").eqNullSafe(F.col("after")), "replaced"))
    return old.join(new, key, "full").withColumn("change", change).where(F.col("change").isNotNull())


def publish_arrivals(spark: SparkSession, extracts: list[X.Source], root: str) -> DataFrame:
    """Runs the default order over the extracts arrived so far after each
    arrival, publishes the transformed table as a new version below ``root``, and
    lists the identifiers that each arrival adds, removes or replaces."""
    published = spark.createDataFrame([], jobs.TRANSFORMED_SCHEMA)
    arrived: list[X.Source] = []
    feed = []
    for extract in sorted(extracts, key=lambda s: (s.position, s.name)):
        arrived.append(extract)
        run = DefaultRun(tables.combined_from(spark, arrived), keep=stored(spark))
        path = io.write_version(run.transformed.select(*jobs.TRANSFORMED_SCHEMA.names), root, "transformed")
        latest = io.read_table(spark, path, jobs.TRANSFORMED_SCHEMA)
        feed.append(table_changes(published, latest, IDENTIFIER).select(
            F.lit(extract.name).alias(X.SOURCE_TABLE), F.lit(extract.position).alias("position"), IDENTIFIER, "change",
            F.col(f"before.{P.PRICE}").alias("old_price"), F.col(f"after.{P.PRICE}").alias("new_price")))
        published = latest
    return reduce(DataFrame.unionByName, feed)


def strict_extract_loads(spark: SparkSession, table_dir: str) -> DataFrame:
    """Which extracts a strict load accepts, and how many rows each wrote."""
    return load_strictly(spark, tables.sources(spark, table_dir), run_folder(spark, "strict-loads"))


def published_change_feed(spark: SparkSession, table_dir: str) -> DataFrame:
    """What each arriving extract changes in the published table."""
    return publish_arrivals(spark, tables.sources(spark, table_dir), run_folder(spark, "published"))
