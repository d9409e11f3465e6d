"""Named queries over a directory of resale tables.

Each function takes a SparkSession and the directory holding the manifest
and extract tables (``<dir>/<table>.parquet``) and returns a DataFrame.
Queries that must write outputs first write them under a fresh folder in
the session's shared checkpoint folder and return what they read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resaleflow.functions.text import is_number_text
from resaleflow.operators import audit, profile
from resaleflow.operators.clean import normalize_columns, select_by_type
from resaleflow.operators.derive import monthly_average_price as _monthly_average
from resaleflow.operators.ordering import head_tail, number_rows
from resaleflow.operators.outliers import group_price_stats as _group_stats
from resaleflow.operators.rules import rule_violation_counts as _rule_counts
from resaleflow.operators.rules import split_by_rules
from resaleflow.plans import jobs
from resaleflow.plans import preset as P
from resaleflow.plans import tables
from resaleflow.plans.default_order import HASHED, IDENTIFIER, DefaultRun, StagedRun, all_rejects as _all_rejects
from resaleflow.session import run_folder, stored
from resaleflow.sources import extracts as X
from resaleflow.sources import stage_io as io

NUMERIC_PROFILE_COLUMNS = ["floor_area_sqm", "resale_price", "lease_commence_date", "lease_end_year", "month"]


def _run(spark: SparkSession, table_dir: str) -> DefaultRun:
    """A run that stores what several of its later stages read, so that a
    query over kept rows reads each extract once."""
    return DefaultRun(tables.combined(spark, table_dir), keep=stored(spark))


def _shared_run(spark: SparkSession, table_dir: str) -> DefaultRun:
    """A run that stores all shared frames, for queries over rejects or over
    several outputs."""
    return DefaultRun(tables.combined(spark, table_dir), keep=stored(spark))


def _written(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """``df`` written as a table of its own, also when empty, and read back."""
    path = f"{run_folder(spark, name)}/{name}"
    io.write_table(df, path)
    return io.read_table(spark, path, df.schema)


# ------------------------------------------------------------------ sources

def combine_sources(spark: SparkSession, table_dir: str) -> DataFrame:
    """Extracts cut at their bounds, stacked by name, kept to the period."""
    return tables.combined(spark, table_dir)


def union_all_sources(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every raw row of every listed extract, tagged with its extract."""
    return tables.all_sources(spark, table_dir)


def source_row_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    return X.source_row_counts(spark, tables.sources(spark, table_dir), P.PERIOD)


def month_parse_failures(spark: SparkSession, table_dir: str) -> DataFrame:
    return X.month_parse_failures(spark, tables.sources(spark, table_dir))


def source_schema_alignment(spark: SparkSession, table_dir: str) -> DataFrame:
    return X.source_schema_alignment(spark, tables.sources(spark, table_dir))


def monthly_row_counts_by_source(spark: SparkSession, table_dir: str) -> DataFrame:
    return X.monthly_row_counts_by_source(spark, tables.sources(spark, table_dir))


def csv_stage_round_trip(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write the combined table as a headed CSV stage and reload it with its
    declared schema."""
    path = f"{run_folder(spark, 'csv-stage')}/combined"
    io.write_table(tables.combined(spark, table_dir), path, "csv")
    return io.read_table(spark, path, jobs.COMBINED_SCHEMA, "csv")


def date_span(spark: SparkSession, table_dir: str) -> DataFrame:
    return profile.date_span(tables.combined(spark, table_dir))


def raw_validation_reason_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Field-rule failures per extract and reason over unfiltered rows."""
    failed = split_by_rules(tables.all_sources(spark, table_dir), P.field_rules()).failed
    return failed.groupBy(X.SOURCE_TABLE, "fail_reason").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def unparseable_numbers(spark: SparkSession, table_dir: str) -> DataFrame:
    """Non-null number texts that coerce to null, per column and text."""
    cols = ["floor_area_sqm", "resale_price", "lease_commence_date"]
    df = tables.combined(spark, table_dir)
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value_text"))
                                for c in cols])).alias("x")
    long = df.select(pairs).select("x.*")
    return (
        long.where(F.col("value_text").isNotNull() & ~is_number_text("value_text"))
        .groupBy("column_name", "value_text")
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    )


# ------------------------------------------------------------ default order

def validation_rejects(spark: SparkSession, table_dir: str) -> DataFrame:
    return _written(spark, "failed_validation", _run(spark, table_dir).validation.failed)


def rule_violation_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    return _rule_counts(tables.combined(spark, table_dir), P.field_rules())


def normalized_combined(spark: SparkSession, table_dir: str) -> DataFrame:
    return normalize_columns(tables.combined(spark, table_dir))


def cleaning_rejects(spark: SparkSession, table_dir: str) -> DataFrame:
    return _written(spark, "failed_cleaning", _run(spark, table_dir).cleaning.failed)


def lease_terms(spark: SparkSession, table_dir: str) -> DataFrame:
    return _run(spark, table_dir).leased


def business_key_duplicates(spark: SparkSession, table_dir: str) -> DataFrame:
    return _written(spark, "failed_duplicates", _shared_run(spark, table_dir).duplicates.failed)


def group_price_stats(spark: SparkSession, table_dir: str) -> DataFrame:
    return _group_stats(_run(spark, table_dir).duplicates.passed, P.ANOMALY_KEYS, P.PRICE).select(
        "flat_type", "town", F.col("rows").cast("bigint"), "price_mean", "price_std")


def price_zscores(spark: SparkSession, table_dir: str) -> DataFrame:
    return _run(spark, table_dir).scored


def price_anomaly_rejects(spark: SparkSession, table_dir: str) -> DataFrame:
    return _written(spark, "failed_anomalies", _run(spark, table_dir).anomalies.failed)


def resale_cleaned(spark: SparkSession, table_dir: str) -> DataFrame:
    return _written(spark, "cleaned", _run(spark, table_dir).cleaned.orderBy(*jobs.price_order()))


def monthly_average_price(spark: SparkSession, table_dir: str) -> DataFrame:
    return _monthly_average(_run(spark, table_dir).cleaned).select(
        "year_month", "town", "flat_type", F.col("rows").cast("bigint"), "avg_price")


def resale_identifiers(spark: SparkSession, table_dir: str) -> DataFrame:
    return _run(spark, table_dir).identified


def identifier_duplicates(spark: SparkSession, table_dir: str) -> DataFrame:
    return _written(spark, "failed_transform_duplicates", _shared_run(spark, table_dir).failed_transform_duplicates)


def resale_transformed(spark: SparkSession, table_dir: str) -> DataFrame:
    return _written(spark, "transformed", _run(spark, table_dir).transformed.orderBy(*jobs.output_order()))


def resale_hashed(spark: SparkSession, table_dir: str) -> DataFrame:
    return _written(spark, "hashed", jobs.ordered_hashes(_run(spark, table_dir)))


def identifier_collisions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Identifiers shared by several cleaned rows, with the sales, years and
    towns they merge."""
    ident = _run(spark, table_dir).identified
    return (
        ident.groupBy(IDENTIFIER)
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.count_distinct(F.year("month")).cast("bigint").alias("years"),
            F.count_distinct("town").cast("bigint").alias("towns"),
            F.max(P.PRICE).alias("max_price"),
            F.min(P.PRICE).alias("min_price"),
        )
        .where(F.col("rows") >= 2)
    )


def all_rejects(spark: SparkSession, table_dir: str) -> DataFrame:
    return _written(spark, "failed_records", _all_rejects(_shared_run(spark, table_dir).stage_failures()))


def transformed_output_order(spark: SparkSession, table_dir: str) -> DataFrame:
    return number_rows(_run(spark, table_dir).transformed, jobs.output_order())


def cleaned_price_order(spark: SparkSession, table_dir: str) -> DataFrame:
    return number_rows(_run(spark, table_dir).cleaned, jobs.price_order())


def price_per_sqm_trend(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows and mean, lowest and highest price per square metre per sale
    month and town over the cleaned table: the market trend that the
    flat-type and town anomaly groups do not follow."""
    cleaned = _run(spark, table_dir).cleaned
    per_sqm = F.col(P.PRICE) / F.col(P.AREA)
    return (
        cleaned.where(F.col("month").isNotNull() & F.col("town").isNotNull())
        .groupBy(F.date_format("month", "yyyy-MM").alias("year_month"), "town")
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"), F.avg(per_sqm).alias("mean_price_per_sqm"),
             F.min(per_sqm).alias("min_price_per_sqm"), F.max(per_sqm).alias("max_price_per_sqm"))
    )


def anomaly_rate_by_group(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per flat type and town of the deduplicated rows: rows, rows flagged
    as anomalous and their share, to judge whether one z limit suits every
    group."""
    scored = _run(spark, table_dir).scored
    return (
        scored.where(F.col("flat_type").isNotNull() & F.col("town").isNotNull())
        .groupBy("flat_type", "town")
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
             F.count_if("is_anomalous").cast("bigint").alias("anomalous_rows"))
        .withColumn("anomalous_share", F.col("anomalous_rows") / F.col("rows"))
    )


def numeric_columns_of_cleaned(spark: SparkSession, table_dir: str) -> DataFrame:
    return select_by_type(_run(spark, table_dir).cleaned)


def identifier_format_check(spark: SparkSession, table_dir: str) -> DataFrame:
    run = _shared_run(spark, table_dir)
    return audit.format_check(run.transformed, run.hashed)


def identifier_length_distribution(spark: SparkSession, table_dir: str) -> DataFrame:
    run = _shared_run(spark, table_dir)
    return audit.length_distribution(run.transformed, IDENTIFIER, "transformed").unionByName(
        audit.length_distribution(run.hashed, HASHED, "hashed"))


def identifier_uniqueness(spark: SparkSession, table_dir: str) -> DataFrame:
    run = _shared_run(spark, table_dir)
    return audit.uniqueness(run.transformed, IDENTIFIER, "transformed").unionByName(
        audit.uniqueness(run.hashed, HASHED, "hashed"))


def hashed_plain_absent(spark: SparkSession, table_dir: str) -> DataFrame:
    return audit.columns_present(DefaultRun(tables.combined(spark, table_dir)).hashed,
                                 {"plain_present": IDENTIFIER, "hash_present": HASHED})


def resale_run_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    run = _shared_run(spark, table_dir)
    return jobs.stage_summary(run.combined, run.stage_failures())


# ------------------------------------------------------------------ tracing

def _traced(spark: SparkSession, table_dir: str):
    """The traced combined table, stored before any stage reads it, so that
    all stages see the same row numbers, and the hook that stored it."""
    keep = stored(spark)
    return tables.traced(keep("numbered", tables.numbered_combined(spark, table_dir))), keep


# ------------------------------------------------------------------ profiles

def profile_shape(spark: SparkSession, table_dir: str) -> DataFrame:
    return profile.profile_shape(tables.combined(spark, table_dir))


def profile_nulls(spark: SparkSession, table_dir: str) -> DataFrame:
    return profile.profile_nulls(tables.combined(spark, table_dir))


def profile_types(spark: SparkSession, table_dir: str) -> DataFrame:
    return profile.profile_types(tables.combined(spark, table_dir))


def profile_duplicates(spark: SparkSession, table_dir: str) -> DataFrame:
    return profile.profile_duplicates(tables.combined(spark, table_dir))


def profile_numeric(spark: SparkSession, table_dir: str) -> DataFrame:
    return profile.profile_numeric(_run(spark, table_dir).cleaned, NUMERIC_PROFILE_COLUMNS)


def profile_numeric_approx(spark: SparkSession, table_dir: str) -> DataFrame:
    return profile.profile_numeric(_run(spark, table_dir).cleaned, NUMERIC_PROFILE_COLUMNS, exact=False)


def profile_categories(spark: SparkSession, table_dir: str) -> DataFrame:
    # Each column is scanned by itself.
    return profile.profile_categories(stored(spark)("combined", tables.combined(spark, table_dir)))


def profile_report(spark: SparkSession, table_dir: str) -> DataFrame:
    # Each part of the report reads the combined table.
    return profile.profile_report(stored(spark)("combined", tables.combined(spark, table_dir)))


def source_profiles(spark: SparkSession, table_dir: str) -> DataFrame:
    """The long profile of each extract on its own, before any filter."""
    parts = [
        profile.profile_report(X.read_extract(spark, s)).select(F.lit(s.name).alias(X.SOURCE_TABLE), "*")
        for s in tables.sources(spark, table_dir)
    ]
    return reduce(DataFrame.unionByName, parts)


def distinct_counts_approx(spark: SparkSession, table_dir: str) -> DataFrame:
    return profile.distinct_counts_approx(tables.combined(spark, table_dir))


def distinct_towns_flat_types(spark: SparkSession, table_dir: str) -> DataFrame:
    """Sorted distinct towns and flat types of the cleaned table. Both are
    validated against short fixed lists, so numbering each column's values
    in one window partition handles at most 26 values."""
    from pyspark.sql.window import Window

    cleaned = _run(spark, table_dir).cleaned
    long = cleaned.select(F.explode(F.array(
        F.struct(F.lit("town").alias("column_name"), F.col("town").alias("value")),
        F.struct(F.lit("flat_type").alias("column_name"), F.col("flat_type").alias("value")),
    )).alias("x")).select("x.*").where(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("column_name").orderBy("value")
    return long.withColumn("position", F.row_number().over(w).cast("int"))


def preview_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    order = [F.col(c).asc_nulls_last() for c in ("month", "town", "block", IDENTIFIER)]
    reverse = [F.col(c).desc_nulls_first() for c in ("month", "town", "block", IDENTIFIER)]
    return head_tail(_run(spark, table_dir).transformed, order, reverse)


# --------------------------------------------------------------------- jobs

def resale_full_run(spark: SparkSession, table_dir: str) -> DataFrame:
    """Run the whole default job into a fresh folder and return its hashed
    output as written."""
    out = jobs.run_full(spark, table_dir, run_folder(spark, "full-run"))
    return jobs.read_output(spark, out, "hashed")


def resale_ingest(spark: SparkSession, table_dir: str) -> DataFrame:
    paths = jobs.run_ingest(spark, table_dir, run_folder(spark, "ingest"))
    return io.read_table(spark, paths["combined"], jobs.COMBINED_SCHEMA)


def resale_clean_staged(spark: SparkSession, table_dir: str) -> DataFrame:
    root = run_folder(spark, "clean-staged")
    jobs.run_ingest(spark, table_dir, root)
    paths = jobs.run_clean_staged(spark, root)
    return io.read_table(spark, paths["cleaned"], jobs.CLEANED_SCHEMA)


def resale_transform_staged(spark: SparkSession, table_dir: str) -> DataFrame:
    root = run_folder(spark, "transform-staged")
    jobs.run_ingest(spark, table_dir, root)
    jobs.run_clean_staged(spark, root)
    paths = jobs.run_transform_staged(spark, root)
    return io.read_table(spark, paths["transformed"], jobs.TRANSFORMED_SCHEMA)


def resale_staged_run(spark: SparkSession, table_dir: str) -> DataFrame:
    root = run_folder(spark, "staged-run")
    jobs.run_ingest(spark, table_dir, root)
    jobs.run_clean_staged(spark, root)
    paths = jobs.run_transform_staged(spark, root)
    return io.read_table(spark, paths["hashed"], jobs.HASHED_SCHEMA)


def _finished_run(spark: SparkSession, table_dir: str) -> jobs.RunOutputs:
    return jobs.run_full(spark, table_dir, run_folder(spark, "audited-run"))


def reconcile_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    return jobs.reconcile_counts(spark, _finished_run(spark, table_dir))


def output_inventory(spark: SparkSession, table_dir: str) -> DataFrame:
    return jobs.output_inventory(spark, _finished_run(spark, table_dir))


def resale_output_audit(spark: SparkSession, table_dir: str) -> DataFrame:
    return jobs.output_audit(spark, _finished_run(spark, table_dir))
