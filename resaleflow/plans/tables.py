"""The resale tables: manifest-driven loading of the combined table, plain
or traced back to its source rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resaleflow.operators.dedupe import By
from resaleflow.plans import preset as P
from resaleflow.sources import extracts as X

ORIGINAL = "original"
# Columns that trace a row back to its extract row; they ride along through
# every stage untouched.
TRACE = [ORIGINAL, X.SOURCE_TABLE, X.SOURCE_POSITION, X.SOURCE_ROW]


def sources(spark: SparkSession, table_dir: str) -> list[X.Source]:
    return X.read_manifest(spark, table_dir)


def conform(df: DataFrame, tags: tuple[str, ...] = ()) -> DataFrame:
    """The standard columns in their order, null text where no extract has
    one; other columns an extract brings follow them, then ``tags``."""
    standard = [F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in P.COMBINED_COLUMNS]
    extra = [c for c in df.columns if c not in P.COMBINED_COLUMNS and c not in X.TAGS]
    return df.select(*standard, *extra, *tags)


def combined_from(spark: SparkSession, extracts: list[X.Source], strict: bool = False) -> DataFrame:
    """The combined table of the given extracts alone."""
    return conform(X.combine_sources(spark, extracts, P.PERIOD, strict))


def combined(spark: SparkSession, table_dir: str, strict: bool = False) -> DataFrame:
    """The combined table: cutoffs, stacking by name and the period filter."""
    return combined_from(spark, sources(spark, table_dir), strict)


def all_sources(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every extract row with its extract name, before any filter."""
    return conform(X.union_all_sources(spark, sources(spark, table_dir)), (X.SOURCE_TABLE,))


def tagged_combined(spark: SparkSession, table_dir: str) -> DataFrame:
    """The combined table with the extract that each row comes from."""
    df = X.combine_sources(spark, sources(spark, table_dir), P.PERIOD, tag=True)
    return conform(df, (X.SOURCE_TABLE, X.SOURCE_POSITION))


def traced(df: DataFrame) -> DataFrame:
    """Attach the row's combined values as one struct next to its tags."""
    df = conform(df, X.TAGS)
    data = [c for c in df.columns if c not in X.TAGS]
    return df.select(*data, F.struct(*data).alias(ORIGINAL), *X.TAGS)


def numbered_combined(spark: SparkSession, table_dir: str) -> DataFrame:
    """The combined table with each row's extract and its number there."""
    return conform(X.combine_sources(spark, sources(spark, table_dir), P.PERIOD, tag=True), X.TAGS)


def traced_combined(spark: SparkSession, table_dir: str) -> DataFrame:
    """The combined table with trace columns."""
    return traced(numbered_combined(spark, table_dir))


def traced_tie_order() -> list[By]:
    """Among rows tied on price in business-key dedupe, keep the copy from
    the earliest extract, then the one with the smallest original values,
    then the earliest stored row."""
    return ([By(X.SOURCE_POSITION)] + [By(f"{ORIGINAL}.{c}") for c in P.COMBINED_COLUMNS]
            + [By(X.SOURCE_ROW)])
