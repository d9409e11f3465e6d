"""Derived columns: lease terms, monthly average prices, identifiers, hashes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resaleflow.functions.identifier import resale_identifier, sha256_hex
from resaleflow.functions.lease import lease_end_year, remaining_lease
from resaleflow.functions.text import to_year

AVG_KEYS = ["year_month", "town", "flat_type"]


def lease_terms(
    df: DataFrame,
    month: str = "month",
    commence: str = "lease_commence_date",
    remaining: str = "remaining_lease",
    end_year: str = "lease_end_year",
) -> DataFrame:
    """Type the commencement year, add the end year and recompute the
    remaining lease, replacing any stated value. A missing ``remaining``
    column is added after the others."""
    typed = df.withColumn(commence, to_year(commence))
    typed = typed.withColumn(end_year, lease_end_year(commence))
    return typed.withColumn(remaining, remaining_lease(month, end_year))


def year_month(month: str = "month"):
    return F.date_format(F.col(month), "yyyy-MM")


def monthly_average_price(
    df: DataFrame, month: str = "month", price: str = "resale_price"
) -> DataFrame:
    """Row count and mean price per year-month, town and flat type; null
    keys form no group."""
    return _month_averages(df, month, price).select(
        year_month("month_start").alias("year_month"), "town", "flat_type", "rows", "avg_price")


def _month_averages(df: DataFrame, month: str, price: str) -> DataFrame:
    """As ``monthly_average_price``, by the month's first day, which is much
    cheaper to tell for each row than its text."""
    keyed = df.select(F.trunc(month, "month").alias("month_start"), "town", "flat_type", price)
    not_null = F.col("month_start").isNotNull() & F.col("town").isNotNull() & F.col("flat_type").isNotNull()
    return (
        keyed.where(not_null)
        .groupBy("month_start", "town", "flat_type")
        .agg(F.count(F.lit(1)).alias("rows"), F.avg(price).alias("avg_price"))
    )


def with_resale_identifier(
    df: DataFrame,
    month: str = "month",
    price: str = "resale_price",
    out: str = "resale_identifier",
    averages_bounded: bool = False,
    materialize: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add the identifier, using the mean price of the row's year-month,
    town and flat type over the whole input.

    ``averages_bounded`` says the caller has proven the number of groups
    small (a fixed period and validated towns and flat types), so the
    averages are broadcast outright; otherwise adaptive execution decides
    from their measured size. ``materialize`` may store them, so that every
    reader of the result uses the same ones.
    """
    avg = _month_averages(df, month, price).drop("rows")
    if materialize is not None:
        avg = materialize(avg)
    if averages_bounded:
        avg = F.broadcast(avg)
    keyed = df.withColumn("month_start", F.trunc(month, "month"))
    joined = keyed.join(avg, on=["month_start", "town", "flat_type"], how="left")
    ident = resale_identifier("block", F.col("avg_price"), F.col(month), F.col("town"))
    return joined.select(*df.columns, ident.alias(out))


def hash_identifier(df: DataFrame, column: str = "resale_identifier", out: str = "resale_identifier_hashed") -> DataFrame:
    """Replace the identifier with its SHA-256 hex digest, in the same place."""
    return df.select(*[sha256_hex(c).alias(out) if c == column else F.col(c) for c in df.columns])
