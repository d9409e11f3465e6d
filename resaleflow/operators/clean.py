"""Normalisation, numeric coercion and plausibility checks."""

from __future__ import annotations

from collections.abc import Callable, Container

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from resaleflow.functions.text import normalize_text, to_number, to_year
from resaleflow.operators.rules import FAIL_REASON, Split


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def normalize_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Strip edge white space from and upper-case every text column (or the
    given ones); other columns and nulls are unchanged."""
    cols = set(string_columns(df) if columns is None else columns)
    return df.select(*[normalize_text(c).alias(c) if c in cols else F.col(c) for c in df.columns])


def coerce_numbers(df: DataFrame, columns: list[str], stripped: Container[str] = ()) -> DataFrame:
    """Text columns to doubles; text that is not a plain number becomes null.
    Columns in ``stripped`` have no edge white space."""
    return df.withColumns({c: to_number(c, c in stripped) for c in columns})


def coerce_years(df: DataFrame, columns: list[str]) -> DataFrame:
    """Text columns to integer years, truncated toward zero, else null."""
    return df.withColumns({c: to_year(c) for c in columns})


def implausible(price: str, area: str, min_area: float, max_area: float) -> Column:
    """True when the price is missing or not positive, or the area is missing
    or outside [min_area, max_area]."""
    p, a = F.col(price), F.col(area)
    return p.isNull() | (p <= 0) | a.isNull() | (a < min_area) | (a > max_area)


def clean_records(
    df: DataFrame,
    price: str = "resale_price",
    area: str = "floor_area_sqm",
    min_area: float = 20.0,
    max_area: float = 400.0,
    reason: str = "additional_cleaning_failed",
    text_columns: list[str] | None = None,
    materialize: Callable[[DataFrame], DataFrame] | None = None,
) -> Split:
    """Normalise text, coerce price and area, and reject implausible rows.

    Rejected rows keep their normalised, coerced values. ``materialize`` may
    store the normalised, flagged rows once for both sides.
    """
    normalised = normalize_columns(df, text_columns)
    as_text = set(string_columns(normalised))
    typed = coerce_numbers(normalised, [c for c in (price, area) if c in as_text],
                           stripped=as_text if text_columns is None else text_columns)
    flagged = typed.withColumn("_bad", F.coalesce(implausible(price, area, min_area, max_area), F.lit(False)))
    if materialize is not None:
        flagged = materialize(flagged)
    return Split(
        flagged.where(~F.col("_bad")).drop("_bad"),
        flagged.where(F.col("_bad")).drop("_bad").withColumn(FAIL_REASON, F.lit(reason)),
    )


def select_by_type(df: DataFrame, types: tuple[type, ...] = (T.NumericType,)) -> DataFrame:
    """Keep the columns whose type is one of ``types``, in schema order."""
    return df.select(*[f.name for f in df.schema.fields if isinstance(f.dataType, types)])
