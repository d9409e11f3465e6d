"""Lease term expressions.

A lease runs 99 years from its commencement year. The remaining lease at a
sale is counted in whole days to 1 January of the end year and expressed as
365-day years and 30-day months, so months are not carried into years and
can reach 12.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from resaleflow.functions.text import normalize_text

LEASE_YEARS = 99

# A lease in words once its text is trimmed and upper-cased: '61',
# '61 YEARS' or '61 YEARS 4 MONTHS'.
LEASE_PATTERN = r"^([0-9]+)(?: YEARS?(?: ([0-9]+) MONTHS?)?)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lease_end_year(year: str | Column, term: int = LEASE_YEARS) -> Column:
    """Commencement year plus the lease term; null on null or overflow."""
    return F.try_add(_col(year), F.lit(term))


def remaining_lease(month: str | Column, end_year: str | Column) -> Column:
    """``'Y Years M Months'`` from the sale month to 1 January of ``end_year``.

    Null when either input is null or the end year is outside 1 to 9999;
    ``'0 Years 0 Months'`` when the lease has run out.
    """
    month, end_year = _col(month), _col(end_year)
    valid = F.coalesce(end_year.between(1, 9999), F.lit(False))
    # The guarded year keeps make_date total under ANSI mode.
    safe_year = F.when(valid, end_year).otherwise(F.lit(1))
    days = F.datediff(F.make_date(safe_year, F.lit(1), F.lit(1)), month)
    text = F.concat(
        F.floor(days / 365).cast("int").cast("string"),
        F.lit(" Years "),
        F.floor((days % 365) / 30).cast("int").cast("string"),
        F.lit(" Months"),
    )
    return (
        F.when(month.isNull() | end_year.isNull() | ~valid, F.lit(None).cast("string"))
        .when(days <= 0, F.lit("0 Years 0 Months"))
        .otherwise(text)
    )


def _lease_part(text: str | Column, group: int) -> Column:
    return F.nullif(F.regexp_extract(normalize_text(text), LEASE_PATTERN, group), F.lit("")).try_cast("long")


def lease_years(text: str | Column) -> Column:
    """The whole years that a lease text names; null for any other form."""
    return _lease_part(text, 1)


def lease_months(text: str | Column) -> Column:
    """A lease text as months, 12 a year; null for any other form and for
    numbers too long to count."""
    months = F.coalesce(_lease_part(text, 2), F.lit(0).cast("long"))
    return F.try_add(F.try_multiply(lease_years(text), F.lit(12).cast("long")), months)
