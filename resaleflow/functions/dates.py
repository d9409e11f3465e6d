"""Month parsing and period tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A sale month as written in the extracts: four-digit year, '-', month 1 to 12
# with or without a leading zero.
MONTH_PATTERN = r"^[0-9]{4}-(0?[1-9]|1[0-2])\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_month_text(c: str | Column) -> Column:
    """True when the text is a valid ``YYYY-M`` or ``YYYY-MM`` month."""
    return _col(c).rlike(MONTH_PATTERN)


def parse_month(c: str | Column, strict: bool = False) -> Column:
    """``YYYY-MM`` text to the first day of that month.

    Null stays null. Other text becomes null in lenient mode; in strict mode
    the query fails on the first malformed value, naming it.
    """
    c = _col(c)
    parsed = F.make_date(
        F.substring(c, 1, 4).cast("int"),
        F.substring_index(c, "-", -1).cast("int"),
        F.lit(1),
    )
    good = F.when(is_month_text(c), parsed)
    if not strict:
        return good
    return F.when(
        c.isNotNull() & ~is_month_text(c),
        F.raise_error(F.concat(F.lit("malformed month: "), c)).cast("date"),
    ).otherwise(good)


def month_start(text: str) -> dt.date:
    """``YYYY-MM`` to a Python date, for bounds given in configuration."""
    year, month = text.strip().split("-")[:2]
    return dt.date(int(year), int(month), 1)


def in_period(c: str | Column, lo: dt.date, hi: dt.date) -> Column:
    """True for dates within [lo, hi]; false, never null, for null dates."""
    return F.coalesce(_col(c).between(F.lit(lo), F.lit(hi)), F.lit(False))
