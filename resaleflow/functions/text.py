"""Text and number column expressions.

Everything here is a plain ``Column`` expression built from Spark's native
functions, so it stays inside whole-stage code generation and never calls
Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Textual missing-value tokens that CSV readers in the pandas family treat as
# missing by default. A field equal to one of them (exactly, case-sensitive,
# untrimmed) is read as null.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# White space as Python's str.strip() sees it: the Unicode White_Space
# characters plus the information separators U+001C to U+001F.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

VISIBLE_EDGES = r"^[!-~](?:.*[!-~])?\z"

# A plain decimal number: optional sign, digits with an optional fraction or
# a fraction alone, optional exponent. Thousands separators, currency signs,
# suffixes, NaN and infinity spellings do not match.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens(c: str | Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """Null when the text equals a missing-value token, else the text unchanged."""
    c = _col(c)
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def strip_edge_space(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space; inner space is kept.
    Text that begins and ends with a visible ASCII character has nothing to
    remove, which one match tells faster than the character-set trim."""
    c = _col(c)
    return F.when(c.rlike(VISIBLE_EDGES), c).otherwise(F.btrim(c, F.lit(WHITE_SPACE)))


def normalize_text(c: str | Column) -> Column:
    """Strip edge white space, then upper-case with full Unicode case mapping."""
    return F.upper(strip_edge_space(c))


def is_number_text(c: str | Column) -> Column:
    """True when the trimmed text is a plain decimal number; null for null."""
    return strip_edge_space(c).rlike(NUMBER_PATTERN)


def to_number(c: str | Column, stripped: bool = False) -> Column:
    """Text to double, or null when the text is not a plain decimal number.
    ``stripped`` says that the text has no edge white space.

    The regex guard matters: ``try_cast`` alone would accept ``12d``, ``12f``,
    ``NaN`` and ``Infinity``.
    """
    trimmed = _col(c) if stripped else strip_edge_space(c)
    return F.when(trimmed.rlike(NUMBER_PATTERN), trimmed.try_cast("double"))


def to_year(c: str | Column) -> Column:
    """Text to an integer year, truncated toward zero; null when unparseable
    or outside the integer range."""
    return to_number(c).try_cast("int")


def first_digit_run(c: str | Column) -> Column:
    """First run of decimal digits (any script), or '' when there is none."""
    return F.regexp_extract(_col(c), r"(?U)(\d+)", 1)
