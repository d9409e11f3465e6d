"""Resale identifier parts and hashing.

The identifier is ``'S'`` + a three-character block code + a two-character
price code + the two-digit month + the town's initial, e.g. ``S0192301A``.
It carries no year, so sales in different years can share it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from resaleflow.functions.text import first_digit_run, normalize_text

IDENTIFIER_PREFIX = "S"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def block_code(block: str | Column) -> Column:
    """First digit run of the block, cut to 3 and left-padded with '0';
    '000' when there are no digits or the block is null."""
    digits = F.coalesce(first_digit_run(block), F.lit(""))
    return F.lpad(F.substring(digits, 1, 3), 3, "0")


def price_code(avg_price: str | Column) -> Column:
    """First two characters of the truncated average price, left-padded with
    '0'; '00' when the average is null. Cast to long before text so large
    values never print in exponent form."""
    whole = F.coalesce(_col(avg_price), F.lit(0.0)).cast("long").cast("string")
    return F.lpad(F.substring(whole, 1, 2), 2, "0")


def month_code(month: str | Column) -> Column:
    """Two-digit month number of a date."""
    return F.lpad(F.month(_col(month)).cast("string"), 2, "0")


def town_initial(town: str | Column) -> Column:
    """First character of the stripped, upper-cased town."""
    return F.substring(normalize_text(town), 1, 1)


def resale_identifier(
    block: str | Column, avg_price: str | Column, month: str | Column, town: str | Column
) -> Column:
    return F.concat(
        F.lit(IDENTIFIER_PREFIX),
        block_code(block),
        price_code(avg_price),
        month_code(month),
        town_initial(town),
    )


def sha256_hex(c: str | Column) -> Column:
    """Unsalted SHA-256 of the UTF-8 text as 64 lower-case hex characters.
    A pseudonym, not anonymisation: the identifier space is small."""
    return F.sha2(_col(c), 256)
