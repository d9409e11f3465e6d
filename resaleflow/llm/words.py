"""Words of a text as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def words(text: Column) -> Column:
    """The maximal runs of characters other than ASCII white space; no
    words for null or blank text."""
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, r"[\x20\x09-\x0D]+"))


def plain_words(text: Column) -> Column:
    """Lower-cased words of letters and digits, so that case, punctuation
    and spacing make no difference; no words for null or blank text."""
    parts = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.array_remove(parts, "")
