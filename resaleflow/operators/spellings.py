"""Names that few edits turn into one another, found without comparing all pairs.

If at most ``edits`` edits lead from one name to another and the first is cut
into one part more than that, a part is untouched and stands in the other name
at nearly the same place. Names that share such a part are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cut(length: Column, part: Column, parts: int) -> Column:
    """Where a part of a name of this length starts, from zero."""
    return F.floor(part * length / parts).cast("int")


def similar_names(names: DataFrame, name: str, edits: int = 2) -> DataFrame:
    """Every pair (``a``, ``b``, ``a`` before ``b``) of different values of
    ``name`` that at most ``edits`` insertions, removals or replacements of a
    character turn into one another, with their number as ``edits``.

    Numbers tell things apart, so both names have the same decimal digits in
    the same order. Nulls are in no pair; names may have any length.
    """
    parts = edits + 1
    one_each = names.where(F.col(name).isNotNull()).select(F.col(name).alias("name")).distinct()
    own = one_each.withColumns({"length": F.length("name"), "digits": F.regexp_replace("name", r"[^\p{Nd}]", "")})

    def piece(start: Column, length: Column) -> Column:
        first = _cut(length, F.col("part"), parts)
        return F.substr("name", start + 1, _cut(length, F.col("part") + 1, parts) - first)

    cut = own.withColumn("part", F.explode(F.lit(list(range(parts)))))
    kept = cut.select(F.col("name").alias("other"), "digits", "part", "length", piece(_cut(F.col("length"), F.col("part"), parts), F.col("length")).alias("piece"))
    # Where a part of a name that is as long or shorter may stand in this one.
    places = F.array(*[F.struct(F.lit(less).alias("less"), F.lit(part).alias("part"), F.lit(shift).alias("shift"))
                       for less in range(parts) for part in range(parts) for shift in range(-edits, edits + 1)])
    tried = own.select("*", F.inline(places)).withColumn("other_length", F.col("length") - F.col("less"))
    start = _cut(F.col("other_length"), F.col("part"), parts) + F.col("shift")
    tried = tried.where((F.col("other_length") >= 0) & (start >= 0)).select("name", "digits", "part", F.col("other_length").alias("length"), piece(start, F.col("other_length")).alias("piece"))
    candidates = tried.join(kept, ["digits", "part", "length", "piece"]).where(F.col("name") != F.col("other"))
    pairs = candidates.select(F.least("name", "other").alias("a"), F.greatest("name", "other").alias("b")).distinct()
    return pairs.withColumn("edits", F.levenshtein("a", "b", edits)).where(F.col("edits") >= 0)
