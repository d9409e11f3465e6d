"""Keep the best row per key and reject the others.

Most rows share their key with no other row, or lose to a better first
ranking value, and neither needs a comparison of whole rows. Where the input is
stored, a first pass over hashes of the keys finds the groups of several rows,
and only rows that may tie or share a hash by chance are compared in full.

That comparison never puts one key's rows into one task, as a window would: the
winner of each key is found with an aggregation that combines map-side, and
the losers are the counted rows minus one copy of each winner, expanded back to
one row per copy.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from resaleflow.operators.rules import FAIL_REASON, Split

COPIES = "_copies"
# Copies are expanded in chunks of at most this many, so no single array
# grows with the size of a group of identical rows.
EXPANSION_CHUNK = 4096
RIVALS = "_rivals"
ALONE, BEATEN, OPEN = 0, 1, 2
# Up to so many shared keys are sent to every task, which takes some tens of
# bytes each; beyond that the rows are shuffled to them.
BROADCAST_KEYS = 8_000_000


@dataclass(frozen=True)
class By:
    """One ordering term; nulls always sort last."""

    column: str
    descending: bool = False


def rank_fields(df: DataFrame, order: list[By]) -> list[Column]:
    """Struct fields whose ascending order is the requested order."""
    fields: list[Column] = []
    for i, term in enumerate(order):
        c = F.col(term.column)
        fields.append(c.isNull().alias(f"_n{i}"))
        if term.descending:
            dtype = df.select(c).schema.fields[0].dataType
            if not isinstance(dtype, T.NumericType):
                raise ValueError(f"descending order needs a numeric column: {term.column}")
            c = -(c.cast("double"))
        fields.append(c.alias(f"_v{i}"))
    return fields


def count_copies(df: DataFrame) -> DataFrame:
    """Distinct rows with the number of times each occurs (nulls equal)."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(COPIES))


def best_per_key(df: DataFrame, keys: list[str], order: list[By]) -> DataFrame:
    """One row per key: the first in ``order``, with the remaining columns in
    schema order breaking any tie."""
    data = [c for c in df.columns if c != COPIES]
    order_cols = {t.column for t in order}
    rest = [c for c in data if c not in keys and c not in order_cols]
    if len(order) == 1 and order[0].descending and not rest:
        # Every non-key column is the ranking column: the winner is the key
        # with its top value, a fixed-width hash aggregate.
        top = order[0].column
        return df.groupBy(*keys).agg(F.max(top).alias(top)).select(*data)
    ties = [By(c) for c in data if c not in order_cols]
    rank = F.struct(*rank_fields(df, order + ties), F.struct(*data).alias("_row"))
    return df.groupBy(*keys).agg(F.min(rank).alias("_best")).select("_best._row.*")


def expand_copies(df: DataFrame, copies: str = COPIES, chunk: int = EXPANSION_CHUNK,
                  number: str | None = None) -> DataFrame:
    """One row per copy of each counted row, numbered from 1 in the column
    ``number`` where one is named.

    A row with more than ``chunk`` copies is cut into chunks first, which are
    spread over tasks while they still are one row each.
    """
    n = F.col(copies)
    first = F.col("_chunk") * chunk
    many = df.where(n > chunk).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / chunk).cast("long"))))
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = (many.repartition(parts, *many.columns)
              .withColumn(copies, F.least(F.lit(chunk).cast("long"), n - first)))
    few = df.where((n > 0) & (n <= chunk)).withColumn("_chunk", F.lit(0).cast("long"))
    each = few.unionByName(chunks).withColumn("_one", F.explode(F.sequence(F.lit(1), n.cast("int"))))
    if number:
        each = each.withColumn(number, first + F.col("_one"))
    return each.drop("_one", "_chunk", copies)


def mark_rivals(df: DataFrame, keys: list[str], order: list[By],
                materialize: Callable[[str, DataFrame], DataFrame] | None = None) -> DataFrame:
    """The rows with ``RIVALS``: ``ALONE`` for the only row of its key,
    ``BEATEN`` for one with a worse first ranking value than another of its key,
    and ``OPEN`` for rows still to be compared.

    Several keys are grouped by one hash. Rows that share it by chance stay open.
    """
    single, top = len(keys) == 1, F.col(order[0].column)
    ranked = single and order[0].descending
    group = F.col(keys[0]) if single else F.xxhash64(*keys)
    best = [F.max(top).alias("_top")] if ranked else []
    shared = df.groupBy(group.alias("_group")).agg(F.count(F.lit(1)).alias("_n"), *best).where("_n > 1").drop("_n").withColumn("_shared", F.lit(True))
    held = shared if materialize is None else materialize("shared_keys", shared)
    if held is not shared and held.count() <= BROADCAST_KEYS:
        held = F.broadcast(held)
    state = F.when(F.col("_shared").isNull(), ALONE)
    if ranked:
        state = state.when((top < F.col("_top")) | (top.isNull() & F.col("_top").isNotNull()), BEATEN)
    same = group.eqNullSafe(F.col("_group")) if single else group == F.col("_group")
    return df.join(held, same, "left").select(*df.columns, state.otherwise(OPEN).alias(RIVALS))


def compare_rows(counted: DataFrame, keys: list[str], order: list[By],
                 materialize: Callable[[str, DataFrame], DataFrame] | None = None) -> tuple[DataFrame, DataFrame]:
    """The first row per key in ``order`` and all other rows."""
    kept = best_per_key(counted, keys, order)
    if materialize is not None:
        kept = materialize("winners", kept)
    # Counted rows minus one copy of each winner, as a signed sum per row.
    signed = counted.unionByName(kept.withColumn(COPIES, F.lit(-1).cast("long")))
    return kept, expand_copies(signed.groupBy(*kept.columns).agg(F.sum(COPIES).alias(COPIES)))


def compare_known_rows(rows: DataFrame, keys: list[str], order: list[By], row_key: list[str],
                       materialize: Callable[[str, DataFrame], DataFrame] | None = None) -> tuple[DataFrame, DataFrame]:
    """As ``compare_rows``, for rows that the columns ``row_key`` tell apart.
    Only these columns of the first rows are passed on, so the rows themselves
    are neither grouped nor shuffled as a whole."""
    ranked = {t.column for t in order} | set(keys)
    ties = [] if {*row_key} <= ranked else [By(c) for c in rows.columns if c not in ranked]
    rank = F.struct(*rank_fields(rows, order + ties), F.struct(*row_key).alias("_row"))
    first = rows.groupBy(*keys).agg(F.min(rank).alias("_best")).select("_best._row.*", F.lit(True).alias("_first"))
    held = first if materialize is None else materialize("winners", first)
    if held is not first and held.count() <= BROADCAST_KEYS:
        held = F.broadcast(held)
    told = rows.join(held, row_key, "left").select(*rows.columns, "_first")
    return told.where("_first is not null").drop("_first"), told.where("_first is null").drop("_first")


def keep_best(df: DataFrame, keys: list[str], order: list[By], reason: str,
              materialize: Callable[[str, DataFrame], DataFrame] | None = None,
              stored_input: bool = False, distinct_input: bool = False, row_key: list[str] | None = None) -> Split:
    """Per key keep the first row in ``order``; every other row fails with
    ``reason``, even when it ties. Kept plus failed equals the input as bags.

    When ``stored_input`` says the input is a stored table, it is read twice:
    for the keys that several rows share, and to mark the rows by them.
    Otherwise the input is evaluated once, as counted rows, and both sides
    derive from those. ``materialize(part, df)`` may store the ``shared_keys``,
    the ``marked`` rows and the ``winners`` among those that had to be compared
    (stored input), or the ``counted`` rows (otherwise).
    ``distinct_input`` says no two input rows are identical, so every row
    counts once and the counting aggregate is skipped. ``row_key`` names columns
    without nulls that no two input rows share, if there are any; with a stored
    input, rows are then told apart by them alone.
    """
    once = F.lit(1).cast("long")
    if not stored_input:
        counted = df.withColumn(COPIES, once) if distinct_input else count_copies(df)
        kept, losers = compare_rows(materialize("counted", counted) if materialize else counted, keys, order)
        return Split(kept, losers.withColumn(FAIL_REASON, F.lit(reason)))
    marked = mark_rivals(df, keys, order, materialize)
    if materialize is not None:
        marked = materialize("marked", marked)
    alone, beaten, rest = (marked.where(F.col(RIVALS) == state).drop(RIVALS) for state in (ALONE, BEATEN, OPEN))
    if row_key:
        kept, losers = compare_known_rows(rest, keys, order, row_key, materialize)
    else:
        kept, losers = compare_rows(rest.withColumn(COPIES, once), keys, order, materialize)
    return Split(alone.unionByName(kept), beaten.unionByName(losers).withColumn(FAIL_REASON, F.lit(reason)))
