"""Releases of a table in which every row has a number of look-alikes."""

from __future__ import annotations

from collections.abc import Callable
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each detail has a list of levels, from full detail to none. A level gives the
# columns that it shows; null stands for a column that it hides.
Levels = dict[str, list[dict[str, Column]]]
Setting = tuple[int, ...]


def shown(setting: Setting, levels: Levels) -> dict[str, Column]:
    return {column: value for level, detail in zip(setting, levels.values(), strict=True) for column, value in detail[level].items()}


def coded_views(rows: DataFrame, fixed: list[str], levels: Levels, settings: list[Setting]) -> DataFrame:
    """What each row shows under each setting, as a 64-bit hash ``view`` with the
    setting's place in the list. Details are hashed on their own first, so that
    nulls in different columns differ."""

    def code(values: list[Column]) -> Column:
        return F.xxhash64(*[F.xxhash64(v) for v in values])

    details = {(name, n): f"{name}_{n}" for name, detail in levels.items() for n in range(len(detail))}
    coded = rows.select(code([F.col(c) for c in fixed]).alias("fixed"), *[code(list(levels[name][n].values())).alias(alias) for (name, n), alias in details.items()])
    views = [F.xxhash64("fixed", *[details[name, n] for name, n in zip(levels, setting, strict=True)]) for setting in settings]
    return coded.select(F.posexplode(F.array(*views)).alias("setting", "view"))


def safe_rows(rows: DataFrame, fixed: list[str], levels: Levels, settings: list[Setting], least: int) -> dict[Setting, int]:
    """How many rows have at least ``least`` look-alikes, themselves included,
    under each setting, in one pass over the rows. Only hashes are shuffled, as
    each row is counted under every setting."""
    alike = coded_views(rows, fixed, levels, settings).groupBy("setting", "view").agg(F.count(F.lit(1)).alias("n"))
    # A number for each setting, of which there are a few dozen.
    found = {r["setting"]: r["n"] for r in alike.where(F.col("n") >= least).groupBy("setting").agg(F.sum("n").alias("n")).collect()}
    return {s: found.get(n, 0) for n, s in enumerate(settings)}


def least_lowered(rows: DataFrame, fixed: list[str], levels: Levels, least: int, share: float, prefer: Callable[[Setting], tuple]) -> Setting:
    """The setting with the fewest steps below full detail under which
    ``share`` of the rows or more are safe; ties go to the most safe rows, then
    to the smallest ``prefer``. Without such a setting, the lowest one.

    Lowering a detail never makes a row unsafe, so usable numbers of steps have
    no gaps, and halving finds the smallest in a few passes.
    """
    total = rows.count()
    by_steps: dict[int, list[Setting]] = {}
    for setting in product(*(range(len(detail)) for detail in levels.values())):
        by_steps.setdefault(sum(setting), []).append(setting)
    low, high = 0, max(by_steps)
    best = by_steps[high][0]
    while low <= high:
        steps = (low + high) // 2
        safe = safe_rows(rows, fixed, levels, by_steps[steps], least)
        usable = [s for s, n in safe.items() if n >= share * total]
        if usable:
            best, high = min(usable, key=lambda s: (-safe[s], prefer(s))), steps - 1
        else:
            low = steps + 1
    return best


def split_by_look_alikes(rows: DataFrame, fixed: list[str], levels: Levels, setting: Setting, least: int) -> tuple[DataFrame, DataFrame]:
    """The safe rows as they may be released, repeats kept, and the others in
    full detail. Look-alikes are counted before they are joined, so groups of
    any size are spread over tasks; nulls are equal."""
    view = shown(setting, levels)
    marked = rows.select(F.struct(*rows.columns).alias("row"), F.struct(*fixed, *[value.alias(c) for c, value in view.items()]).alias("view"))
    rare = marked.groupBy("view").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") < least).select(F.col("view").alias("rare"))
    same = F.col("view").eqNullSafe(F.col("rare"))
    return marked.join(rare, same, "left_anti").select("view.*"), marked.join(rare, same, "left_semi").select("row.*")
