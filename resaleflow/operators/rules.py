"""Row rules and splitting a table into passed and failed rows.

A rule is a code and a boolean ``Column``. Every rule is coalesced to false,
so a null test fails the row instead of dropping it from both sides of the
split: every input row lands on exactly one side.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resaleflow.functions.dates import in_period

FAIL_REASON = "fail_reason"


@dataclass(frozen=True)
class Rule:
    """A named row test; ``passes`` is true for a good row."""

    code: str
    passes: Column

    def ok(self) -> Column:
        return F.coalesce(self.passes, F.lit(False))


@dataclass(frozen=True)
class Split:
    """The two sides of a stage: rows that go on and rejected rows with a
    ``fail_reason``."""

    passed: DataFrame
    failed: DataFrame


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_rule(code: str, c: str, lo: dt.date, hi: dt.date) -> Rule:
    return Rule(code, in_period(c, lo, hi))


def allowed_rule(code: str, c: str, allowed: Iterable[str]) -> Rule:
    """Upper-cased, untrimmed text is one of the allowed values."""
    return Rule(code, F.upper(F.col(c)).isin(list(allowed)))


def pattern_rule(code: str, c: str, pattern: str) -> Rule:
    return Rule(code, F.col(c).rlike(pattern))


def reasons(rules: list[Rule]) -> Column:
    """Each broken rule's code followed by ';', in rule order; '' when none."""
    return F.concat_ws("", *[F.when(~r.ok(), F.lit(f"{r.code};")) for r in rules])


def split_by_rules(df: DataFrame, rules: list[Rule]) -> Split:
    """Rows breaking any rule, with every rule they break, and the rest."""
    good = reduce(Column.__and__, [r.ok() for r in rules], F.lit(True))
    return Split(df.where(good), df.where(~good).withColumn(FAIL_REASON, reasons(rules)))


def split_on(df: DataFrame, bad: Column, reason: str) -> Split:
    """Rows where ``bad`` is true fail with ``reason``; a null test passes."""
    flag = F.coalesce(bad, F.lit(False))
    return Split(
        df.where(~flag),
        df.where(flag).withColumn(FAIL_REASON, F.lit(reason)),
    )


def rule_violation_counts(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Rows breaking each rule, one output row per rule, zeros included.

    One pass: a single aggregate of per-rule conditional counts, unpivoted.
    """
    counts = df.agg(*[F.count_if(~r.ok()).alias(f"r{i}") for i, r in enumerate(rules)])
    return counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(r.code).alias("rule"), F.col(f"r{i}").cast("bigint").alias("rows"))
                      for i, r in enumerate(rules)])
        ).alias("x")
    ).select("x.*")
