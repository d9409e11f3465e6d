"""The default stage order and the staged order, as lazy DataFrames.

Default order: validate → clean → lease terms → business-key dedupe →
price anomalies → identifier → identifier dedupe → hash.

Staged order (the separate clean script): validate → lease terms →
business-key dedupe on the raw text → price anomalies on the raw groups →
clean; then the same identifier stages over the cleaned table.

Each run object builds every stage's passed and failed frames once, lazily;
nothing runs until a frame is written or collected. ``carry`` columns ride
along untouched: they are excluded from normalisation and business keys and
are used only to trace rows (for instance their source extract).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resaleflow.functions.text import to_number, to_year
from resaleflow.operators.clean import clean_records, normalize_columns, string_columns
from resaleflow.operators.dedupe import By, keep_best
from resaleflow.operators.derive import hash_identifier, lease_terms, with_resale_identifier
from resaleflow.operators.outliers import STAT_COLUMNS, price_zscores
from resaleflow.operators.rules import FAIL_REASON, Split, split_by_rules, split_on
from resaleflow.plans import preset as P

IDENTIFIER = "resale_identifier"
HASHED = "resale_identifier_hashed"


def _data(df: DataFrame, carry: list[str]) -> list[str]:
    return [c for c in df.columns if c not in carry]


Keep = Callable[[str, DataFrame], DataFrame]


def _lazy(name: str, df: DataFrame) -> DataFrame:
    return df


class IdentifierStages:
    """Identifier, identifier dedupe and hash over a cleaned table.

    ``distinct_cleaned`` says the cleaned rows are known to be distinct,
    which business-key dedupe guarantees when it runs last on the final
    text, as in the default order.

    ``keep(name, df)`` is called on the frames that several outputs share;
    a job passes one that stores them as written tables so they are
    computed once, while queries keep everything lazy.
    """

    carry: list[str]
    keep: Keep = staticmethod(_lazy)
    averages_bounded: bool = False
    distinct_cleaned: bool = False
    # Carried columns that no two rows share, where rows are traced.
    row_key: list[str] | None = None

    @property
    def stored(self) -> bool:
        """Whether shared frames are stored, making inputs cheap to re-read."""
        return self.keep is not _lazy

    def _parts(self, name: str) -> Callable[[str, DataFrame], DataFrame] | None:
        """Stores what dedupe reads more than once; the marked rows under ``name``."""
        return (lambda part, df: self.keep(name if part == "marked" else f"{name}_{part}", df)) if self.stored else None

    @property
    def cleaned(self) -> DataFrame:
        raise NotImplementedError

    @cached_property
    def identified(self) -> DataFrame:
        return with_resale_identifier(self.cleaned, averages_bounded=self.averages_bounded,
                                      materialize=lambda df: self.keep("average_prices", df))

    @cached_property
    def identifier_split(self) -> Split:
        # Highest price first, then every other column ascending, nulls last.
        return keep_best(self.identified, [IDENTIFIER], [By(P.PRICE, descending=True)], P.IDENTIFIER_DUPLICATE,
                         materialize=self._parts("transformed"), stored_input=self.stored,
                         distinct_input=self.distinct_cleaned, row_key=self.row_key)

    @property
    def transformed(self) -> DataFrame:
        return self.identifier_split.passed

    @property
    def failed_transform_duplicates(self) -> DataFrame:
        return self.identifier_split.failed

    @property
    def hashed(self) -> DataFrame:
        return hash_identifier(self.transformed, IDENTIFIER, HASHED)


class DefaultRun(IdentifierStages):
    """The default order over a combined table."""

    averages_bounded = True
    # No two kept rows share every column but price, so none are identical.
    distinct_cleaned = True

    def __init__(self, combined: DataFrame, carry: list[str] | None = None, tie_order: list[By] | None = None,
                 keep: Keep | None = None, row_key: list[str] | None = None):
        self.combined = combined
        self.row_key = row_key
        self.carry = carry or []
        # Extra ordering among rows tied on price in business-key dedupe;
        # tied rows are identical in their data, so only traced runs need it.
        self.tie_order = tie_order or []
        self.keep = keep or _lazy

    @cached_property
    def validation(self) -> Split:
        return split_by_rules(self.combined, P.field_rules())

    @cached_property
    def cleaning(self) -> Split:
        text = [c for c in string_columns(self.validation.passed) if c not in self.carry]
        return clean_records(self.validation.passed, P.PRICE, P.AREA, *P.AREA_BOUNDS,
                             reason=P.CLEANING_FAILED, text_columns=text,
                             materialize=lambda df: self.keep("normalised", df))

    @cached_property
    def leased(self) -> DataFrame:
        return lease_terms(self.cleaning.passed)

    def business_keys(self, df: DataFrame) -> list[str]:
        return [c for c in _data(df, self.carry) if c != P.PRICE]

    @cached_property
    def duplicates(self) -> Split:
        df = self.leased
        return keep_best(df, self.business_keys(df), [By(P.PRICE, descending=True)] + self.tie_order,
                         P.DUPLICATE_KEY, materialize=self._parts("deduplicated"),
                         stored_input=self.stored, row_key=self.row_key)

    @cached_property
    def scored(self) -> DataFrame:
        # Validation fixes town and flat type to finite lists, so the
        # statistics have at most 26 x 8 rows and are broadcast.
        return price_zscores(self.duplicates.passed, P.ANOMALY_KEYS, P.PRICE, P.Z_LIMIT, P.PRICE_FLOOR,
                             stats_bounded=True, materialize=lambda df: self.keep("price_stats", df))

    @cached_property
    def anomalies(self) -> Split:
        split = split_on(self.scored, F.col("is_anomalous"), P.ANOMALOUS)
        drop = STAT_COLUMNS + ["is_anomalous"]
        return Split(split.passed.drop(*drop), split.failed.drop(*drop))

    @property
    def cleaned(self) -> DataFrame:
        return self.anomalies.passed

    def stage_failures(self) -> dict[str, DataFrame]:
        """The five reject tables, by output name."""
        return {
            "failed_validation": self.validation.failed,
            "failed_cleaning": self.cleaning.failed,
            "failed_duplicates": self.duplicates.failed,
            "failed_anomalies": self.anomalies.failed,
            "failed_transform_duplicates": self.failed_transform_duplicates,
        }


class StagedRun(IdentifierStages):
    """The staged order over a (reloaded) combined table."""

    def __init__(self, combined: DataFrame, carry: list[str] | None = None, tie_order: list[By] | None = None,
                 cleaned: DataFrame | None = None, keep: Keep | None = None, row_key: list[str] | None = None):
        self.combined = combined
        self.row_key = row_key
        self.carry = carry or []
        self.tie_order = tie_order or []
        self._cleaned = cleaned
        self.keep = keep or _lazy

    @cached_property
    def validation(self) -> Split:
        return split_by_rules(self.combined, P.field_rules())

    @cached_property
    def leased(self) -> DataFrame:
        # Dedupe ranks on the price coerced to a number, kept from then on.
        return self.keep("leased", lease_terms(self.validation.passed).withColumn(P.PRICE, to_number(P.PRICE)))

    @cached_property
    def duplicates(self) -> Split:
        # Dedupe on the validated, un-normalised text.
        df = self.leased
        keys = [c for c in _data(df, self.carry) if c != P.PRICE]
        return keep_best(df, keys, [By(P.PRICE, descending=True)] + self.tie_order, P.DUPLICATE_KEY,
                         materialize=self._parts("deduplicated"), stored_input=self.stored, row_key=self.row_key)

    @cached_property
    def scored(self) -> DataFrame:
        # Groups are the raw text of town and flat type; their number is
        # not bounded up front, so adaptive execution sizes the join.
        return price_zscores(self.duplicates.passed, P.ANOMALY_KEYS, P.PRICE, P.Z_LIMIT, P.PRICE_FLOOR,
                             materialize=lambda df: self.keep("price_stats", df))

    @cached_property
    def anomalies(self) -> Split:
        split = split_on(self.scored, F.col("is_anomalous"), P.ANOMALOUS)
        drop = STAT_COLUMNS + ["is_anomalous"]
        return Split(split.passed.drop(*drop), split.failed.drop(*drop))

    @cached_property
    def cleaning(self) -> Split:
        df = self.anomalies.passed
        text = [c for c in string_columns(df) if c not in self.carry]
        return clean_records(df, P.PRICE, P.AREA, *P.AREA_BOUNDS, reason=P.CLEANING_FAILED, text_columns=text,
                             materialize=lambda df: self.keep("normalised", df))

    @property
    def cleaned(self) -> DataFrame:
        if self._cleaned is not None:
            return self._cleaned
        return self.cleaning.passed.select(*self.anomalies.passed.columns)

    def cleaning_failures(self) -> dict[str, DataFrame]:
        """The reject tables of the stages up to the cleaned table."""
        return {
            "failed_validation": self.validation.failed,
            "failed_duplicates": self.duplicates.failed,
            "failed_anomalies": self.anomalies.failed,
            "failed_cleaning": self.cleaning.failed,
        }

    def stage_failures(self) -> dict[str, DataFrame]:
        return self.cleaning_failures() | {"failed_transform_duplicates": self.failed_transform_duplicates}


# Reject columns of the distinct union, in order.
REJECT_COLUMNS = P.CLEANED_COLUMNS + [IDENTIFIER, FAIL_REASON]
REJECT_TYPES = {
    "floor_area_sqm": "double", "resale_price": "double", "lease_commence_date": "int",
    "lease_end_year": "int", IDENTIFIER: "string",
}


def align_reject(df: DataFrame) -> DataFrame:
    """One type per column before the union: numbers still held as text are
    coerced by the number rules, so junk becomes null instead of failing."""
    cols = []
    for c in REJECT_COLUMNS:
        if c not in df.columns:
            cols.append(F.lit(None).cast(REJECT_TYPES.get(c, "string")).alias(c))
            continue
        is_text = dict(df.dtypes)[c] == "string"
        if c in ("floor_area_sqm", "resale_price") and is_text:
            cols.append(to_number(c).alias(c))
        elif c in ("lease_commence_date", "lease_end_year") and is_text:
            cols.append(to_year(c).alias(c))
        else:
            cols.append(F.col(c).cast(REJECT_TYPES.get(c, dict(df.dtypes)[c])).alias(c))
    return df.select(*cols)


# Rejects of the default order that follow business-key dedupe, after which no
# two rows are equal.
DISTINCT_REJECTS = ("failed_anomalies", "failed_transform_duplicates")


def all_rejects(failures: dict[str, DataFrame]) -> DataFrame:
    """Distinct union by column name of the default order's reject tables.

    Each stage has reasons of its own, so equal rows come from one stage. Tables
    known to hold none are not searched for them, unless the union leaves out a
    column that may tell their rows apart."""
    known = [name for name in DISTINCT_REJECTS if name in failures and {*failures[name].columns} <= {*REJECT_COLUMNS}]
    others = [align_reject(df) for name, df in failures.items() if name not in known]
    parts = [reduce(DataFrame.unionByName, others).distinct()] if others else []
    return reduce(DataFrame.unionByName, parts + [align_reject(failures[name]) for name in known])


def normalized_combined(combined: DataFrame) -> DataFrame:
    return normalize_columns(combined)
