"""Batch jobs that write outputs: the whole default run and the three staged
runs (ingest, clean, transform) linked only by their written tables.

Outputs are dataset folders under a caller-given root. Frames that several
outputs share are written once as parquet work tables under a new
``_work-...`` folder and read back, which both avoids recomputing them and cuts
their lineage, so a lost executor only recomputes from the last work table.
The work folder is removed when the job ends.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from resaleflow.operators.derive import hash_identifier
from resaleflow.operators.profile import profile_report
from resaleflow.plans import preset as P
from resaleflow.plans import tables
from resaleflow.plans.default_order import (
    HASHED, IDENTIFIER, DefaultRun, IdentifierStages, StagedRun, all_rejects,
)
from resaleflow.sources import extracts as X
from resaleflow.sources import stage_io as io

# Written outputs of a run, in inventory order.
OUTPUTS = [
    "combined", "cleaned", "transformed", "hashed", "failed_validation", "failed_duplicates",
    "failed_anomalies", "failed_cleaning", "failed_transform_duplicates", "failed_records",
]
CLEANING_STAGE_REJECTS = ["failed_validation", "failed_cleaning", "failed_duplicates", "failed_anomalies"]

_S, _D, _I = T.StringType(), T.DoubleType(), T.IntegerType()


def _schema(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


# Declared schemas for reloading written stage tables.
COMBINED_SCHEMA = _schema([("month", T.DateType())] + [(c, _S) for c in P.COMBINED_COLUMNS[1:]])
CLEANED_SCHEMA = _schema([
    ("month", T.DateType()), ("town", _S), ("flat_type", _S), ("block", _S), ("street_name", _S),
    ("storey_range", _S), ("floor_area_sqm", _D), ("flat_model", _S), ("lease_commence_date", _I),
    ("resale_price", _D), ("remaining_lease", _S), ("lease_end_year", _I),
])
TRANSFORMED_SCHEMA = _schema([(f.name, f.dataType) for f in CLEANED_SCHEMA.fields] + [(IDENTIFIER, _S)])
HASHED_SCHEMA = _schema([(f.name, f.dataType) for f in CLEANED_SCHEMA.fields] + [(HASHED, _S)])
REJECT_SCHEMA = _schema([(f.name, f.dataType) for f in CLEANED_SCHEMA.fields] + [(IDENTIFIER, _S), ("fail_reason", _S)])


def output_order() -> list:
    """Written order of the transformed and hashed tables."""
    return [F.col("month").asc_nulls_last(), F.col("town").asc_nulls_last(), F.col("block").asc_nulls_last()]


def price_order() -> list:
    """Written order of the cleaned table. The columns after the price only
    split rows of one price over tasks."""
    return [F.col(P.PRICE).desc_nulls_last(), *(F.col(c).asc_nulls_last() for c in ("month", "town", "block", "street_name"))]


def ordered_hashes(run: IdentifierStages) -> DataFrame:
    """The hashed table in its written order. Rows are hashed once they are
    sorted, because the digests are longer than all other columns together."""
    return hash_identifier(run.transformed.orderBy(*output_order()), IDENTIFIER, HASHED)


class WorkTables:
    """Parquet work tables in a new folder below ``root``, removed together at
    the end."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = f"{root.rstrip('/')}/_work-{uuid.uuid4().hex[:12]}"
        self.made = False

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        path = f"{self.folder}/{name}"
        df.write.parquet(path, compression="zstd")
        self.made = True
        return self.spark.read.parquet(path)

    def remove(self) -> None:
        if self.made:
            io.remove(self.spark, self.folder)


def stage_summary(combined: DataFrame, failures: dict[str, DataFrame]) -> DataFrame:
    """Rows in, rejected and out per stage of the default order. The lease
    stage rejects nothing. One count per table, then running sums over the
    six stage rows."""
    stages = [("validation", "failed_validation"), ("cleaning", "failed_cleaning"), ("lease", None),
              ("duplicates", "failed_duplicates"), ("anomalies", "failed_anomalies"),
              ("identifier", "failed_transform_duplicates")]
    counts = combined.agg(F.count(F.lit(1)).alias("_n")).select(
        F.lit("combined").alias("stage"), F.lit(0).alias("position"), F.col("_n").cast("bigint").alias("rows_rejected")
    )
    parts = [counts]
    for i, (stage, table) in enumerate(stages, start=1):
        if table is None:
            parts.append(counts.select(
                F.lit(stage).alias("stage"), F.lit(i).alias("position"), F.lit(0).cast("bigint").alias("rows_rejected")))
        else:
            parts.append(failures[table].agg(F.count(F.lit(1)).alias("_n")).select(
                F.lit(stage).alias("stage"), F.lit(i).alias("position"), F.col("_n").cast("bigint").alias("rows_rejected")))
    rows = reduce(DataFrame.unionByName, parts)
    # Six stage rows and one total: a single small window.
    w = Window.orderBy("position").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.max(F.when(F.col("position") == 0, F.col("rows_rejected"))).over(Window.partitionBy(F.lit(1)))
    done = F.sum(F.when(F.col("position") > 0, F.col("rows_rejected")).otherwise(0)).over(w)
    return (
        rows.select("stage", "position", "rows_rejected", total.alias("_total"), done.alias("_done"))
        .where(F.col("position") > 0)
        .select(
            "stage", F.col("position").cast("int"),
            (F.col("_total") - F.col("_done") + F.col("rows_rejected")).cast("bigint").alias("rows_in"),
            "rows_rejected",
            (F.col("_total") - F.col("_done")).cast("bigint").alias("rows_out"),
        )
    )


@dataclass
class RunOutputs:
    root: str
    fmt: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"


def run_full(spark: SparkSession, table_dir: str, out_root: str, fmt: str = "parquet", strict: bool = False) -> RunOutputs:
    """The whole default job: combine, profile, validate, clean, lease, dedupe,
    anomalies, identifiers, identifier dedupe and hashing; write the ten
    outputs, the profile and the stage summary. With ``strict`` a month text that
    does not parse ends the job.

    Each run writes a set of its own below ``out_root`` and names it in a record
    when it is complete, so readers of ``latest_run`` never see half a run.
    Earlier sets stay until their owner removes them."""
    out = RunOutputs(io.new_version_path(out_root, "run"), fmt)
    work = WorkTables(spark, out_root)

    def written(name: str, df: DataFrame) -> DataFrame:
        """Writes an output that later steps read, from there if it is parquet."""
        if fmt == "parquet":
            io.write_table(df, out.path(name), fmt)
            return spark.read.parquet(out.path(name))
        df = work.keep(name, df)
        io.write_table(df, out.path(name), fmt)
        return df

    try:
        combined = written("combined", tables.combined(spark, table_dir, strict))
        io.write_table(profile_report(combined), out.path("profile"), "parquet")

        run = DefaultRun(combined, keep=work.keep)
        # Each reject table is computed once; the distinct union and the stage
        # counts read it back.
        failures = {name: written(name, df) for name, df in run.stage_failures().items()}
        io.write_table(run.cleaned.orderBy(*price_order()), out.path("cleaned"), fmt)
        io.write_table(run.transformed.orderBy(*output_order()), out.path("transformed"), fmt)
        io.write_table(ordered_hashes(run), out.path("hashed"), fmt)
        io.write_table(all_rejects(failures), out.path("failed_records"), fmt)
        io.write_table(stage_summary(combined, failures), out.path("run_summary"), "parquet")
        record = spark.createDataFrame([(out.root.rsplit("/", 1)[-1], fmt)], "folder string, format string")
        io.write_version(record, out_root, "complete")
    finally:
        work.remove()
    return out


def latest_run(spark: SparkSession, out_root: str) -> RunOutputs | None:
    """The outputs of the last complete run below ``out_root``, if there is one."""
    record = io.latest_committed_version(spark, out_root, "complete")
    if record is None:
        return None
    folder, fmt = spark.read.parquet(record).first()
    return RunOutputs(f"{out_root.rstrip('/')}/run/{folder}", fmt)


def read_output(spark: SparkSession, out: RunOutputs, name: str) -> DataFrame:
    schema = {
        "combined": COMBINED_SCHEMA, "cleaned": CLEANED_SCHEMA, "transformed": TRANSFORMED_SCHEMA,
        "hashed": HASHED_SCHEMA,
    }.get(name)
    if schema is None:
        schema = reject_schema(name)
    return io.read_table(spark, out.path(name), schema, out.fmt)


def reject_schema(name: str) -> T.StructType:
    """Declared schema of a reject table of the default order."""
    if name == "failed_validation":
        return _schema([(f.name, f.dataType) for f in COMBINED_SCHEMA.fields] + [("fail_reason", _S)])
    if name == "failed_cleaning":
        fields = [(f.name, f.dataType) for f in COMBINED_SCHEMA.fields]
        fields = [(n, _D if n in (P.AREA, P.PRICE) else t) for n, t in fields]
        return _schema(fields + [("fail_reason", _S)])
    if name in ("failed_duplicates", "failed_anomalies"):
        return _schema([(f.name, f.dataType) for f in CLEANED_SCHEMA.fields] + [("fail_reason", _S)])
    if name == "failed_transform_duplicates":
        return _schema([(f.name, f.dataType) for f in TRANSFORMED_SCHEMA.fields] + [("fail_reason", _S)])
    return REJECT_SCHEMA


def output_inventory(spark: SparkSession, out: RunOutputs) -> DataFrame:
    """Row count of each written output, or null where it is missing."""
    parts = []
    for name in OUTPUTS:
        if io.committed(spark, out.path(name)):
            df = read_output(spark, out, name)
            parts.append(df.agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
                         .select(F.lit(name).alias("output"), F.lit(True).alias("present"), "rows"))
        else:
            parts.append(spark.range(1).select(F.lit(name).alias("output"), F.lit(False).alias("present"),
                                               F.lit(None).cast("bigint").alias("rows")))
    return reduce(DataFrame.unionByName, parts)


def reconcile_counts(spark: SparkSession, out: RunOutputs) -> DataFrame:
    """combined - cleaning-stage rejects = cleaned, from the written tables;
    a missing reject table counts 0."""
    inv = output_inventory(spark, out)
    n = lambda name: F.sum(F.when(F.col("output") == name, F.coalesce("rows", F.lit(0)))).cast("bigint")
    return inv.agg(
        n("combined").alias("combined_rows"),
        sum((F.coalesce(n(t), F.lit(0)) for t in CLEANING_STAGE_REJECTS), F.lit(0)).cast("bigint").alias("rejected_rows"),
        n("cleaned").alias("cleaned_rows"),
    ).withColumn("balanced", (F.col("combined_rows") - F.col("rejected_rows")) == F.col("cleaned_rows"))


def output_audit(spark: SparkSession, out: RunOutputs) -> DataFrame:
    """One row per named check over a finished run's written outputs."""
    from resaleflow.operators.audit import all_true

    inv = output_inventory(spark, out)
    rec = reconcile_counts(spark, out)
    parts = [
        rec.select(F.lit("reconcile").alias("check"), F.col("balanced").alias("passed"),
                   F.format_string("combined %d - rejected %d vs cleaned %d", "combined_rows", "rejected_rows",
                                   "cleaned_rows").alias("detail")),
        inv.agg(F.bool_and("present").alias("passed"), F.count_if(~F.col("present")).alias("_missing"))
        .select(F.lit("outputs_present").alias("check"), "passed",
                F.format_string("%d of %d outputs missing", "_missing", F.lit(len(OUTPUTS))).alias("detail")),
    ]
    has_t = io.committed(spark, out.path("transformed"))
    has_h = io.committed(spark, out.path("hashed"))
    if has_t:
        t = read_output(spark, out, "transformed")
        parts.append(t.agg(all_true(F.col(IDENTIFIER).startswith("S")).alias("passed"),
                           F.count_if(~F.col(IDENTIFIER).startswith("S")).alias("_bad"))
                     .select(F.lit("identifier_prefix").alias("check"), "passed",
                             F.format_string("%d identifiers without prefix S", "_bad").alias("detail")))
        parts.append(t.agg(F.count(F.lit(1)).alias("_n"), F.count_distinct(IDENTIFIER).alias("_d"))
                     .select(F.lit("identifier_unique").alias("check"), (F.col("_n") == F.col("_d")).alias("passed"),
                             F.format_string("%d rows, %d distinct identifiers", "_n", "_d").alias("detail")))
    if has_h:
        h_text = spark.read.options(**io.CSV_READ_OPTIONS).csv(out.path("hashed")) if out.fmt == "csv" \
            else spark.read.parquet(out.path("hashed"))
        plain = IDENTIFIER in h_text.columns
        h = read_output(spark, out, "hashed")
        parts.append(h.agg(all_true(F.length(HASHED) == 64).alias("passed"),
                           F.count_if(F.length(HASHED) != 64).alias("_bad"))
                     .select(F.lit("hash_length").alias("check"), "passed",
                             F.format_string("%d hashes not 64 characters", "_bad").alias("detail")))
        parts.append(h.agg(F.count(F.lit(1)).alias("_n"), F.count_distinct(HASHED).alias("_d"))
                     .select(F.lit("hash_unique").alias("check"), (F.col("_n") == F.col("_d")).alias("passed"),
                             F.format_string("%d rows, %d distinct hashes", "_n", "_d").alias("detail")))
        parts.append(h.agg(F.count(F.lit(1)).alias("_n")).select(
            F.lit("plain_identifier_absent").alias("check"), F.lit(not plain).alias("passed"),
            F.lit("hashed columns: " + ", ".join(h_text.columns)).alias("detail")))
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- staged runs
#
# Each staged run writes its outputs as new versions and, last, a stage
# record naming them. The next stage reads the newest committed record, so
# it only ever sees complete outputs, and a rerun after a stop simply writes
# fresh versions and a fresh record.

RECORD_SCHEMA = "output string, path string"


def _write_record(spark: SparkSession, root: str, stage: str, paths: dict[str, str]) -> str:
    record = spark.createDataFrame(list(paths.items()), RECORD_SCHEMA)
    return io.write_version(record.coalesce(1), f"{root}/_stages", stage, "parquet")


def stage_paths(spark: SparkSession, root: str, stage: str) -> dict[str, str]:
    """Outputs of the newest committed run of ``stage``."""
    latest = io.latest_committed_version(spark, f"{root}/_stages", stage)
    if latest is None:
        raise FileNotFoundError(f"no committed run of stage {stage} under {root}")
    return {r["output"]: r["path"] for r in spark.read.parquet(latest).collect()}


def run_ingest(spark: SparkSession, table_dir: str, root: str, fmt: str = "parquet", strict: bool = False) -> dict[str, str]:
    """Combine the listed extracts, write the combined table and the ingest
    report (rows each cutoff removed, shape and month span). With ``strict`` a
    month text that does not parse ends the job."""
    srcs = tables.sources(spark, table_dir)
    combined = tables.combined(spark, table_dir, strict)
    paths = {"combined": io.write_version(combined, root, "combined", fmt)}
    reloaded = io.read_table(spark, paths["combined"], COMBINED_SCHEMA, fmt)
    cut = X.source_row_counts(spark, srcs, P.PERIOD).select("source_table", "cutoff_dropped")
    paths["cutoff_report"] = io.write_version(cut, root, "cutoff_report", "parquet")
    shape = reloaded.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), F.lit(len(reloaded.columns)).alias("columns"),
        F.min("month").alias("min_month"), F.max("month").alias("max_month"),
    )
    paths["ingest_report"] = io.write_version(shape, root, "ingest_report", "parquet")
    _write_record(spark, root, "ingest", paths)
    return paths


def run_clean_staged(spark: SparkSession, root: str, fmt: str = "parquet") -> dict[str, str]:
    """Reload the newest combined table, profile it and run the staged
    order; write the cleaned table and the four reject tables."""
    combined_path = stage_paths(spark, root, "ingest")["combined"]
    combined = io.read_table(spark, combined_path, COMBINED_SCHEMA, fmt)
    work = WorkTables(spark, root)
    try:
        paths = {"profile": io.write_version(profile_report(combined), root, "profile", "parquet")}
        run = StagedRun(combined, keep=work.keep)
        paths["cleaned"] = io.write_version(run.cleaned.orderBy(*price_order()), root, "cleaned", fmt)
        for name, df in run.cleaning_failures().items():
            paths[name] = io.write_version(df, root, name, fmt)
        _write_record(spark, root, "clean", paths)
    finally:
        work.remove()
    return paths


def run_transform_staged(spark: SparkSession, root: str, fmt: str = "parquet") -> dict[str, str]:
    """Reload the newest cleaned table, derive and dedupe identifiers, and
    write the transformed, hashed and identifier reject tables."""
    cleaned = io.read_table(spark, stage_paths(spark, root, "clean")["cleaned"], CLEANED_SCHEMA, fmt)
    work = WorkTables(spark, root)
    try:
        run = StagedRun(cleaned, cleaned=cleaned, keep=work.keep)
        paths = {
            "transformed": io.write_version(run.transformed.orderBy(*output_order()), root, "transformed", fmt),
            "hashed": io.write_version(ordered_hashes(run), root, "hashed", fmt),
            "failed_transform_duplicates": io.write_version(run.failed_transform_duplicates, root,
                                                            "failed_transform_duplicates", fmt),
        }
        _write_record(spark, root, "transform", paths)
    finally:
        work.remove()
    return paths
