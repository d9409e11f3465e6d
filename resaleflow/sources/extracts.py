"""Source extracts: the manifest, per-extract scans and the stacked table.

An extract is one table of raw sales whose columns are all text. The
manifest lists the extracts in reading order with the column holding the
sale month and an optional inclusive lower month bound. Each extract is
scanned on its own with a declared all-text schema and the extracts are
stacked by column name, so extracts whose columns stand in different
places line up correctly.
"""

from __future__ import annotations

import csv
import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from resaleflow.functions.dates import in_period, is_month_text, month_start, parse_month
from resaleflow.functions.text import MISSING_TOKENS, null_tokens
from resaleflow.sources.stage_io import path_exists

MONTH = "month"
SOURCE_TABLE = "source_table"
SOURCE_POSITION = "source_position"
SOURCE_ROW = "source_row"
# The text of a CSV record that does not fit its header, and its file's name.
RECORD, RECORD_FILE = "_record", "_record_file"
TAGS = (SOURCE_TABLE, SOURCE_POSITION, SOURCE_ROW)

# Manifest columns: the extract's table name, its reading order, the column
# holding the sale month and the optional inclusive lower month bound.
MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("source_table", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("date_col", T.StringType()),
        T.StructField("filter_from", T.StringType()),
        T.StructField("date_basis", T.StringType()),
    ]
)


@dataclass(frozen=True)
class Source:
    """One extract to read: where it is, how it is stored and its month rules."""

    name: str
    path: str
    position: int
    date_col: str = MONTH
    filter_from: str | None = None
    fmt: str = "parquet"
    # Set for a CSV extract without line breaks inside fields, whose large files
    # can then be read by several tasks each.
    one_line_records: bool = False
    # The files to read where these are not all files of the extract.
    files: tuple[str, ...] = ()

    @property
    def stored_at(self) -> list[str]:
        return list(self.files) or [self.path]

    @property
    def cutoff(self) -> dt.date | None:
        return month_start(self.filter_from) if self.filter_from else None


def table_path(table_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of a named table inside a directory of tables."""
    return f"{table_dir.rstrip('/')}/{name}.{fmt}"


def read_manifest(spark: SparkSession, table_dir: str, table: str = "resale_manifest") -> list[Source]:
    """The manifest's extracts in reading order. An extract is read from
    ``<name>.parquet``, or from ``<name>.csv`` where only that exists. An
    optional column ``one_line_records`` says that no field of a CSV extract
    holds a line break.

    The manifest is configuration: a handful of rows naming the sources, so
    it is brought to the driver to plan one scan per extract.
    """
    manifest = spark.read.parquet(table_path(table_dir, table))
    one_line = F.col("one_line_records") if "one_line_records" in manifest.columns else F.lit(False)
    rows = (
        manifest.select("source_table", "position", "date_col", "filter_from", F.coalesce(one_line, F.lit(False)).alias("one_line"))
        .orderBy("position")
        .collect()
    )
    found = []
    for r in rows:
        path, csv = (table_path(table_dir, r["source_table"], fmt) for fmt in ("parquet", "csv"))
        is_csv = not path_exists(spark, path) and path_exists(spark, csv)
        found.append(Source(
            name=r["source_table"],
            path=csv if is_csv else path,
            position=int(r["position"]),
            date_col=r["date_col"] or MONTH,
            filter_from=r["filter_from"],
            fmt="csv" if is_csv else "parquet",
            one_line_records=r["one_line"],
        ))
    return found


def extract_columns(spark: SparkSession, source: Source) -> list[str]:
    """Column names of an extract, in their stored order, from its metadata
    (the parquet footer or the CSV header line)."""
    if source.fmt == "csv":
        return spark.read.option("header", True).csv(source.path).columns
    return spark.read.parquet(source.path).columns


def text_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def csv_headers(spark: SparkSession, paths: list[str]) -> dict[tuple[str, ...], list[str]]:
    """The files of a CSV extract by the column names in their first line."""
    # Spark states the path as a URL, in which a plus sign stands for itself.
    file = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    lines = spark.read.text(paths).select(
        "value", file.alias("file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line"))
    firsts = lines.where("block = 0").groupBy("file").agg(F.min_by("value", "line").alias("header")).orderBy("file").collect()
    found: dict[tuple[str, ...], list[str]] = {}
    for r in firsts:
        found.setdefault(tuple(next(csv.reader([r["header"]]))), []).append(r["file"])
    return found


def csv_records(spark: SparkSession, source: Source) -> DataFrame:
    """The records of a CSV extract by column name, whatever the order of the
    columns in each file, and ``RECORD`` and ``RECORD_FILE``: the whole text and
    the file's name of a record that has more fields than its header, else null."""
    frames = []
    for names, files in csv_headers(spark, source.stored_at).items():
        # All fields are parsed even where few columns are asked for, or a record's
        # fields could not be counted.
        rows = spark.read.schema(text_schema([*names, RECORD])).option("columnPruning", False).csv(
            files, header=True, multiLine=not source.one_line_records, escape='"', columnNameOfCorruptRecord=RECORD,
            ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        # Spark keeps the text of records with too few fields as well; those are
        # filled up with nulls.
        outside = F.regexp_replace(RECORD, r'"(?:[^"]|"")*"', "")
        commas = F.length(outside) - F.length(F.replace(outside, F.lit(","), F.lit("")))
        # Spark refuses to read nothing but the text of records, as a count
        # would, so the condition also names a column; that adds zero.
        too_many = commas + F.coalesce(F.length(F.col(f"`{names[0]}`")) * 0, F.lit(0)) >= len(names)
        frames.append(rows.select(*(f"`{c}`" for c in names), F.when(too_many, F.col(RECORD)).alias(RECORD),
                                  F.when(too_many, F.col("_metadata.file_name")).alias(RECORD_FILE)))
    return stack(frames) if frames else spark.createDataFrame([], text_schema([*extract_columns(spark, source), RECORD, RECORD_FILE]))


def damaged_records(spark: SparkSession, sources: list[Source]) -> DataFrame:
    """Records of CSV extracts with more fields than their header, which no
    scan returns: the extract, the file's name and the record's text."""
    found = [csv_records(spark, s).where(F.col(RECORD).isNotNull()).select(
        F.lit(s.name).alias(SOURCE_TABLE), F.url_decode(F.replace(RECORD_FILE, F.lit("+"), F.lit("%2B"))).alias("file"), F.col(RECORD).alias("record"))
        for s in sources if s.fmt == "csv"]
    return stack(found) if found else spark.createDataFrame([], text_schema([SOURCE_TABLE, "file", "record"]))


def scan_extract(spark: SparkSession, source: Source, strict: bool = False) -> DataFrame:
    """The extract's rows exactly as stored, every column declared as text.

    A CSV record with more fields than its header cannot be assigned to
    columns. It is left out, or stops a ``strict`` scan; ``damaged_records``
    lists such records.
    """
    if source.fmt != "csv":
        return spark.read.schema(text_schema(extract_columns(spark, source))).parquet(*source.stored_at)
    records = csv_records(spark, source)
    if strict:
        refused = F.raise_error(F.concat(F.lit(f"{source.name}: record with too many fields: "), RECORD))
        sound = F.when(F.col(RECORD).isNull(), F.lit(True)).otherwise(refused.cast("boolean"))
    else:
        sound = F.col(RECORD).isNull()
    return records.where(sound).drop(RECORD, RECORD_FILE)


def read_extract(
    spark: SparkSession,
    source: Source,
    strict: bool = False,
    tag: bool = False,
) -> DataFrame:
    """Scan an extract, null missing-value tokens and parse the sale month,
    which is called ``month`` whatever the extract calls it.

    With ``tag`` the rows carry ``source_table``, ``source_position`` and
    ``source_row``, a number unique within the extract. It is assigned right
    at the scan, whose splits are fixed by the stored files, so it is the
    same each time the scan is evaluated.
    """
    raw = scan_extract(spark, source, strict)
    cols = clean_columns(raw.columns, source, strict)
    if tag:
        cols += [
            F.lit(source.name).alias(SOURCE_TABLE),
            F.lit(source.position).alias(SOURCE_POSITION),
            F.monotonically_increasing_id().alias(SOURCE_ROW),
        ]
    return raw.select(*cols)


def clean_columns(columns: list[str], source: Source, strict: bool = False) -> list[Column]:
    """An extract's columns with tokens nulled and its sale month parsed as
    ``month``. A column that is called month but is not the sale month is left
    out."""
    return [
        (parse_month(null_tokens(c), strict).alias(MONTH) if c == source.date_col else null_tokens(c).alias(c))
        for c in columns
        if c == source.date_col or c != MONTH
    ]


def stored_rows(spark: SparkSession, sources: list[Source]) -> DataFrame:
    """Every row of every extract with its text exactly as stored, missing-value
    tokens and unparsed months included, tagged with its extract."""
    frames = []
    for s in sources:
        raw = scan_extract(spark, s)
        cols = [F.col(c).alias(MONTH if c == s.date_col else c) for c in raw.columns if c == s.date_col or c != MONTH]
        frames.append(raw.select(F.lit(s.name).alias(SOURCE_TABLE), *cols))
    return stack(frames)


def apply_cutoff(df: DataFrame, source: Source) -> DataFrame:
    """Keep rows at or after the extract's lower month bound, if it has one."""
    if source.cutoff is None:
        return df
    return df.where(F.col(MONTH) >= F.lit(source.cutoff))


def stack(frames: list[DataFrame]) -> DataFrame:
    """Bag union by column name; a column an input lacks becomes null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def union_all_sources(spark: SparkSession, sources: list[Source], strict: bool = False) -> DataFrame:
    """Every row of every extract, tagged with its extract, with no cutoff
    or period filter. Tag columns stand last."""
    frames = [read_extract(spark, s, strict, tag=True) for s in sources]
    stacked = stack(frames)
    data = [c for c in stacked.columns if c not in TAGS]
    return stacked.select(*data, *TAGS)


def combine_sources(
    spark: SparkSession,
    sources: list[Source],
    period: tuple[dt.date, dt.date],
    strict: bool = False,
    tag: bool = False,
) -> DataFrame:
    """Cut each extract at its bound, stack by name and keep the period.

    Rows outside the period, null months included, are dropped rather than
    rejected.
    """
    frames = [apply_cutoff(read_extract(spark, s, strict, tag=tag), s) for s in sources]
    stacked = stack(frames)
    if tag:
        data = [c for c in stacked.columns if c not in TAGS]
        stacked = stacked.select(*data, *TAGS)
    return stacked.where(in_period(MONTH, *period))


def source_row_counts(
    spark: SparkSession, sources: list[Source], period: tuple[dt.date, dt.date]
) -> DataFrame:
    """Per extract: rows read, rows its cutoff removes, rows the period
    removes after that, and rows reaching the combined table."""
    frames = []
    for s in sources:
        df = read_extract(spark, s)
        month = F.col(MONTH)
        kept_by_cutoff = F.lit(True) if s.cutoff is None else F.coalesce(month >= F.lit(s.cutoff), F.lit(False))
        frames.append(
            df.agg(
                F.count(F.lit(1)).alias("rows_read"),
                F.count_if(~kept_by_cutoff).alias("cutoff_dropped"),
                F.count_if(kept_by_cutoff & ~in_period(month, *period)).alias("period_dropped"),
            ).select(F.lit(s.name).alias("source_table"), "*")
        )
    return stack(frames).select(
        "source_table",
        F.col("rows_read").cast("bigint"),
        F.col("cutoff_dropped").cast("bigint"),
        F.col("period_dropped").cast("bigint"),
        (F.col("rows_read") - F.col("cutoff_dropped") - F.col("period_dropped")).cast("bigint").alias("rows_combined"),
    )


def month_parse_failures(spark: SparkSession, sources: list[Source]) -> DataFrame:
    """Per extract, each present month text that is neither a token nor a
    valid month, with the rows carrying it."""
    frames = []
    for s in sources:
        text = F.col(s.date_col)
        frames.append(
            scan_extract(spark, s)
            .where(text.isNotNull() & ~text.isin(list(MISSING_TOKENS)) & ~is_month_text(text))
            .groupBy(text.alias("month_text"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(s.name).alias("source_table"), "month_text", "rows")
        )
    return stack(frames)


def source_schema_alignment(spark: SparkSession, sources: list[Source]) -> DataFrame:
    """For each extract and each column name seen in any extract, the
    column's 1-based place in that extract, or null where it lacks it.

    Built from the extracts' metadata only; no rows are scanned.
    """
    layout = {s.name: extract_columns(spark, s) for s in sources}
    names: list[str] = []
    for cols in layout.values():
        names += [c for c in cols if c not in names]
    rows = [
        (s.name, n, (layout[s.name].index(n) + 1) if n in layout[s.name] else None, n in layout[s.name])
        for s in sources
        for n in names
    ]
    schema = "source_table string, column_name string, position int, present boolean"
    return spark.createDataFrame(rows, schema)


def monthly_row_counts_by_source(spark: SparkSession, sources: list[Source]) -> DataFrame:
    """Raw rows per extract and parsed month (null for missing or malformed
    months), with no cutoff or period filter."""
    return (
        union_all_sources(spark, sources)
        .groupBy(SOURCE_TABLE, MONTH)
        .agg(F.count(F.lit(1)).alias("rows"))
    )
