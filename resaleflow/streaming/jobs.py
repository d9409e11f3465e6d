"""Streaming versions of ingest, the per-row rules and best-per-key upsert.

Extracts are read as streams of arriving parquet or CSV files; the manifest is
a static table read once. Every query keeps its progress in a checkpoint
folder, so a stopped job started again with the same folders resumes where
its last committed micro-batch ended: nothing is lost or written twice.

* ingest appends surviving rows through Spark's file sink, whose commit log
  makes the appends exactly-once;
* row rules write the passed rows and the two reject tables from one
  ``foreachBatch``; each micro-batch replaces its own folder, so a batch that
  is run again after a stop overwrites what it wrote before;
* best per key merges each micro-batch into a new version of a keyed table.

Each CSV file names its columns in its own header, so CSV files cannot share the
one schema that a stream declares. Where the manifest lists a CSV extract, the
stream therefore consists of the names of the files that arrive, and each
micro-batch reads its files as the batch jobs do. A file must be complete when
it appears under its name.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from resaleflow.functions.dates import in_period
from resaleflow.operators.clean import clean_records, string_columns
from resaleflow.operators.dedupe import By, best_per_key
from resaleflow.operators.derive import lease_terms
from resaleflow.operators.rules import split_by_rules
from resaleflow.plans import preset as P
from resaleflow.plans import tables
from resaleflow.plans.jobs import CLEANED_SCHEMA
from resaleflow.session import run_folder
from resaleflow.sources import extracts as X
from resaleflow.sources import stage_io as io

BATCH = "batch_id"
FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
BEST = "best"


def stream_extract(spark: SparkSession, source: X.Source, max_files: int | None = None) -> DataFrame:
    """An extract as a stream of arriving parquet files, every column text.

    A folder is watched as it is; a single-file table is watched through its
    folder with a name filter.
    """
    if source.fmt != "parquet":
        raise ValueError(f"{source.name}: a {source.fmt} extract has no common schema; use run_streaming_file_ingest")
    return _watch(spark, source, "parquet", X.text_schema(X.extract_columns(spark, source)), max_files)


def _watch(spark: SparkSession, source: X.Source, fmt: str, schema: T.StructType | str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    fs, jpath, _ = io._fs(spark, source.path)
    if fs.getFileStatus(jpath).isDirectory():
        return reader.load(source.path)
    folder, name = source.path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).load(folder)


def arriving_files(spark: SparkSession, sources: list[X.Source], max_files: int | None = None) -> DataFrame:
    """The extract and path of each file that arrives; their contents are not read."""
    return X.stack([_watch(spark, s, "binaryFile", FILE_SCHEMA, max_files).select(F.lit(s.name).alias(X.SOURCE_TABLE), "path") for s in sources])


def arrived(files: DataFrame, sources: list[X.Source]) -> list[X.Source]:
    """The extracts that have files in a micro-batch of ``arriving_files``, cut
    down to these files."""
    paths = defaultdict(list)
    for r in files.collect():
        paths[r[X.SOURCE_TABLE]].append(r["path"])
    return [replace(s, files=tuple(sorted(paths[s.name]))) for s in sources if s.name in paths]


def combined_stream(spark: SparkSession, sources: list[X.Source], max_files: int | None = None) -> DataFrame:
    """Arriving rows with tokens nulled, months parsed, cutoffs and the
    period applied, stacked by column name."""
    frames = []
    for s in sources:
        raw = stream_extract(spark, s, max_files)
        frames.append(X.apply_cutoff(raw.select(*X.clean_columns(raw.columns, s)), s))
    stacked = tables.conform(X.stack(frames))
    return stacked.where(in_period("month", *P.PERIOD))


def _run_batches(spark: SparkSession, table_dir: str, write: Callable[[DataFrame, int], None], checkpoint: str,
                 max_files: int | None) -> None:
    """Hand each micro-batch of combined rows to ``write``, whatever the format
    of the extracts. Damaged CSV records are left out, as in the batch jobs."""
    sources = tables.sources(spark, table_dir)

    def write_files(files: DataFrame, batch_id: int) -> None:
        if found := arrived(files, sources):
            write(tables.combined_from(files.sparkSession, found), batch_id)

    by_file = any(s.fmt == "csv" for s in sources)
    stream = arriving_files(spark, sources, max_files) if by_file else combined_stream(spark, sources, max_files)
    _finish(stream.writeStream.foreachBatch(write_files if by_file else write)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_streaming_ingest(spark: SparkSession, table_dir: str, out: str, checkpoint: str,
                         max_files: int | None = None) -> str:
    """Append all currently arrived rows to the combined table at ``out``."""
    stream = combined_stream(spark, tables.sources(spark, table_dir), max_files)
    query = (stream.writeStream.format("parquet").option("path", out)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _finish(query)
    return out


def run_streaming_file_ingest(spark: SparkSession, table_dir: str, out: str, checkpoint: str,
                              max_files: int | None = None) -> dict[str, str]:
    """Append the rows of all currently arrived files, CSV files among them, to
    the table ``combined`` under ``out``. CSV records with more fields than their
    header go to the table ``quarantine`` with their extract and file."""
    paths = {name: f"{out}/{name}" for name in ("combined", "quarantine")}
    sources = tables.sources(spark, table_dir)

    def write_batch(files: DataFrame, batch_id: int) -> None:
        if found := arrived(files, sources):
            session = files.sparkSession
            for name, df in (("combined", tables.combined_from(session, found)), ("quarantine", X.damaged_records(session, found))):
                df.write.mode("overwrite").parquet(f"{paths[name]}/{BATCH}={batch_id}")

    _finish(arriving_files(spark, sources, max_files).writeStream.foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return paths


def row_rule_outputs(batch: DataFrame) -> dict[str, DataFrame]:
    """Validation, cleaning and lease terms over rows judged one at a time."""
    validation = split_by_rules(batch, P.field_rules())
    cleaning = clean_records(validation.passed, P.PRICE, P.AREA, *P.AREA_BOUNDS, reason=P.CLEANING_FAILED,
                             text_columns=string_columns(validation.passed))
    return {
        "passed": lease_terms(cleaning.passed),
        "failed_validation": validation.failed,
        "failed_cleaning": cleaning.failed,
    }


def run_streaming_row_rules(spark: SparkSession, table_dir: str, out: str, checkpoint: str,
                            max_files: int | None = None) -> dict[str, str]:
    """Stream arriving rows through the per-row rules; append passed rows and
    the two reject tables under ``out``."""
    paths = {name: f"{out}/{name}" for name in ("passed", "failed_validation", "failed_cleaning")}

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for name, df in row_rule_outputs(batch).items():
                df.write.mode("overwrite").parquet(f"{paths[name]}/{BATCH}={batch_id}")
        finally:
            batch.unpersist()

    _run_batches(spark, table_dir, write_batch, checkpoint, max_files)
    return paths


def read_batches(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """All micro-batch folders of a table written by ``foreachBatch``."""
    return spark.read.parquet(path).select(*columns)


def run_streaming_best(spark: SparkSession, table_dir: str, out: str, checkpoint: str,
                       max_files: int | None = None) -> str:
    """Keep the highest-priced row per business key as rows arrive.

    Each micro-batch is merged with the newest version of the keyed table at
    ``out`` into a new version. Merging a batch a second time changes nothing,
    so a batch that is run again after a stop does no harm. Of the versions
    that this run writes, the last two stay.
    """
    keys = [c for c in P.CLEANED_COLUMNS if c != P.PRICE]
    written: list[str] = []

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = row_rule_outputs(batch)["passed"].select(*P.CLEANED_COLUMNS)
        held = read_best_table(batch.sparkSession, out)
        best = best_per_key(held.unionByName(rows), keys, [By(P.PRICE, descending=True)])
        written.append(io.write_version(best, out, BEST))
        if len(written) > 2:
            io.remove(spark, written.pop(0))

    _run_batches(spark, table_dir, merge, checkpoint, max_files)
    return out


def read_best_table(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of the keyed table; empty before the first."""
    newest = io.latest_committed_version(spark, path, BEST)
    if newest is None:
        return spark.createDataFrame([], CLEANED_SCHEMA)
    return io.read_table(spark, newest, CLEANED_SCHEMA)


def _folders(spark: SparkSession, label: str) -> tuple[str, str]:
    root = run_folder(spark, label)
    return os.path.join(root, "out"), os.path.join(root, "checkpoint")


def streaming_ingest(spark: SparkSession, table_dir: str) -> DataFrame:
    out, ck = _folders(spark, "streaming-ingest")
    run_streaming_ingest(spark, table_dir, out, ck)
    return spark.read.parquet(out).select(*P.COMBINED_COLUMNS)


def streaming_row_rules(spark: SparkSession, table_dir: str) -> DataFrame:
    out, ck = _folders(spark, "streaming-row-rules")
    paths = run_streaming_row_rules(spark, table_dir, out, ck)
    return read_batches(spark, paths["passed"], P.CLEANED_COLUMNS)


def streaming_business_key_best(spark: SparkSession, table_dir: str) -> DataFrame:
    out, ck = _folders(spark, "streaming-best")
    run_streaming_best(spark, table_dir, out, ck)
    return read_best_table(spark, out)
