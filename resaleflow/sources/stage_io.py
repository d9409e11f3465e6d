"""Writing and reloading stage tables.

Stage tables are parquet, or headed CSV for tools that need it. CSV options
are chosen so that a round trip loses little: quotes are doubled, fields may
span lines and edge white space is neither trimmed on write nor on read. Only
empty text comes back as null, because Spark's CSV reader cannot tell the two
apart; the combined table has none, as empty text is a missing-value token.

Outputs are versioned so that a stage restarted after a stop never reads a
half-written table: each write goes to a fresh version folder, and a reader
takes the newest version whose write committed (Spark writes ``_SUCCESS``
only when the whole job commits).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "mode": "FAILFAST",
}


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the table at ``path`` whole with ``df``."""
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.options(**CSV_WRITE_OPTIONS).csv(path)
    else:
        writer.parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Reload a stage table with its declared schema; nothing is inferred."""
    if fmt == "csv":
        return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
    return spark.read.schema(schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath, _ = _fs(spark, path)
    return bool(fs.exists(jpath))


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job wrote itself."""
    fs, jpath, _ = _fs(spark, path)
    fs.delete(jpath, True)


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished and committed."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def new_version_path(root: str, name: str) -> str:
    """A fresh folder for one complete write of output ``name``; versions
    sort by creation because they start with a time stamp."""
    import time

    stamp = f"{time.time_ns():020d}"
    return f"{root.rstrip('/')}/{name}/v={stamp}-{uuid.uuid4().hex[:8]}"


def latest_committed_version(spark: SparkSession, root: str, name: str) -> str | None:
    """The newest committed version folder of output ``name``, or None."""
    base = f"{root.rstrip('/')}/{name}"
    if not path_exists(spark, base):
        return None
    fs, jpath, _ = _fs(spark, base)
    versions = sorted(
        (st.getPath().toString() for st in fs.listStatus(jpath) if st.isDirectory()),
        reverse=True,
    )
    for v in versions:
        if v.rsplit("/", 1)[-1].startswith("v=") and committed(spark, v):
            return v
    return None


def latest_batch(spark: SparkSession, path: str, column: str, before: int) -> str | None:
    """The last committed folder ``column=N`` below ``path`` with N under ``before``."""
    if not path_exists(spark, path):
        return None
    fs, jpath, _ = _fs(spark, path)
    numbers = [int(st.getPath().getName().split("=")[1]) for st in fs.listStatus(jpath) if st.getPath().getName().startswith(f"{column}=")]
    folders = (f"{path}/{column}={n}" for n in sorted(numbers, reverse=True) if n < before)
    return next((f for f in folders if committed(spark, f)), None)


def write_version(df: DataFrame, root: str, name: str, fmt: str = "parquet") -> str:
    """Write ``df`` as a new version of output ``name`` and return its path.
    Older versions stay until their owner removes them, so a reader that
    started earlier keeps a consistent table."""
    path = new_version_path(root, name)
    write_table(df, path, fmt)
    return path
