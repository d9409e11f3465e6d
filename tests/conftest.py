"""Shared fixtures: one local Spark session, the test-data folders and a
DuckDB connection over the same tables for result comparisons."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


TABLES = ["resale_manifest", "resale_2000_2012", "resale_2012_2014", "resale_2015_2016", "resale_2017_on"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="resaleflow-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("resaleflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(table_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e9 else float(f"{v:.12g}")
    if isinstance(v, dt.datetime):
        return v.date() if v.time() == dt.time() else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_bag(spark_df, duck_rows, columns=None):
    got = spark_df.collect()
    left = bag(got)
    right = bag(duck_rows)
    if left != right:
        only_l = list((left - right).items())[:5]
        only_r = list((right - left).items())[:5]
        raise AssertionError(
            f"rows differ: spark {sum(left.values())} vs sql {sum(right.values())}\n"
            f"only in spark: {only_l}\nonly in sql: {only_r}"
        )


EXTRACT_COLUMNS = ["month", "town", "flat_type", "block", "street_name", "storey_range", "floor_area_sqm",
                   "flat_model", "lease_commence_date", "resale_price"]


@pytest.fixture
def table_dir(spark, tmp_path):
    """Write small extract tables and a manifest into a fresh folder.

    ``make({name: rows, ...}, cutoffs={name: 'YYYY-MM'}, columns={name: [...]})``
    returns the folder; rows are tuples of text in the column order.
    """

    def make(extracts: dict, cutoffs: dict | None = None, columns: dict | None = None) -> str:
        folder = str(tmp_path / "tables")
        manifest = []
        for pos, (name, rows) in enumerate(extracts.items(), start=1):
            cols = (columns or {}).get(name, EXTRACT_COLUMNS)
            schema = ", ".join(f"{c} string" for c in cols)
            spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
            manifest.append((name, pos, "month", (cutoffs or {}).get(name), "registration"))
        spark.createDataFrame(
            manifest, "source_table string, position int, date_col string, filter_from string, date_basis string"
        ).coalesce(1).write.parquet(f"{folder}/resale_manifest.parquet")
        return folder

    return make
