"""Written outputs: the full job, the staged jobs, CSV round trips and the
audits over finished runs."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from conftest import bag, scale_dir
from resaleflow.plans import jobs
from resaleflow.plans import queries as Q
from resaleflow.plans.default_order import all_rejects
from resaleflow.sources import stage_io as io
from test_small_tables import sale


def test_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    # Invented values with commas, quotes, line breaks, edge spaces,
    # backslashes and non-ASCII characters. Empty text is not among them:
    # it is a missing-value token, so stage tables never hold it.
    rows = [
        (dt.date(2013, 1, 1), 'A, "B"', "x\ny", " lead", "trail ", "\t", "　", "ÄÖ 一二", "a\\b", "'", None),
        (None, None, None, None, None, None, None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, jobs.COMBINED_SCHEMA)
    path = str(tmp_path / "stage")
    io.write_table(df, path, "csv")
    back = io.read_table(spark, path, jobs.COMBINED_SCHEMA, "csv")
    assert bag(back.collect()) == bag(df.collect())


def test_csv_stage_round_trip_query(spark):
    d = scale_dir("odd")
    assert bag(Q.csv_stage_round_trip(spark, d).collect()) == bag(Q.combine_sources(spark, d).collect())


def test_full_run_outputs_equal_queries(spark, tmp_path):
    d = scale_dir("sf0.001")
    out = jobs.run_full(spark, d, str(tmp_path / "run"))
    assert bag(jobs.read_output(spark, out, "hashed").collect()) == bag(Q.resale_hashed(spark, d).collect())
    assert bag(jobs.read_output(spark, out, "cleaned").collect()) == bag(Q.resale_cleaned(spark, d).collect())
    assert bag(jobs.read_output(spark, out, "failed_records").collect()) == bag(Q.all_rejects(spark, d).collect())
    inventory = {r["output"]: r for r in jobs.output_inventory(spark, out).collect()}
    assert all(r["present"] for r in inventory.values())
    assert inventory["transformed"]["rows"] == Q.resale_transformed(spark, d).count()
    rec = jobs.reconcile_counts(spark, out).collect()[0]
    assert rec["balanced"]
    audit = {r["check"]: r["passed"] for r in jobs.output_audit(spark, out).collect()}
    assert all(audit.values()) and len(audit) == 7
    # The written transformed table comes back in month, town, block order.
    written = jobs.read_output(spark, out, "transformed").collect()
    keys = [tuple((v is None, v) for v in (r["month"], r["town"], r["block"])) for r in written]
    assert keys == sorted(keys)


def test_inventory_reports_missing_outputs(spark, tmp_path):
    out = jobs.RunOutputs(str(tmp_path / "nothing"), "csv")
    rows = jobs.output_inventory(spark, out).collect()
    assert len(rows) == 10 and not any(r["present"] for r in rows) and all(r["rows"] is None for r in rows)
    assert jobs.reconcile_counts(spark, out).collect()[0]["balanced"]


def test_staged_run_resumes_from_last_complete_stage(spark, tmp_path):
    d = scale_dir("sf0.001")
    root = str(tmp_path / "staged")
    jobs.run_ingest(spark, d, root)
    first = jobs.run_clean_staged(spark, root)
    # A second clean run, as after a stop, writes fresh versions.
    second = jobs.run_clean_staged(spark, root)
    assert first["cleaned"] != second["cleaned"]
    assert jobs.stage_paths(spark, root, "clean")["cleaned"] == second["cleaned"]
    a = io.read_table(spark, first["cleaned"], jobs.CLEANED_SCHEMA)
    b = io.read_table(spark, second["cleaned"], jobs.CLEANED_SCHEMA)
    assert bag(a.collect()) == bag(b.collect())
    paths = jobs.run_transform_staged(spark, root)
    hashed = io.read_table(spark, paths["hashed"], jobs.HASHED_SCHEMA)
    assert "resale_identifier" not in hashed.columns and hashed.count() > 0


def test_a_stopped_run_leaves_the_last_complete_set(spark, table_dir, tmp_path, monkeypatch):
    root = str(tmp_path / "runs")
    assert jobs.latest_run(spark, root) is None
    first = jobs.run_full(spark, table_dir({"one": [sale()]}), root)
    write = io.write_table

    def stop_at_hashed(df, path, fmt="parquet"):
        if path.endswith("/hashed"):
            raise RuntimeError("stopped")
        write(df, path, fmt)

    monkeypatch.setattr(io, "write_table", stop_at_hashed)
    with pytest.raises(RuntimeError, match="stopped"):
        jobs.run_full(spark, f"{tmp_path}/tables", root)
    monkeypatch.undo()
    assert jobs.latest_run(spark, root) == first
    again = jobs.run_full(spark, f"{tmp_path}/tables", root, "csv")
    assert jobs.latest_run(spark, root) == again != first
    assert [r["block"] for r in jobs.read_output(spark, jobs.latest_run(spark, root), "cleaned").collect()] == ["12"]


@pytest.fixture
def work_tables(monkeypatch):
    """Names of the work tables that jobs store."""
    names = []
    keep = jobs.WorkTables.keep
    monkeypatch.setattr(jobs.WorkTables, "keep", lambda self, name, df: names.append(name) or keep(self, name, df))
    return names


def test_full_run_writes_its_outputs_once(spark, table_dir, tmp_path, work_tables):
    jobs.run_full(spark, table_dir({"one": [sale(), sale(), sale(town="NOWHERE")]}), str(tmp_path / "run"))
    assert "normalised" in work_tables and "combined" not in work_tables
    assert not [name for name in work_tables if name.startswith("failed_")]


def test_staged_cleaning_leaves_identifiers_to_the_next_stage(spark, table_dir, tmp_path, work_tables):
    root = str(tmp_path / "staged")
    jobs.run_ingest(spark, table_dir({"one": [sale(), sale(price="410000")]}), root)
    jobs.run_clean_staged(spark, root)
    assert "deduplicated" in work_tables
    assert not [name for name in work_tables if name.startswith(("transformed", "average_prices"))]


def test_rejects_that_differ_in_an_extra_column_are_united(spark):
    row = "date'2013-05-01' month, 'BEDOK' town, 1.0D resale_price, 'r' fail_reason"
    rejects = spark.sql(f"select {row}, 'a' agent union all select {row}, 'b' agent")
    assert all_rejects({"failed_anomalies": rejects}).count() == 1
    assert "agent" not in all_rejects({"failed_anomalies": rejects}).columns


def test_staged_jobs_write_known_rows(spark, table_dir, tmp_path):
    root = str(tmp_path / "staged")
    rows = [sale(), sale(price="410000"), sale(town="NOWHERE"), sale(block="13", price="unknown"), sale(block="14A", month="2013-11", price="500000")]
    jobs.run_ingest(spark, table_dir({"one": rows}), root)
    jobs.run_clean_staged(spark, root)
    paths = jobs.run_transform_staged(spark, root)
    cleaned = io.read_table(spark, jobs.stage_paths(spark, root, "clean")["cleaned"], jobs.CLEANED_SCHEMA)
    # Cleaning comes last in this order, so it upper-cases the lease as well.
    flat = ("BEDOK", "4 ROOM"), ("A ST", "01 TO 03", 90.0, "MODEL A", 1990)
    expected = [(dt.date(2013, 5, 1), *flat[0], "12", *flat[1], 410000.0, "75 YEARS 8 MONTHS", 2089), (dt.date(2013, 11, 1), *flat[0], "14A", *flat[1], 500000.0, "75 YEARS 2 MONTHS", 2089)]
    assert sorted(tuple(r) for r in cleaned.collect()) == expected
    # S, block digits, first digits of the month's mean price, month, town.
    identifiers = {"12": "S0124105B", "14A": "S0145011B"}
    transformed = io.read_table(spark, paths["transformed"], jobs.TRANSFORMED_SCHEMA)
    assert {r["block"]: r["resale_identifier"] for r in transformed.collect()} == identifiers
    hashed = io.read_table(spark, paths["hashed"], jobs.HASHED_SCHEMA)
    assert {r["block"]: r["resale_identifier_hashed"] for r in hashed.collect()} == {b: hashlib.sha256(i.encode()).hexdigest() for b, i in identifiers.items()}
