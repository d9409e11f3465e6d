"""Streaming jobs: arrivals in several files and restarts give the batch
results, with nothing lost or repeated."""

from __future__ import annotations

import datetime as dt
import os

from conftest import EXTRACT_COLUMNS, bag, scale_dir
from resaleflow.plans import queries as Q
from resaleflow.sources import extracts as X
from resaleflow.streaming import jobs as S


def _arriving_tables(spark, folder, parts):
    """Copy the sf0.001 extracts into per-extract folders, split into
    ``parts`` files; return the table folder and a function adding a part."""
    src = scale_dir("sf0.001")
    manifest = spark.read.parquet(f"{src}/resale_manifest.parquet")
    manifest.write.parquet(f"{folder}/resale_manifest.parquet")
    names = [r["source_table"] for r in manifest.collect()]
    chunks = {n: spark.read.parquet(f"{src}/{n}.parquet").randomSplit([1.0] * parts, seed=7) for n in names}

    def add(i):
        for n in names:
            chunks[n][i].coalesce(1).write.mode("append").parquet(f"{folder}/{n}.parquet")

    return folder, add


def test_ingest_restart_matches_batch(spark, tmp_path):
    folder, add = _arriving_tables(spark, str(tmp_path / "t"), 3)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    add(0)
    S.run_streaming_ingest(spark, folder, out, ck, max_files=1)
    add(1)
    add(2)
    # Started again with the same folders, as after a stop.
    S.run_streaming_ingest(spark, folder, out, ck, max_files=1)
    S.run_streaming_ingest(spark, folder, out, ck)
    got = spark.read.parquet(out).select(*Q.combine_sources(spark, folder).columns)
    assert bag(got.collect()) == bag(Q.combine_sources(spark, folder).collect())


def test_row_rules_and_best_match_batch(spark, tmp_path):
    folder, add = _arriving_tables(spark, str(tmp_path / "t"), 2)
    add(0)
    rules_out, rules_ck = str(tmp_path / "r"), str(tmp_path / "rck")
    best_out, best_ck = str(tmp_path / "b"), str(tmp_path / "bck")
    S.run_streaming_row_rules(spark, folder, rules_out, rules_ck)
    S.run_streaming_best(spark, folder, best_out, best_ck)
    add(1)
    paths = S.run_streaming_row_rules(spark, folder, rules_out, rules_ck)
    S.run_streaming_best(spark, folder, best_out, best_ck)
    passed = S.read_batches(spark, paths["passed"], Q.lease_terms(spark, folder).columns)
    assert bag(passed.collect()) == bag(Q.lease_terms(spark, folder).collect())
    rejects = S.read_batches(spark, paths["failed_validation"], Q.validation_rejects(spark, folder).columns)
    assert bag(rejects.collect()) == bag(Q.validation_rejects(spark, folder).collect())
    best = S.read_best_table(spark, best_out)
    kept = Q.lease_terms(spark, folder).exceptAll(Q.business_key_duplicates(spark, folder).drop("fail_reason"))
    assert bag(best.collect()) == bag(kept.collect())


def test_csv_files_arriving_one_by_one(spark, tmp_path):
    folder = tmp_path / "t"
    spark.createDataFrame([("x", 1, "sold", "2013-02", "registration")], X.MANIFEST_SCHEMA).write.parquet(f"{folder}/resale_manifest.parquet")
    (folder / "x.csv").mkdir()
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    files = {
        "a b+1%.csv": 'sold,town,block\n2013-01,EARLY,1\n2013-02,"A, ""B""\nC",2\n2013-03,NA,3\n',
        # The last two records are damaged for the test: they have a field too many.
        "c.csv": 'block,sold,town\n4,2013-04, é \n4,2013-04, é \n5,2013-05,z,\n6,2013-06,"a,b",c\n',
        "d.csv": "town,sold\n",
    }
    for name, text in files.items():
        (folder / "x.csv" / name).write_text(text)
        paths = S.run_streaming_file_ingest(spark, str(folder), out, ck)
    # Started again without new files.
    S.run_streaming_file_ingest(spark, str(folder), out, ck)
    rows = S.read_batches(spark, paths["combined"], ["month", "town", "block"]).collect()
    months = [dt.date(2013, m, 1) for m in (2, 3, 4, 4)]
    assert bag(rows) == bag(zip(months, ['A, "B"\nC', None, " é ", " é "], "2344"))
    kept = S.read_batches(spark, paths["quarantine"], [X.SOURCE_TABLE, "file", "record"]).collect()
    assert sorted((*r[:2], r["record"].strip()) for r in kept) == [("x", "c.csv", "5,2013-05,z,"), ("x", "c.csv", '6,2013-06,"a,b",c')]
    passed = S.run_streaming_row_rules(spark, str(folder), str(tmp_path / "r"), str(tmp_path / "rck"))
    assert S.read_batches(spark, passed["failed_validation"], ["month"]).count() == 4
