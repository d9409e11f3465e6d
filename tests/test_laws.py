"""Laws the stages obey on the real tables: splits partition their input,
dedupe and normalisation are idempotent, results do not depend on how the
input is partitioned, and the written outputs reconcile."""

from __future__ import annotations

from collections import Counter

import pytest

from conftest import bag, scale_dir
from resaleflow.operators.clean import normalize_columns
from resaleflow.operators.dedupe import By, keep_best
from resaleflow.plans import queries as Q
from resaleflow.plans import tables
from resaleflow.plans.default_order import DefaultRun
from resaleflow.session import stored


@pytest.fixture(scope="module")
def odd_dir():
    return scale_dir("odd")


def _bag_sum(*frames):
    total = Counter()
    for f in frames:
        total += bag(f.collect())
    return total


def test_splits_partition_their_input(spark, odd_dir):
    run = DefaultRun(tables.combined(spark, odd_dir), keep=stored(spark))
    v = run.validation
    assert bag(run.combined.collect()) == _bag_sum(v.passed, v.failed.drop("fail_reason"))
    d = run.duplicates
    assert bag(run.leased.collect()) == _bag_sum(d.passed, d.failed.drop("fail_reason"))
    i = run.identifier_split
    assert bag(run.identified.collect()) == _bag_sum(i.passed, i.failed.drop("fail_reason"))


def test_dedupe_and_normalise_are_idempotent(spark, odd_dir):
    run = DefaultRun(tables.combined(spark, odd_dir), keep=stored(spark))
    kept = run.duplicates.passed
    keys = run.business_keys(kept)
    assert keep_best(kept, keys, [By("resale_price", descending=True)], "x").failed.count() == 0
    once = normalize_columns(run.combined)
    assert bag(once.collect()) == bag(normalize_columns(once).collect())


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    combined = tables.combined(spark, odd_dir)
    a = DefaultRun(combined, keep=stored(spark)).transformed
    b = DefaultRun(combined.repartition(13), keep=stored(spark)).transformed
    assert bag(a.collect()) == bag(b.collect())


def test_identifiers_are_unique(spark, odd_dir):
    rows = {r["output"]: r for r in Q.identifier_uniqueness(spark, odd_dir).collect()}
    assert rows["transformed"]["all_unique"] and rows["hashed"]["all_unique"]
    check = Q.identifier_format_check(spark, odd_dir).collect()[0]
    assert check["all_start_with_s"] and check["all_hash_64"]


def test_summary_chain(spark):
    d = scale_dir("sf0.001")
    rows = sorted(Q.resale_run_summary(spark, d).collect(), key=lambda r: r["position"])
    assert [r["stage"] for r in rows] == ["validation", "cleaning", "lease", "duplicates", "anomalies", "identifier"]
    assert rows[0]["rows_in"] == Q.combine_sources(spark, d).count()
    for prev, cur in zip(rows, rows[1:]):
        assert cur["rows_in"] == prev["rows_out"]
    assert rows[-1]["rows_out"] == Q.resale_transformed(spark, d).count()
