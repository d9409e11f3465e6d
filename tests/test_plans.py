"""Physical plans of the core stages, before anything is stored: everything
runs in the JVM, no shuffle funnels the table into a single partition, and the
bounded statistics tables are broadcast."""

from __future__ import annotations

import pytest

from conftest import scale_dir
from resaleflow.plans import tables
from resaleflow.plans.default_order import DefaultRun, all_rejects

STAGES = {
    "validation rejects": lambda run: run.validation.failed,
    "cleaning rejects": lambda run: run.cleaning.failed,
    "business key duplicates": lambda run: run.duplicates.failed,
    "price z-scores": lambda run: run.scored,
    "cleaned": lambda run: run.cleaned,
    "transformed": lambda run: run.transformed,
    "hashed": lambda run: run.hashed,
    "identifier duplicates": lambda run: run.failed_transform_duplicates,
    "all rejects": lambda run: all_rejects(run.stage_failures()),
}


@pytest.fixture(scope="module")
def run(spark):
    return DefaultRun(tables.combined(spark, scale_dir("sf0.001")))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("stage", STAGES)
def test_core_plans_stay_distributed(run, stage):
    plan = _plan(STAGES[stage](run))
    assert "Scan parquet" in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert python_node not in plan
    assert "SinglePartition" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_bounded_statistics_are_broadcast(run):
    assert _plan(run.scored).count("BroadcastHashJoin") >= 1
    assert _plan(run.identified).count("BroadcastHashJoin") > _plan(run.cleaned).count("BroadcastHashJoin")


def test_dedupe_uses_aggregation_not_window(run):
    assert "Window" not in _plan(run.failed_transform_duplicates)
