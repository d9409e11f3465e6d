"""Operators on small invented tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from conftest import bag
from resaleflow.operators.dedupe import ALONE, RIVALS, By, keep_best
from resaleflow.operators.outliers import price_anomalies
from resaleflow.operators.profile import (
    distinct_counts_approx, profile_categories, profile_duplicates, profile_numeric, profile_report, profile_types,
)
from resaleflow.operators.rules import split_by_rules
from resaleflow.plans import preset as P
from resaleflow.operators.ordering import number_rows


def _prices(spark, prices, town="BEDOK"):
    return spark.createDataFrame([(town, "4 ROOM", float(p)) for p in prices],
                                 "town string, flat_type string, resale_price double")


def test_anomaly_needs_eleven_rows(spark):
    ten = price_anomalies(_prices(spark, [300000] * 10 + [900000]), P.ANOMALY_KEYS)
    assert [r["resale_price"] for r in ten.failed.collect()] == [900000.0]
    nine = price_anomalies(_prices(spark, [300000] * 9 + [900000]), P.ANOMALY_KEYS)
    assert nine.failed.count() == 0


def test_anomaly_floor_for_degenerate_groups(spark):
    rows = [("BEDOK", "4 ROOM", 9000.0), ("BEDOK", "4 ROOM", 9000.0), (None, "4 ROOM", 10000.0),
            ("YISHUN", "3 ROOM", 10001.0), ("YISHUN", "5 ROOM", None)]
    df = spark.createDataFrame(rows, "town string, flat_type string, resale_price double")
    split = price_anomalies(df, P.ANOMALY_KEYS)
    assert sorted(r["resale_price"] for r in split.failed.collect()) == [9000.0, 9000.0, 10000.0]
    assert split.passed.count() == 2


def test_identifier_tie_break_prefers_smaller_values(spark):
    rows = [("S1", "B ST", 100.0), ("S1", "A ST", 100.0), ("S1", "C ST", 90.0), ("S2", None, None)]
    df = spark.createDataFrame(rows, "resale_identifier string, street_name string, resale_price double")
    split = keep_best(df, ["resale_identifier"], [By("resale_price", descending=True)], "dup")
    kept = {r["resale_identifier"]: r["street_name"] for r in split.passed.collect()}
    assert kept == {"S1": "A ST", "S2": None}
    assert sorted(r["street_name"] for r in split.failed.collect()) == ["B ST", "C ST"]


def test_business_key_dedupe_keeps_one_of_identical_copies(spark):
    rows = [("k", 5.0), ("k", 5.0), ("k", 5.0), ("k", 1.0), ("n", None), ("n", None), (None, 2.0), (None, 3.0)]
    df = spark.createDataFrame(rows, "key string, resale_price double")
    split = keep_best(df, ["key"], [By("resale_price", descending=True)], "dup")
    assert sorted(split.passed.collect(), key=str) == sorted(
        [("k", 5.0), ("n", None), (None, 3.0)], key=str)
    assert split.failed.count() == 5
    # Running it again on the kept rows rejects nothing.
    assert keep_best(split.passed, ["key"], [By("resale_price", descending=True)], "dup").failed.count() == 0


def test_rules_split_is_a_partition(spark):
    rows = [(dt.date(2013, 1, 1), "bedok", "4 ROOM", "Model A", "01 TO 03"),
            (dt.date(2013, 1, 1), " BEDOK", "4 ROOM", "Model A", "01 TO 03"),
            (None, None, None, None, None),
            (dt.date(2013, 1, 1), "BEDOK", "MULTI GENERATION", "3Gen", "01 TO 03\n"),
            (dt.date(2013, 1, 1), "BEDOK", "4 ROOM", "Model A", "０１ TO ０３"),
            (dt.date(2013, 1, 1), "BEDOK", "4 ROOM", "Model A", "01 TO 03 ")]
    df = spark.createDataFrame(rows, "month date, town string, flat_type string, flat_model string, storey_range string")
    split = split_by_rules(df, P.field_rules())
    assert split.passed.count() + split.failed.count() == len(rows)
    reasons = sorted(r["fail_reason"] for r in split.failed.collect())
    assert reasons == [
        "invalid_date;invalid_town;invalid_flat_type;invalid_flat_model;invalid_storey_range;",
        "invalid_storey_range;",
        "invalid_town;",
    ]


def test_profile_duplicates_treats_nulls_equal(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("A", None), (None, None)], "x string, y string")
    r = profile_duplicates(df).collect()[0]
    assert (r["rows"], r["distinct_rows"], r["duplicate_rows"]) == (4, 3, 1)


def test_profile_duplicates_moves_no_text(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("a", "a"), ("a", None)], "x string, y string")
    found = profile_duplicates(df)
    assert tuple(found.first()) == (4, 3, 1)
    exchanges = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and not any("x#" in line or "y#" in line for line in exchanges)


def test_profile_categories_first_values(spark):
    values = [f"v{i:03d}" for i in range(50)] + ["b", " b", None]
    df = spark.createDataFrame([(v, None) for v in values], "x string, y string")
    rows = {r["column_name"]: r for r in profile_categories(df).collect()}
    assert rows["x"]["distinct_values"] == 52
    assert rows["x"]["first_values"] == sorted([v for v in values if v is not None])[:20]
    assert rows["y"]["distinct_values"] == 0 and rows["y"]["first_values"] == []


def test_exact_quartiles_interpolate(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 10]], "v double")
    r = profile_numeric(df, ["v"]).collect()[0]
    assert (r["min"], r["p25"], r["p50"], r["p75"], r["max"]) == (1.0, 2.0, 3.0, 4.0, 10.0)
    assert r["count"] == 5 and r["mean"] == 4.0


def test_quartiles_of_repeated_and_missing_values(spark):
    rows = [(7.0, None)] * 900 + [(float(v), None) for v in range(100, 400)] + [(None, None)]
    df = spark.createDataFrame(rows, "v double, w double").repartition(5)
    exact = {r["column_name"]: r for r in profile_numeric(df, ["v", "w"]).collect()}
    assert (exact["v"]["p25"], exact["v"]["p50"], exact["v"]["p75"]) == (7.0, 7.0, 7.0 + 0.25 * 93)
    assert exact["w"]["count"] == 0 and exact["w"]["p50"] is None
    rough = {r["column_name"]: r for r in profile_numeric(df, ["v", "w"], exact=False).collect()}
    assert rough["v"]["p50"] == 7.0 and rough["v"]["p75"] in (7.0, 100.0)


def test_copies_of_one_row_are_spread_over_tasks(spark):
    df = spark.range(40_000).select(F.lit("k").alias("key"), F.lit(5.0).alias("resale_price"))
    for stored in (False, True):
        failed = keep_best(df, ["key"], [By("resale_price", descending=True)], "dup", stored_input=stored).failed
        per_task = [r["count"] for r in failed.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(per_task) == 39_999 and len(per_task) > 1


def test_only_rows_of_shared_keys_are_compared(spark):
    rows = [(f"k{i}", None if i % 2 else "x", float(i)) for i in range(50)]
    rows += [("k1", None, 9.0), ("k1", None, 9.0), (None, None, 2.0), (None, None, None), ("k2", "x", 1.0)]
    df = spark.createDataFrame(rows, "key string, other string, resale_price double")
    best = [By("resale_price", descending=True)]
    for keys in (["key"], ["key", "other"]):
        parts = {}
        stored = keep_best(df, keys, best, "dup", materialize=lambda name, part: parts.setdefault(name, part), stored_input=True)
        plain = keep_best(df, keys, best, "dup")
        assert bag(stored.passed.collect()) == bag(plain.passed.collect()) and stored.passed.count() == 51
        assert bag(stored.failed.collect()) == bag(plain.failed.collect()) and stored.failed.count() == 4
        assert parts["marked"].where(f"{RIVALS} = {ALONE}").count() == 48
        assert parts["winners"].count() == 3


def test_report_names_types_counts_and_first_values(spark):
    df = spark.createDataFrame([("b", 1), ("a", None), ("b", 1)], "x string, n int")
    assert [tuple(r) for r in profile_types(df).collect()] == [("x", "string", 1), ("n", "int", 2)]
    found = {(r[0], r[1]): next((v for v in r[2:] if v is not None), None) for r in profile_report(df).collect()}
    assert found == {
        ("*", "rows"): 3, ("*", "columns"): 2, ("*", "duplicate_rows"): 1, ("x", "type"): "string", ("n", "type"): "int",
        ("x", "nulls"): 0, ("n", "nulls"): 1, ("x", "distinct_values"): 2, ("x", "first_values"): ["a", "b"],
    }
    assert {tuple(r) for r in distinct_counts_approx(df).collect()} == {("x", 2), ("n", 1)}


def test_number_rows_is_a_dense_order(spark):
    df = spark.range(0, 1000).select((F.col("id") % 37).alias("k"), F.col("id"))
    out = number_rows(df, [F.col("k").asc(), F.col("id").asc()], partitions=7).collect()
    assert sorted(r["position"] for r in out) == list(range(1, 1001))
    by_pos = sorted(out, key=lambda r: r["position"])
    assert [(r["k"], r["id"]) for r in by_pos] == sorted((r["k"], r["id"]) for r in out)


def test_numbered_rows_are_told_apart_by_number(spark):
    rows = [("k", "b", 5.0, 1), ("k", "a", 5.0, 2), ("k", "a", 5.0, 3), ("k", "a", 1.0, 4), ("n", None, None, 5), (None, "x", 2.0, 6), (None, "x", 2.0, 7)]
    df = spark.createDataFrame(rows, "key string, note string, resale_price double, number int")
    best, parts = [By("resale_price", descending=True)], {}
    numbered = keep_best(df, ["key"], best, "dup", materialize=lambda name, part: parts.setdefault(name, part), stored_input=True, row_key=["number"])
    plain = keep_best(df, ["key"], best, "dup")
    assert bag(numbered.passed.collect()) == bag(plain.passed.collect()) and sorted(r["number"] for r in numbered.passed.collect()) == [2, 5, 6]
    assert bag(numbered.failed.collect()) == bag(plain.failed.collect())
    # Nothing but the numbers of the kept rows is stored and joined.
    assert set(parts["winners"].columns) == {"number", "_first"}
