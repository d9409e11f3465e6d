"""Row keys, the price index, leases in words and jobs that take one extract at a time."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import scale_dir
from resaleflow.functions.lease import lease_months, lease_years
from resaleflow.operators.price_index import mix_adjusted_index
from resaleflow.plans import arrivals, tables
from resaleflow.plans import queries as Q
from resaleflow.sources import stage_io as io
from test_small_tables import sale


def test_leases_in_words(spark):
    texts = ["61", " 61 Years ", "1 year 1 month", "61 years 04 months", "0 Years 12 Months", "61 years, 4 months", "", "about 60", None,
             "99999999999999999999"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(lease_months("t")).collect()] == [732, 732, 13, 736, 12, None, None, None, None, None]
    assert [r[0] for r in df.select(lease_years("t")).collect()][:5] == [61, 61, 1, 61, 0]


def test_index_equals_a_plain_least_squares_fit(spark):
    random = np.random.default_rng(7)
    rows = [(f"2013-{m:02d}", str(random.choice(["A", "B", "C"])), str(random.choice(["x", "y"])), float(random.integers(40, 150)),
             float(random.uniform(2e5, 9e5))) for m in random.integers(1, 7, 300)]
    df = spark.createDataFrame(rows, "month string, town string, kind string, area double, price double")
    levels = [sorted({r[i] for r in rows}) for i in range(3)]
    matrix = np.array([[float(r[i] == v) for i in range(3) for v in levels[i]] + [r[3]] for r in rows])
    effects = np.linalg.lstsq(matrix, np.log([r[4] for r in rows]), rcond=None)[0]
    expected = [100 * np.exp(effects[i] - effects[0]) for i in range(len(levels[0]))]
    for factor in (1.0, 3.0):
        found = mix_adjusted_index(df.withColumn("price", F.col("price") * factor), "month", ["town", "kind"], "price", "area").collect()
        assert [r["month"] for r in found] == levels[0]
        assert [r["price_index"] for r in found] == pytest.approx(expected, rel=1e-9)


def test_index_of_an_unlinked_month_is_null(spark):
    rows = [("1", "A", 90.0, 100.0), ("1", "A", 80.0, 90.0), ("2", "A", 90.0, 110.0), ("3", "B", 90.0, 500.0)]
    df = spark.createDataFrame(rows, "month string, town string, area double, price double")
    found = {r["month"]: r["price_index"] for r in mix_adjusted_index(df, "month", ["town"], "price", "area").collect()}
    assert found == {"1": 100.0, "2": pytest.approx(110.0), "3": None}
    assert mix_adjusted_index(df.limit(0), "month", ["town"], "price", "area").collect() == []


def test_refused_extract_keeps_its_earlier_table(spark, table_dir, tmp_path):
    folder = table_dir({"good": [sale(), sale(month=None)], "bad": [sale(), sale(month="2013/05")]})
    good, bad = tables.sources(spark, folder)
    root = str(tmp_path / "loads")
    earlier = io.write_version(tables.combined_from(spark, [good]), root, "bad")
    assert [tuple(r) for r in arrivals.load_strictly(spark, [good, bad], root).collect()] == [("good", 0, True, 1), ("bad", 1, False, 0)]
    assert io.latest_committed_version(spark, root, "bad").endswith(earlier.rsplit("/", 1)[-1])
    assert io.latest_committed_version(spark, root, "good")


def test_changes_add_up_to_the_published_table(spark):
    folder = scale_dir("sf0.001")
    published = {}
    for r in sorted(arrivals.published_change_feed(spark, folder).collect(), key=lambda r: r["position"]):
        assert published.get(r["resale_identifier"]) == r["old_price"]
        published[r["resale_identifier"]] = r["new_price"]
        if r["change"] == "removed":
            del published[r["resale_identifier"]]
    assert published == {r["resale_identifier"]: r["resale_price"] for r in Q.resale_transformed(spark, folder).collect()}


def test_kinds_of_change(spark):
    before = spark.createDataFrame([("a", 1, None), ("b", 1, "x"), ("c", 1, "x")], "k string, n int, t string")
    after = spark.createDataFrame([("a", 1, None), ("b", 1, None), ("d", 1, "x")], "k string, n int, t string")
    assert {(r["k"], r["change"]) for r in arrivals.table_changes(before, after, "k").collect()} == {
        ("b", "replaced"), ("c", "removed"), ("d", "added")}
