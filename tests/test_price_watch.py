"""Sales judged as they arrive, against plain Python."""

from __future__ import annotations

import random
import statistics

from pyspark.sql import functions as F

from conftest import EXTRACT_COLUMNS, bag, scale_dir
from resaleflow.operators.running_stats import arrival_totals, judge_arrivals, merged_totals
from resaleflow.plans import queries as Q
from resaleflow.streaming import price_watch as W
from test_small_tables import sale


def expected_verdicts(rows):
    """Rows of (group, arrival, price) with their verdicts."""
    found = []
    for group, arrival, price in rows:
        earlier = [p for g, a, p in rows if g == group and a < arrival]
        mean = statistics.fmean(earlier) if earlier else None
        std = statistics.stdev(earlier) if len(earlier) > 1 else None
        found.append((group, arrival, price, len(earlier), mean, std, bool(std and abs(price - mean) > 3 * std) or price <= 10))
    return found


def rounded(rows):
    return bag([tuple(round(v, 4) if isinstance(v, float) else v for v in r) for r in rows])


def test_verdicts_equal_plain_statistics_however_arrivals_are_batched(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "b", None]), rng.randrange(8), float(rng.choice([5, 100, 101, 102, 103, 900]))) for _ in range(150)]
    # A group of equal prices, and one with a single sale.
    rows += [("same", n // 4, 333333.3) for n in range(12)] + [("same", 4, 400000.0), ("one", 3, 50.0)]
    df = spark.createDataFrame(rows, "kind string, day int, price double")
    got, known = [], merged_totals(arrival_totals(df, ["kind"], ["day"], "price")).limit(0)
    for batch in (df.where("day < 3"), df.where("day between 3 and 6"), df.where("day > 6")):
        totals = arrival_totals(batch, ["kind"], ["day"], "price")
        got += [tuple(r) for r in judge_arrivals(batch, totals, known, ["kind"], ["day"], "price", 3.0, 10.0).collect()]
        known = merged_totals(totals.drop("arrival").unionByName(known))
    assert rounded(got) == rounded(expected_verdicts(rows))


def test_extracts_arriving_one_after_another(spark, table_dir):
    early = [sale(month="2013-01", price=str(p)) for p in (400000, 400000, 402000, 404000)]
    late = [(*sale(month="2012-06", price="9000")[:9], "60", "9000"), (*sale(month="2013-02")[:9], "60", "900000")]
    folder = table_dir({"early": early, "late": late, "none": []}, columns={"late": [*EXTRACT_COLUMNS[:9], "remaining_lease", "resale_price"]})
    got = W.streaming_price_anomalies(spark, folder).select("source_table", F.col("resale_price").cast("int"), "earlier_rows", "is_anomalous").collect()
    # The later extract's older month still arrives after the first extract. Known by then are a
    # mean of 323,000 and a deviation of 175,540, so 900,000 is too far away.
    assert bag(got) == bag([("early", p, 0, False) for p in (400000, 400000, 402000, 404000)] + [("late", 9000, 4, True), ("late", 900000, 5, True)])


def test_every_sale_is_judged_once(spark, tmp_path):
    sales = Q.lease_terms(spark, scale_dir("sf0.001")).withColumn("source_table", F.lit("x")).withColumn("source_position", F.lit(1))
    paths = [str(tmp_path / name) for name in ("sales", "out", "checkpoint")]
    for year in (2012, 2013):
        sales.where(F.year("month") == year).write.mode("append").parquet(paths[0])
        W.run_price_watch(spark, *paths)
        # Started again without new sales.
        verdicts = spark.read.parquet(W.run_price_watch(spark, *paths)).collect()
    rows = [((r["flat_type"], r["town"]), r["month"], r["resale_price"]) for r in verdicts]
    assert len(rows) == sales.where(F.year("month") <= 2013).count()
    assert [r["earlier_rows"] for r in verdicts] == [r[3] for r in expected_verdicts(rows)]
