"""Month columns by any name, malformed months, and text that becomes empty."""

from __future__ import annotations

from conftest import bag
from resaleflow.plans import queries as Q
from resaleflow.sources import extracts as X


def test_month_column_may_have_another_name(spark, tmp_path):
    path = str(tmp_path / "extract")
    spark.createDataFrame([("2014-06", "x", "A"), ("2014-06\n", "x", "B"), ("2013-01", "x", "C")], "approval_month string, month string, town string").write.parquet(path)
    source = X.Source("extract", path, 1, date_col="approval_month", filter_from="2014-01")
    kept = X.apply_cutoff(X.read_extract(spark, source), source).collect()
    assert [(str(r["month"]), r["town"]) for r in kept] == [("2014-06-01", "A")]
    assert [r["month_text"] for r in X.month_parse_failures(spark, [source]).collect()] == ["2014-06\n"]


def test_white_space_block_survives_the_full_run(spark, table_dir):
    # Made-up sale whose block holds only white space and so becomes empty text.
    row = ("2014-06", "ANG MO KIO", "3 ROOM", " ", "ANG MO KIO AVE 1", "01 TO 03", "67", "IMPROVED", "1980", "300000")
    folder = table_dir({"resale_2012_2014": [row]})
    written = Q.resale_full_run(spark, folder).collect()
    assert [r["block"] for r in written] == [""]
    assert bag(written) == bag(Q.resale_hashed(spark, folder).collect())
