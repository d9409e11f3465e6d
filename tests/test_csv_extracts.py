"""CSV extracts whose files differ in the order of their columns."""

from __future__ import annotations

import pytest
from conftest import bag
from pyspark.errors import PySparkException

from resaleflow.sources import extracts as X

FILES = {
    "a.csv": 'month,town,block\n2013-01,BEDOK,12\n2013-02,"A, ""B""\nC",13\n2013-03,YISHUN\n',
    "b.csv": 'block,month,town,remaining_lease\n14,2013-04, é ,60\n15,2013-05,"x,y",\n16,2013-06,z,61,\n17,2013-07,"a,b",62,63\n',
    "c.csv": "month,town,block\n",
}


@pytest.mark.parametrize("one_line", [False, True])
def test_values_belong_to_the_column_of_their_own_header(spark, tmp_path, one_line):
    folder = tmp_path / "extract.csv"
    folder.mkdir()
    for name, text in FILES.items():
        (folder / name).write_text(text.replace("\nC", " C") if one_line else text)
    source = X.Source("extract", str(folder), 1, fmt="csv", one_line_records=one_line)
    rows = X.scan_extract(spark, source).select("month", "town", "block", "remaining_lease").collect()
    inner = 'A, "B" C' if one_line else 'A, "B"\nC'
    assert bag(rows) == bag([
        ("2013-01", "BEDOK", "12", None), ("2013-02", inner, "13", None), ("2013-03", "YISHUN", None, None), ("2013-04", " é ", "14", "60"), ("2013-05", "x,y", "15", None)])
    damaged = X.damaged_records(spark, [source]).collect()
    assert sorted((r["source_table"], r["record"].strip()[:2]) for r in damaged) == [("extract", "16"), ("extract", "17")]
    with pytest.raises(PySparkException, match="too many fields"):
        X.scan_extract(spark, source, strict=True).collect()


def test_extract_without_files(spark, tmp_path):
    (tmp_path / "one.csv").write_text("month,town\n")
    source = X.Source("one", str(tmp_path / "one.csv"), 1, fmt="csv")
    assert X.scan_extract(spark, source).count() == 0
    assert X.damaged_records(spark, []).count() == 0
