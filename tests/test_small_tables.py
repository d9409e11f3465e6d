"""Queries over small invented extracts with known answers."""

from __future__ import annotations

import pytest
from conftest import EXTRACT_COLUMNS, bag
from resaleflow.plans import jobs
from resaleflow.plans import queries as Q
from resaleflow.session import stored


def sale(month="2013-05", town="BEDOK", price="400000", block="12"):
    return (month, town, "4 ROOM", block, "A ST", "01 TO 03", "90", "Model A", "1990", price)


@pytest.fixture
def two_extracts(table_dir):
    return table_dir(
        {
            "early": [sale(), sale(town="NOWHERE"), sale(price="0")],
            "late": [(*sale(price="410000")[:9], "60", "410000"), (*sale(block="13")[:9], "60", "400000")],
        },
        columns={"late": [*EXTRACT_COLUMNS[:9], "remaining_lease", "resale_price"]},
    )


def test_places_of_columns(spark, two_extracts):
    found = {(r[0], r[1]): (r[2], r[3]) for r in Q.source_schema_alignment(spark, two_extracts).collect()}
    assert len(found) == 22
    assert found["early", "remaining_lease"] == (None, False) and found["late", "remaining_lease"] == (10, True)
    assert found["early", "resale_price"] == (10, True) and found["late", "resale_price"] == (11, True)


def test_profile_of_each_extract(spark, two_extracts):
    found = {tuple(r[:3]): r[3] for r in Q.source_profiles(spark, two_extracts).collect()}
    assert found["early", "*", "rows"] == 3 and found["late", "*", "rows"] == 2
    assert found["early", "town", "distinct_values"] == 2 and found["late", "*", "columns"] == 11


def test_hashed_output_has_no_plain_identifier(spark, two_extracts):
    assert [tuple(r) for r in Q.hashed_plain_absent(spark, two_extracts).collect()] == [(False, True)]


def test_extract_stored_as_csv(spark, table_dir):
    rows = [sale(), sale(block='1 "A", B'), sale(town="A\nB"), sale(month=None)]
    folder = table_dir({"stored": rows})
    expected = bag(Q.combine_sources(spark, folder).collect())
    spark.createDataFrame([("texts", 1, "month", None, "registration")],
                          "source_table string, position int, date_col string, filter_from string, date_basis string"
                          ).write.parquet(f"{folder}/csv/resale_manifest.parquet")
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in EXTRACT_COLUMNS)).write.csv(
        f"{folder}/csv/texts.csv", header=True, escape='"')
    assert bag(Q.combine_sources(spark, f"{folder}/csv").collect()) == expected


def test_strict_job_ends_at_a_malformed_month(spark, table_dir, tmp_path):
    folder = table_dir({"stored": [sale(), sale(month="2013/05")]})
    with pytest.raises(Exception, match="2013/05"):
        jobs.run_ingest(spark, folder, str(tmp_path / "strict"), strict=True)
