"""The labelled edge rows through both stage orders.

All rows are invented for the tests.
"""

from __future__ import annotations

from collections import Counter

import pytest

from resaleflow.plans import queries as Q
from resaleflow.session import stored

# label, month, town, flat_type, block, street_name, storey_range, floor_area_sqm, flat_model,
# lease_commence_date, resale_price
EDGE_ROWS = [
    ("e01", "2012-01", "ANG MO KIO", "3 ROOM", "19", "SAMPLE AVE", "01 TO 03", "67", "Improved", "1986", "230000"),
    ("e02", "2012-01", "ANG MO KIO", "3 ROOM", "19", "SAMPLE AVE", "01 TO 03", "67", "Improved", "1986", "220000"),
    ("e03", "2012-01", "ANG MO KIO", "3 ROOM", "19", "SAMPLE AVE", "01 TO 03", "67", "Improved", "1986", "220000"),
    ("e04", "2013-01", "ANG MO KIO", "3 ROOM", "19A", "OTHER RD", "04 TO 06", "70", "Improved", "1986", "239000"),
    ("e05", "2011-12", "BEDOK", "4 ROOM", "1", "SAMPLE AVE", "01 TO 03", "90", "Model A", "1990", "400000"),
    ("e06", "2017-01", "BEDOK", "4 ROOM", "1", "SAMPLE AVE", "01 TO 03", "90", "Model A", "1990", "400000"),
    ("e07", None, "BEDOK", "4 ROOM", "1", "SAMPLE AVE", "01 TO 03", "90", "Model A", "1990", "400000"),
    ("e08", "2014-06", " BEDOK", "4 ROOM", "2", "SAMPLE AVE", "01 TO 03", "90", "Model A", "1990", "400000"),
    ("e09", "2014-06", None, "9 ROOM", "2", "SAMPLE AVE", "01 to 03", "90", "Castle", "1990", "400000"),
    ("e10", "2014-06", "BEDOK", "4 ROOM", "1234", "SAMPLE AVE", "09 TO 01", "20", "Model A", "1990", "410000"),
    ("e11", "2014-06", "bedok", "4 ROOM", "1234", "SAMPLE AVE", "09 TO 01", "20", "Model A", "1990", "390000"),
    ("e12", "2016-12", "BISHAN", "5 ROOM", "X", "SAMPLE AVE", "10 TO 12", "400", "DBSS", "unknown", "1050000"),
    ("e13", "2015-03", "YISHUN", "2 ROOM", "5", "SAMPLE AVE", "01 TO 03", "19.9", "Standard", "1985", "200000"),
    ("e14", "2015-03", "YISHUN", "2 ROOM", "6", "SAMPLE AVE", "01 TO 03", "45", "Standard", "1985", "10000"),
    ("e15", "2015-03", "YISHUN", "2 ROOM", "7", "SAMPLE AVE", "01 TO 03", "45", "Standard", "1985", "-1"),
    ("e16", "2015-03", "YISHUN", "2 ROOM", "8", "SAMPLE AVE", "01 TO 03", "45", "Standard", "1985", None),
    ("e17", "2015-04", "TAMPINES", "1 ROOM", "12A34", "SAMPLE AVE", "01 TO 03", "31", "Improved", "1900", "10001"),
]

# Block, street, price, flat type and town name a row; e02 and e03 are
# identical, so they share a name.
LABEL = {(r[4], r[5], r[10], r[3], r[2]): ("e02" if r[0] == "e03" else r[0]) for r in EDGE_ROWS}

OUTCOME_A = {
    "e01": "transform_duplicate_identifier", "e02": "duplicate_key_lower_price",
    "e03": "duplicate_key_lower_price", "e04": "kept", "e08": "invalid_town;",
    "e09": "invalid_town;invalid_flat_type;invalid_flat_model;invalid_storey_range;",
    "e10": "kept", "e11": "duplicate_key_lower_price", "e12": "kept",
    "e13": "additional_cleaning_failed", "e14": "anomalous_price", "e15": "additional_cleaning_failed",
    "e16": "additional_cleaning_failed", "e17": "kept",
}
OUTCOME_B = {**OUTCOME_A, "e11": "transform_duplicate_identifier", "e15": "anomalous_price"}


@pytest.fixture
def edge_dir(table_dir):
    return table_dir({"edge_extract": [r[1:] for r in EDGE_ROWS]})


def _expected(outcomes: dict) -> Counter:
    return Counter(("e02" if k == "e03" else k, v) for k, v in outcomes.items())


def _label(row) -> str:
    return LABEL[(row["block"], row["street_name"], row["resale_price"], row["flat_type"], row["town"])]


def test_identifiers_and_leases(spark, edge_dir):
    rows = {r["resale_identifier"]: r for r in Q.resale_transformed(spark, edge_dir).collect()}
    assert set(rows) == {"S0192301A", "S1234106B", "S0001012B", "S0121004T"}
    assert rows["S0192301A"]["remaining_lease"] == "72 Years 0 Months"
    assert rows["S1234106B"]["remaining_lease"] == "74 Years 7 Months"
    assert rows["S0001012B"]["remaining_lease"] is None
    assert rows["S0121004T"]["remaining_lease"] == "0 Years 0 Months"


def test_reject_counts(spark, edge_dir):
    assert Q.all_rejects(spark, edge_dir).count() == 9
    summary = {r["stage"]: r for r in Q.resale_run_summary(spark, edge_dir).collect()}
    assert summary["validation"]["rows_in"] == 14
    assert summary["identifier"]["rows_out"] == 4
    rejected = sum(r["rows_rejected"] for r in summary.values())
    assert rejected == 10
