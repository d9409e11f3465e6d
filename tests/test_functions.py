"""Scalar expressions on hand-made values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from resaleflow.functions.dates import parse_month
from resaleflow.functions.identifier import block_code, price_code, sha256_hex
from resaleflow.functions.lease import remaining_lease
from resaleflow.functions.text import normalize_text, null_tokens, to_number, to_year


def _one(spark, expr, schema, rows):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


@pytest.mark.parametrize("month,year,expected", [
    (dt.date(2012, 1, 1), 1986, "73 Years 0 Months"),
    (dt.date(2015, 3, 1), 2014, "97 Years 11 Months"),
    (dt.date(2012, 2, 1), 2018, "104 Years 12 Months"),
    (dt.date(2016, 1, 1), 1917, "0 Years 0 Months"),
    (dt.date(2016, 1, 1), 1900, "0 Years 0 Months"),
    (None, 1990, None),
    (dt.date(2016, 1, 1), None, None),
])
def test_remaining_lease(spark, month, year, expected):
    got = _one(spark, remaining_lease("month", F.col("y") + 99), "month date, y int", [(month, year)])
    assert got == [expected]


def test_remaining_lease_out_of_range_year_is_null(spark):
    got = _one(spark, remaining_lease("month", "end"), "month date, end int", [(dt.date(2014, 1, 1), 10000),
                                                                                (dt.date(2014, 1, 1), 0)])
    assert got == [None, None]


def test_sha256_of_documented_identifier(spark):
    got = _one(spark, sha256_hex("s"), "s string", [("S0192301A",), (None,)])
    assert got == ["448f39f057bbe98860987d8d529913af05548f08fb3395021ed5105d324dd993", None]


@pytest.mark.parametrize("block,code", [
    ("19", "019"), ("19A", "019"), ("12A34", "012"), ("1234", "123"), ("X", "000"), (None, "000"),
    (" 19 ", "019"), ("BLK 19", "019"), ("１２", "１２".rjust(3, "0")),
])
def test_block_code(spark, block, code):
    assert _one(spark, block_code("b"), "b string", [(block,)]) == [code]


@pytest.mark.parametrize("avg,code", [(299999.99, "29"), (1050000.0, "10"), (12000000.0, "12"),
                                      (5.0, "05"), (None, "00"), (239000.0, "23")])
def test_price_code(spark, avg, code):
    assert _one(spark, price_code("a"), "a double", [(avg,)]) == [code]


def test_number_coercion(spark):
    texts = ["abc", "1,000", "12d", "NaN", "Infinity", "$5", "5k", "1e3", "12.5", " 42 ", ".5", "-7", "+3.", None]
    got = _one(spark, to_number("t"), "t string", [(t,) for t in texts])
    assert got == [None, None, None, None, None, None, None, 1000.0, 12.5, 42.0, 0.5, -7.0, 3.0, None]


def test_year_coercion(spark):
    texts = ["1986", "1986.0", "1986.9", "-5.5", "unknown", "2O05", "1e20", None]
    got = _one(spark, to_year("t"), "t string", [(t,) for t in texts])
    assert got == [1986, 1986, 1986, -5, None, None, None, None]


def test_tokens_become_null(spark):
    texts = ["NA", "N/A", "NULL", "nan", "None", "NaN", "n/a", "null", "#N/A", "", " NA", "na", "x"]
    got = _one(spark, null_tokens("t"), "t string", [(t,) for t in texts])
    assert got == [None] * 10 + [" NA", "na", "x"]


def test_normalize_strips_unicode_space(spark):
    # Tab, no-break space, ideographic space and a file separator at the edges.
    texts = ["\t bedok ", "　Ang Mo  Kio\u001c", "straße", None]
    got = _one(spark, normalize_text("t"), "t string", [(t,) for t in texts])
    assert got == ["BEDOK", "ANG MO  KIO", "STRASSE", None]


def test_month_parse(spark):
    texts = ["2012-01", "2014-6", "2014-13", "2014/06", "06-2014", "2014-00", None]
    got = _one(spark, parse_month("t"), "t string", [(t,) for t in texts])
    assert got == [dt.date(2012, 1, 1), dt.date(2014, 6, 1), None, None, None, None, None]


def test_strict_month_parse_raises(spark):
    df = spark.createDataFrame([("2012-13",)], "t string").select(parse_month("t", strict=True))
    with pytest.raises(Exception, match="malformed month"):
        df.collect()
