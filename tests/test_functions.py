"""Scalar parsers and calendar attributes against hand-checked vectors."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from pyspark.sql import functions as F

from estrela.functions import (
    hour_of_day,
    is_hhmmss,
    is_iso_date,
    lenient_int,
    locale_decimal,
    month_name,
    strict_date,
    trimmed_upper,
    utc_date,
    week_of_month,
    weekday_name,
)


def _one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_lenient_int(spark):
    values = ["7", "007", "7.0", "7.6", "1e+05", "-1", "-7.9", " 7 ", "NA", "", "2147483648", "abc", None, "2147483647"]
    expected = [7, 7, 7, 7, 100000, -1, -7, 7, None, None, None, None, None, 2147483647]
    assert _one_column(spark, values, lenient_int) == expected


def test_locale_decimal(spark):
    values = ["1.234,5", "-23,55052", "10", "10,0", ",5", "0,123456785", "-23.55052", "NA", "", "1,2,3", "10000000000", " 10", None]
    expected = [
        Decimal("1234.5"), Decimal("-23.55052"), Decimal("10"), Decimal("10"), Decimal("0.5"),
        Decimal("0.12345679"), Decimal("-2355052"), None, None, None, None, None, None,
    ]
    got = _one_column(spark, values, locale_decimal)
    assert [None if g is None else g.normalize() for g in got] == [None if e is None else e.normalize() for e in expected]


def test_strict_date_and_checks(spark):
    values = ["2024-01-05", "2024-1-5", "31/01/2024", "2024-02-30", "2024-01-05 ", None]
    assert _one_column(spark, values, strict_date) == [dt.date(2024, 1, 5), None, None, None, None, None]
    assert _one_column(spark, values, is_iso_date) == [True, False, False, False, False, False]


def test_time_checks(spark):
    values = ["12:30:00", "12:30", "24:00:00", "23:59:59", "7:05:00", None]
    assert _one_column(spark, values, is_hhmmss) == [True, False, False, True, False, False]
    assert _one_column(spark, values, hour_of_day) == [12, 12, None, 23, None, None]


def test_calendar_vectors(spark):
    days = ["2024-09-01", "2024-09-06", "2024-09-07", "2024-06-01", "2024-06-29", "2021-01-01", "2024-12-30", "2024-03-01"]
    df = spark.createDataFrame([(d,) for d in days], "d string").select(F.to_date("d").alias("d"))
    rows = df.select(week_of_month(F.col("d")), F.weekofyear("d"), month_name(F.col("d")), weekday_name(F.col("d"))).collect()
    assert [r[0] for r in rows] == [1, 1, 2, 2, 6, 1, 5, 1]
    assert [r[1] for r in rows][5:7] == [53, 1]
    assert rows[7][2] == "Março" and rows[6][2] == "Dezembro"
    assert rows[0][3] == "domingo" and rows[2][3] == "sábado"


def test_null_date_gives_null_attributes(spark):
    df = spark.createDataFrame([(None,)], "d date")
    row = df.select(month_name(F.col("d")), week_of_month(F.col("d")), weekday_name(F.col("d"))).first()
    assert tuple(row) == (None, None, None)


def test_trimmed_upper_and_utc_date(spark):
    assert _one_column(spark, [" mg", "SP", "  ", None], trimmed_upper) == ["MG", "SP", None, None]
    df = spark.createDataFrame([(dt.datetime(2024, 3, 5, 23, 30),)], "t timestamp")
    assert df.select(utc_date(F.col("t"))).first()[0] == dt.date(2024, 3, 5)


def test_strict_int_fails_on_malformed_text(spark):
    from estrela.functions import strict_int

    assert _one_column(spark, ["7", None], strict_int) == [7, None]
    with pytest.raises(Exception):
        _one_column(spark, ["NA"], strict_int)


def test_parse_date_modes_and_time_text(spark):
    from estrela.functions import parse_date, time_text

    assert _one_column(spark, ["2024-01-05", "31/01/2024"], parse_date) == [dt.date(2024, 1, 5), None]
    with pytest.raises(Exception):
        _one_column(spark, ["31/01/2024"], lambda c: parse_date(c, lenient=False))
    assert _one_column(spark, ["12:30:00"], time_text) == ["12:30:00"]
    df = spark.createDataFrame([(dt.datetime(2027, 1, 9, 12, 30),)], "t timestamp")
    assert df.select(time_text(F.col("t"), from_timestamp=True)).first()[0] == "12:30:00"
