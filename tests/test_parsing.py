"""Strict text parsing: timestamps, dates, numbers, booleans and JSON checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marquee.functions import parsing

UTC = dt.timezone.utc


def _one(spark, values, fn, ddl="s string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(fn(F.col("s"))).collect()]


def _instant(row_value):
    return None if row_value is None else row_value.replace(tzinfo=UTC) if row_value.tzinfo is None else row_value


def test_timestamp_rule(spark):
    values = ["2024-05-01T10:00:00Z", "2024-05-01 10:00:00", "2024-05-01T10:00:00.5+02:00",
              "2024-05-01T10:00:00-05:30", "2024-05-01", "TBA", "", "2024-02-30", "2024",
              "19:30:00", "2024-05-01T25:00:00Z", "2024-05-01 junk", None]
    got = [r.isoformat() if r else None for r in _one(spark, values, parsing.parse_timestamp)]
    assert got == [
        "2024-05-01T10:00:00", "2024-05-01T10:00:00", "2024-05-01T08:00:00.500000",
        "2024-05-01T15:30:00", "2024-05-01T00:00:00", None, None, None, None, None, None, None, None,
    ]


def test_timestamp_rule_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        df = spark.createDataFrame([("2024-05-01T10:00:00",)], "s string")
        got = df.select(F.unix_micros(parsing.parse_timestamp(F.col("s")))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == int(dt.datetime(2024, 5, 1, 10, tzinfo=UTC).timestamp()) * 1_000_000


def test_date_rule(spark):
    got = _one(spark, ["2024-05-01", "2024-02-30", "TBD", "2024-05-01T00:00:00", None], parsing.parse_date)
    assert got == [dt.date(2024, 5, 1), None, None, None, None]


def test_number_rule(spark):
    got = _one(spark, ["41.5", "-8.3", "1e3", ".5", "n/a", "", "1d", "NaN", " 4", None], parsing.parse_double)
    assert got == [41.5, -8.3, 1000.0, 0.5, None, None, None, None, None, None]


def test_boolean_rule(spark):
    got = _one(spark, ["true", "FALSE", "yes", "1", None], parsing.parse_boolean)
    assert got == [True, False, None, None, None]


def test_json_text(spark):
    values = ["41.5", '"x"', " [1, 2] ", "{}", "1989 Tour", "", "{\"a\":1} trailing", "NaN", "null",
              "1, 2", None]
    got = _one(spark, values, lambda c: parsing.is_json_text(c))
    assert got == [True, True, True, True, False, False, False, False, True, False, None]


def test_json_object_text(spark):
    values = ['{"a": 1}', ' {"_embedded": {}} ', '[{"a": 1}]', '{"a": 1', "<html></html>", '"x"',
              '{"a":1} {"b":2}', "", None, '{"a": 1, "a": 2}']
    got = _one(spark, values, lambda c: parsing.is_json_object_text(c))
    assert got == [True, True, False, False, False, False, False, False, False, True]
