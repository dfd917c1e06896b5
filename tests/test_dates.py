"""Strict parsing of landed date texts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quayside.functions.dates import parse_date_text, utc_hour_of_day, utc_hour_start

CASES = [
    ("2024-03-05", dt.datetime(2024, 3, 5)),
    ("2024-03-05T10:22:01Z", dt.datetime(2024, 3, 5, 10, 22, 1)),
    ("2024-03-05 10:22:01", dt.datetime(2024, 3, 5, 10, 22, 1)),
    ("2024-03-05T10:22:01.5+00:00", dt.datetime(2024, 3, 5, 10, 22, 1, 500000)),
    ("2024-03-05T10:22:01.123456+02:00", dt.datetime(2024, 3, 5, 8, 22, 1, 123456)),
    ("2024-03-05 23:30:00-01:30", dt.datetime(2024, 3, 6, 1, 0, 0)),
    ("2024-02-29", dt.datetime(2024, 2, 29)),
    ("2023-02-29", None),
    ("2024-13-01", None),
    ("2024-03-05T24:00:00", None),
    ("2024-03-05T10:22:60", None),
    ("2024-03-05T10:22:01.1234567", None),
    ("05/03/2024", None),
    ("20240305", None),
    ("junk", None),
    ("", None),
    ("2024-03-05\n", None),
    (" 2024-03-05", None),
    ("2024-03-05Z", None),
    (None, None),
]


@pytest.mark.parametrize("text,want", CASES)
def test_parse_date_text(spark, text, want):
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(parse_date_text(F.col("t")).alias("d")).first().d
    assert got == want


def test_hour_helpers(spark):
    df = spark.createDataFrame([(dt.datetime(1969, 12, 31, 23, 30, tzinfo=dt.timezone.utc),)], "ts timestamp")
    r = df.select(utc_hour_start(F.col("ts")).alias("h"), utc_hour_of_day(F.col("ts")).alias("k")).first()
    assert r.h == dt.datetime(1969, 12, 31, 23, 0)
    assert r.k == 23
