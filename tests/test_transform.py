"""Stamp, UTC calendar parts, exact dedup and date order on hand-built rows."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from quayside.operators import transform

UTC = dt.timezone.utc
SCHEMA = ("row_id long, date timestamp, score double, tags array<string>, "
          "attrs struct<channel:string,batch_no:int>, note string, processed_date timestamp")


def ts(*args):
    return dt.datetime(*args, tzinfo=UTC)


def rows():
    base = dict(tags=["a", "a"], attrs=("web", 1), note="Café  ")
    return [
        (1, ts(2024, 2, 29, 12), 0.0, base["tags"], base["attrs"], base["note"], None),
        (1, ts(2024, 2, 29, 12), -0.0, base["tags"], base["attrs"], base["note"], ts(2023, 1, 1)),
        (2, ts(1969, 12, 31, 23, 59, 59), float("nan"), [], None, None, None),
        (2, ts(1969, 12, 31, 23, 59, 59), float("nan"), [], None, None, ts(2020, 5, 5)),
        (3, None, None, None, None, "x", None),
        (3, None, None, None, None, "x", None),
        (4, ts(2023, 12, 31, 23, 59, 59, 999999), 1.5, ["b"], ("app", None), "X", None),
        (4, ts(2023, 12, 31, 23, 59, 59, 999999), 1.5, ["b"], ("app", None), "x", None),
        (5, ts(1970, 1, 1), 2.0, [None], ("", 0), "", None),
    ]


def test_transform_records_collapses_exact_copies_only(spark):
    df = spark.createDataFrame(rows(), SCHEMA)
    out = transform.transform_records(df, at="2024-04-01T00:00:00Z").collect()
    # 1 (zero signs and old stamps collapse), 2 (NaN = NaN), 3, 4 twice (case differs), 5
    assert len(out) == 6
    assert {r.processed_date for r in out} == {dt.datetime(2024, 4, 1)}
    parts = {r.row_id: (r.year, r.month, r.day) for r in out}
    assert parts[1] == (2024, 2, 29)
    assert parts[2] == (1969, 12, 31)
    assert parts[3] == (None, None, None)
    assert parts[4] == (2023, 12, 31)
    assert parts[5] == (1970, 1, 1)
    dates = [r.date for r in out]
    assert dates[0] is None
    assert dates[1:] == sorted(dates[1:])


def test_date_parts_ignore_session_time_zone(spark):
    df = spark.createDataFrame([(1, ts(2024, 3, 1, 2, 30))], "row_id long, date timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        r = transform.derive_date_parts(df).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert (r.year, r.month, r.day) == (2024, 3, 1)


def test_stamp_replaces_column_ignoring_case_and_is_one_instant(spark):
    df = spark.createDataFrame([(1, ts(2020, 1, 1)), (2, None)], "id long, Processed_Date timestamp")
    out = transform.stamp_processed(df)
    assert out.columns == ["id", "processed_date"]
    assert out.select(F.countDistinct("processed_date")).first()[0] == 1
    first = out.collect()
    assert out.collect() == first


def test_dedup_keeps_rows_differing_in_any_column(spark):
    df = spark.createDataFrame(rows(), SCHEMA)
    out = transform.dedup_rows(df).collect()
    # without stamping, copies that differ in processed_date stay apart
    assert len(out) == 8
    nan_rows = [r for r in out if r.score is not None and math.isnan(r.score)]
    assert len(nan_rows) == 2


def test_sort_by_date_nulls_first_and_all_rows_kept(spark):
    df = spark.createDataFrame(rows(), SCHEMA)
    out = transform.sort_by_date(df).collect()
    assert len(out) == len(rows())
    dates = [r.date for r in out]
    nulls = sum(d is None for d in dates)
    assert all(d is None for d in dates[:nulls])
    assert dates[nulls:] == sorted(dates[nulls:])


def test_derive_parts_from_dates_and_strings(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, 29),), (None,)], "date date")
    got = [(r.year, r.month, r.day) for r in transform.derive_date_parts(df).collect()]
    assert got == [(2024, 2, 29), (None, None, None)]
    text = spark.createDataFrame([("2024-02-29 10:00:00",), ("junk",), ("2023-02-29",)], "date string")
    got = [(r.year, r.month, r.day) for r in transform.derive_date_parts(text).collect()]
    assert got[0] == (2024, 2, 29)
    assert got[1] == (None, None, None)
    assert got[2] == (None, None, None)


def test_dedup_with_map_columns(spark):
    df = spark.createDataFrame([(1, {"a": "1", "b": "2"}), (1, {"b": "2", "a": "1"}), (1, {"a": "1"}), (1, None)],
                               "id long, context map<string,string>")
    out = transform.dedup_rows(df).collect()
    assert len(out) == 3
    assert out[0].__fields__ == ["id", "context"]


def test_strict_text_dates_fail_the_query(spark):
    import pytest
    text = spark.createDataFrame([("2024-02-29 10:00:00",), ("junk",)], "date string")
    with pytest.raises(Exception):
        transform.derive_date_parts(text, strict=True).collect()
    ok = spark.createDataFrame([("2024-02-29 10:00:00",)], "date string")
    assert [(r.year, r.month, r.day) for r in transform.derive_date_parts(ok, strict=True).collect()] == [(2024, 2, 29)]


def test_late_arrival_days_floor_toward_minus_infinity(spark):
    from quayside.operators import profiling
    d = ts(2024, 3, 1, 12)
    rows = [(1, d, d + dt.timedelta(seconds=-1)), (2, d, d), (3, d, d + dt.timedelta(hours=23, minutes=59)),
            (4, d, d + dt.timedelta(days=1)), (5, d, d - dt.timedelta(days=2, seconds=1)), (6, None, d)]
    df = spark.createDataFrame(rows, "row_id long, date timestamp, loaded_at timestamp")
    got = {r.lag_days: r.rows for r in profiling.late_arrival_report(df).collect()}
    assert got == {-1: 1, 0: 2, 1: 1, -3: 1}


def test_hot_keys_break_ties_by_smaller_id_and_count_nulls_in_share(spark):
    from quayside.operators import profiling
    rows = [(7,), (7,), (3,), (3,), (5,), (None,), (None,), (None,)]
    df = spark.createDataFrame(rows, "account_id long")
    got = [(r.rank, r.account_id, r.rows, r.share) for r in profiling.hot_key_report(df, k=2).collect()]
    assert got == [(1, 3, 2, 0.25), (2, 7, 2, 0.25)]
