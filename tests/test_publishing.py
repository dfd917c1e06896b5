"""The whole run: copy then publish, refusals, failure leaves the table, reruns repeat."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os

import pytest
from pyspark.sql import functions as F

from quayside.plans import publishing

UTC = dt.timezone.utc
SCHEMA = "row_id long, date timestamp, note string, src_file string, processed_date timestamp"


def land(spark, root):
    rows = [(1, dt.datetime(2024, 1, 1, 5, tzinfo=UTC), "a", "x/f1", None),
            (1, dt.datetime(2024, 1, 1, 5, tzinfo=UTC), "a", "x/f1", dt.datetime(2020, 1, 1, tzinfo=UTC)),
            (2, dt.datetime(2024, 1, 2, 5, tzinfo=UTC), "b", "y/z/f2", None),
            (3, None, "c", "y/z/f2", None)]
    df = spark.createDataFrame(rows, SCHEMA)
    df.where(F.col("row_id") < 2).coalesce(1).write.parquet(os.path.join(root, "x"))
    df.where(F.col("row_id") >= 2).coalesce(1).write.parquet(os.path.join(root, "y", "z"))
    with open(os.path.join(root, "_ignored"), "w") as f:
        f.write("not data")
    return df


def test_copy_merge_refuses_overlap_and_keeps_duplicates(spark, scratch):
    landing = os.path.join(scratch, "landing")
    df = land(spark, landing)
    for bad in (landing, os.path.join(landing, "out"), scratch):
        with pytest.raises(ValueError):
            publishing.copy_merge_landing(spark, landing, bad, schema=df.schema)
    out = publishing.copy_merge_landing(spark, landing, os.path.join(scratch, "merged"), schema=df.schema)
    assert sorted(map(str, out.collect())) == sorted(map(str, df.collect()))


def test_ingest_publishes_and_reruns_identically(spark, scratch):
    landing = os.path.join(scratch, "landing")
    df = land(spark, landing)
    out, target = os.path.join(scratch, "out"), os.path.join(scratch, "table")
    first = publishing.ingest_and_publish(spark, landing, out, target, schema=df.schema, at="2024-04-01T00:00:00Z")
    rows = sorted(map(str, first.collect()))
    assert sorted((r.row_id, r.year or 0) for r in first.collect()) == [(1, 2024), (2, 2024), (3, 0)]
    again = publishing.ingest_and_publish(spark, landing, out, target, schema=df.schema, at="2024-04-01T00:00:00Z")
    assert sorted(map(str, again.collect())) == rows


def test_failed_copy_leaves_target_untouched(spark, scratch):
    landing = os.path.join(scratch, "landing")
    df = land(spark, landing)
    out, target = os.path.join(scratch, "out"), os.path.join(scratch, "table")
    publishing.ingest_and_publish(spark, landing, out, target, schema=df.schema, at="2024-04-01T00:00:00Z")
    before = sorted(os.listdir(target))
    with pytest.raises(Exception):
        publishing.ingest_and_publish(spark, os.path.join(scratch, "missing"), out, target,
                                      schema=df.schema, at="2024-05-01T00:00:00Z")
    assert sorted(os.listdir(target)) == before
    with pytest.raises(ValueError):
        publishing.ingest_and_publish(spark, landing, out, os.path.join(out, "t"), schema=df.schema)


def test_read_day_range_reads_only_partitions_in_range(spark, scratch):
    landing = os.path.join(scratch, "landing")
    df = land(spark, landing)
    target = os.path.join(scratch, "table")
    publishing.ingest_and_publish(spark, landing, os.path.join(scratch, "out"), target, schema=df.schema)
    got = publishing.read_day_range(spark, target, "2024-01-02", "2024-01-31")
    assert [r.row_id for r in got.collect()] == [2]
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        got.explain(mode="formatted")
    assert "PartitionFilters: [isnotnull(year" in plan.getvalue()
    files = {r.f for r in got.select(F.col("_metadata.file_path").alias("f")).distinct().collect()}
    assert all("day=2" in f for f in files)
