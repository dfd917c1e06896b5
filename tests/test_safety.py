"""Failed or careless writes leave tables whole; layouts and samples keep their promises."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quayside.operators import approx, learn, maintenance, sinks
from quayside.plans import publishing


def days(spark, counts: dict[int, int]):
    rows = [(i, f"2024-01-{d:02d} {i % 24:02d}:00:00") for d, n in counts.items() for i in range(n)]
    return spark.createDataFrame(rows, "row_id long, date string").withColumn("date", F.to_timestamp("date"))


def test_overwrite_of_own_input_is_refused_whatever_is_named(spark, scratch):
    path = os.path.join(scratch, "t")
    spark.range(5).write.parquet(path)
    with pytest.raises(ValueError):
        sinks.write_overwrite(spark.read.parquet(path), path, sources=[os.path.join(scratch, "other")])
    assert spark.read.parquet(path).count() == 5


def test_failed_swap_puts_the_old_table_back(spark, scratch):
    path = os.path.join(scratch, "t")
    spark.range(5).write.parquet(path)
    with pytest.raises(Exception):
        sinks.swap_in(spark, os.path.join(scratch, "absent"), path, os.path.join(scratch, "old"))
    assert spark.read.parquet(path).count() == 5


def test_optimize_never_adds_files(spark, scratch):
    path = os.path.join(scratch, "t")
    publishing.publish_changed_days(days(spark, {1: 400, 2: 30}), path)
    files = lambda: {r[0]: r[1] for r in spark.read.parquet(path).groupBy("day").agg(
        F.count_distinct("_metadata.file_path")).collect()}
    before = files()
    maintenance.optimize_zorder(spark, path, target_rows=10)
    assert all(n <= before[d] for d, n in files().items())


def test_backfill_empties_days_without_records(spark, scratch):
    path = os.path.join(scratch, "t")
    publishing.publish_changed_days(days(spark, {1: 3, 2: 3, 3: 3, 4: 3}), path)
    publishing.backfill_date_range(days(spark, {2: 1, 4: 9}), path, "2024-01-02", "2024-01-03")
    assert {r.day: r["count"] for r in spark.read.parquet(path).groupBy("day").count().collect()} == {1: 3, 2: 1, 4: 3}


def test_sample_does_not_depend_on_splits(spark, scratch):
    path = os.path.join(scratch, "t")
    spark.range(0, 20_000, numPartitions=1).write.option("parquet.block.size", 16_384).parquet(path)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    found = []
    for size in ("128m", "8k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        found.append(sorted(r.id for r in approx.sample_rows(spark.read.parquet(path), 0.1).collect()))
    spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert found[0] == found[1] and 1700 < len(found[0]) < 2300


def test_anomalies_with_constant_volume_and_a_missing_day(spark):
    counts = {d: 5 for d in range(1, 20) if d != 15}
    found = {r.day.day for r in learn.volume_anomalies(days(spark, counts)).where("anomaly").collect()}
    assert found == {15}
