"""Writers: overlap refusal, partition layout, sorted files, overwrite and partial replace."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from quayside.operators import sinks, transform
from quayside.sources.paths import normalize_path, paths_overlap, table_root

UTC = dt.timezone.utc
SCHEMA = "row_id long, date timestamp, note string"


def records(spark, n_days=5, per_day=40, nulls=3):
    rows = []
    for d in range(n_days):
        for i in range(per_day):
            rows.append((d * 1000 + i, dt.datetime(2024, 1, 1 + d, (i * 7) % 24, i % 60, tzinfo=UTC), f"n{i % 3}"))
    rows += [(90000 + i, None, "null date") for i in range(nulls)]
    return transform.stamped_distinct(spark.createDataFrame(rows, SCHEMA), at="2024-04-01T00:00:00Z")


def file_stats(spark, path, schema):
    table = spark.read.schema(schema).parquet(path)
    per_file = (table.withColumn("file", F.col("_metadata.file_path"))
                .groupBy("file", "year", "month", "day")
                .agg(F.min("date").alias("lo"), F.max("date").alias("hi"), F.count(F.lit(1)).alias("n")))
    return per_file.collect()


def test_paths_overlap():
    assert paths_overlap("/a/b", "/a/b/")
    assert paths_overlap("/a/b", "/a/b/c")
    assert paths_overlap("file:/a/b/c", "/a/b")
    assert not paths_overlap("/a/bc", "/a/b")
    assert table_root("file:/t/year=2024/month=1/day=2/part-0.parquet") == "/t"
    assert normalize_path("file:///x/./y/") == "/x/y"


def test_write_refuses_overlapping_target(spark, scratch):
    src = os.path.join(scratch, "src")
    spark.range(10).write.parquet(src)
    df = spark.read.parquet(src)
    with pytest.raises(ValueError):
        sinks.write_overwrite(df, src)
    with pytest.raises(ValueError):
        sinks.write_overwrite(df, os.path.join(src, "inner"))
    with pytest.raises(ValueError):
        sinks.write_overwrite(df, scratch)
    assert spark.read.parquet(src).count() == 10


def test_partitioned_write_sorts_each_file_and_keeps_null_partition(spark, scratch):
    rows = records(spark)
    target = os.path.join(scratch, "t")
    sinks.write_partitioned(rows, target, num_ranges=12)
    back = sinks.read_back(spark, target, rows.schema)
    assert sorted(back.collect()) == sorted(rows.collect())
    assert os.path.isdir(os.path.join(target, "year=__HIVE_DEFAULT_PARTITION__"))
    for f in spark.read.schema(rows.schema).parquet(target).select(F.col("_metadata.file_path").alias("f")).distinct().collect():
        dates = [r.date for r in spark.read.parquet(f.f).select("date").collect()]
        nn = [d for d in dates if d is not None]
        assert nn == sorted(nn)
    stats = file_stats(spark, target, rows.schema)
    by_day = {}
    for s in stats:
        if s.year is not None:
            by_day.setdefault((s.year, s.month, s.day), []).append((s.lo, s.hi))
    for ranges in by_day.values():
        ranges.sort()
        for (lo1, hi1), (lo2, hi2) in zip(ranges, ranges[1:]):
            assert hi1 <= lo2


def test_empty_and_all_null_inputs_keep_types(spark, scratch):
    rows = records(spark)
    empty = os.path.join(scratch, "empty")
    sinks.write_partitioned(rows.limit(0), empty)
    back = sinks.read_back(spark, empty, rows.schema)
    assert back.count() == 0 and back.dtypes == rows.dtypes
    nulls = os.path.join(scratch, "nulls")
    sinks.write_partitioned(rows.where(F.col("date").isNull()), nulls)
    back = sinks.read_back(spark, nulls, rows.schema)
    assert back.count() == 3
    assert dict(back.dtypes)["year"] == "int"


def test_overwrite_drops_missing_days_and_replace_keeps_them(spark, scratch):
    rows = records(spark)
    target = os.path.join(scratch, "t")
    sinks.write_partitioned(rows, target)
    day2 = os.path.join(target, "year=2024", "month=1", "day=2")
    kept_files = sorted(os.listdir(day2))
    batch = rows.where(F.col("day") == 3).withColumn("note", F.lit("new"))
    sinks.replace_partitions(batch, target)
    back = sinks.read_back(spark, target, rows.schema)
    assert back.where(F.col("day") == 3).select("note").distinct().collect() == [("new",)]
    assert back.where(F.col("year").isNull()).count() == 3
    assert sorted(os.listdir(day2)) == kept_files
    only = rows.where(F.col("day") == 4)
    sinks.write_overwrite(only, target, partition_by=("year", "month", "day"))
    back = sinks.read_back(spark, target, rows.schema)
    assert {(r.year, r.month, r.day) for r in back.select("year", "month", "day").distinct().collect()} == {(2024, 1, 4)}


def test_copy_merge_writes_one_file_with_duplicates(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "id long, s string")
    dst = os.path.join(scratch, "merged")
    sinks.copy_merge_files(df, dst)
    files = [f for f in os.listdir(dst) if f.endswith(".parquet")]
    assert len(files) == 1
    assert sorted(spark.read.parquet(dst).collect()) == sorted(df.collect())


def test_written_files_carry_date_statistics(spark, scratch):
    import pyarrow.parquet as pq
    rows = records(spark)
    target = os.path.join(scratch, "t")
    sinks.write_partitioned(rows.where(F.col("date").isNotNull()), target, num_ranges=4)
    checked = 0
    for folder, _, names in os.walk(target):
        for name in names:
            if name.endswith(".parquet"):
                meta = pq.ParquetFile(os.path.join(folder, name)).metadata
                index = meta.schema.names.index("date")
                stats = meta.row_group(0).column(index).statistics
                assert stats is not None and stats.has_min_max
                assert meta.schema.column(index).physical_type == "INT64"
                checked += 1
    assert checked > 0
