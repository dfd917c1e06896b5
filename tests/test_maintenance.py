"""Compaction, clustering, vacuum and file reports."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os
import random

from pyspark.sql import functions as F

from quayside.operators import maintenance, sinks
from tests.test_sinks import file_stats, records

UTC = dt.timezone.utc


def fragmented(spark, scratch, pieces=6):
    rows = records(spark)
    path = os.path.join(scratch, "frag")
    with sinks.microsecond_timestamps(spark):
        rows.repartition(pieces).write.partitionBy("year", "month", "day").parquet(path)
    return rows, path


def count_files(spark, path, schema):
    stats = file_stats(spark, path, schema)
    out = {}
    for s in stats:
        out[(s.year, s.month, s.day)] = out.get((s.year, s.month, s.day), 0) + 1
    return out, stats


def test_compact_to_one_file_per_partition(spark, scratch):
    rows, path = fragmented(spark, scratch)
    before, _ = count_files(spark, path, rows.schema)
    back = maintenance.compact_files(spark, path, schema=rows.schema)
    assert sorted(back.collect()) == sorted(rows.collect())
    after, _ = count_files(spark, path, rows.schema)
    assert set(after) == set(before)
    assert all(n == 1 for n in after.values())


def test_compact_with_row_limit(spark, scratch):
    rows, path = fragmented(spark, scratch)
    maintenance.compact_files(spark, path, max_rows_per_file=15, schema=rows.schema)
    after, stats = count_files(spark, path, rows.schema)
    sizes = {}
    for s in stats:
        sizes[(s.year, s.month, s.day)] = sizes.get((s.year, s.month, s.day), 0) + s.n
        assert s.n <= 15
    for key, n in after.items():
        assert n <= math.ceil(sizes[key] / 15) + 1


def test_optimize_zorder_sorts_and_separates_files(spark, scratch):
    rows, path = fragmented(spark, scratch)
    back = maintenance.optimize_zorder(spark, path, target_rows=12, schema=rows.schema)
    assert sorted(back.collect()) == sorted(rows.collect())
    _, stats = count_files(spark, path, rows.schema)
    by_day = {}
    for s in stats:
        if s.year is not None:
            by_day.setdefault((s.year, s.month, s.day), []).append((s.lo, s.hi))
    for ranges in by_day.values():
        ranges.sort()
        for (lo1, hi1), (lo2, hi2) in zip(ranges, ranges[1:]):
            assert hi1 <= lo2


def inventory(spark, rows):
    return spark.createDataFrame(rows, "path string, table_name string, partition string, size_bytes long, "
                                       "min_date timestamp, max_date timestamp, modified_at timestamp, "
                                       "removed_at timestamp, live boolean")


def day(d):
    return dt.datetime(2024, 1, d, tzinfo=UTC)


def test_vacuum_deletes_only_expired_files_under_root(spark, scratch):
    root = os.path.join(scratch, "table")
    outside = os.path.join(scratch, "outside.parquet")
    os.makedirs(os.path.join(root, "year=2024"))
    names = ["old_live", "old_orphan", "old_removed", "just_removed", "on_boundary", "new_orphan", "_old_marker"]
    for n in names:
        open(os.path.join(root, "year=2024", n), "w").close()
    open(outside, "w").close()
    files = inventory(spark, [
        ("year=2024/old_live", "t", "year=2024", 1, None, None, day(1), None, True),
        ("year=2024/old_orphan", "t", "year=2024", 1, None, None, day(1), None, False),
        ("year=2024/old_removed", "t", "year=2024", 1, None, None, day(1), day(10), False),
        ("year=2024/just_removed", "t", "year=2024", 1, None, None, day(1), day(30), False),
        ("year=2024/on_boundary", "t", "year=2024", 1, None, None, day(24), None, False),
        ("year=2024/new_orphan", "t", "year=2024", 1, None, None, day(30), None, False),
        ("year=2024/_old_marker", "t", "year=2024", 1, None, None, day(1), None, False),
        ("../outside.parquet", "t", "", 1, None, None, day(1), None, False),
        ("x/old", "dead_table", "", 1, None, None, day(1), None, False),
    ])
    as_of = dt.datetime(2024, 1, 31, tzinfo=UTC)
    dry = {r.path for r in maintenance.vacuum(files, root, as_of).collect()}
    assert dry == {"year=2024/old_orphan", "year=2024/old_removed", "../outside.parquet"}
    assert all(os.path.exists(os.path.join(root, "year=2024", n)) for n in names)
    done = {r.path for r in maintenance.vacuum(files, root, as_of, dry_run=False).collect()}
    assert done == dry
    left = set(os.listdir(os.path.join(root, "year=2024")))
    assert left == set(names) - {"old_orphan", "old_removed"}
    assert os.path.exists(outside)


def test_clustering_overlap_matches_brute_force(spark):
    random.seed(7)
    rows = []
    for p in range(4):
        for i in range(25):
            lo = day(1) + dt.timedelta(hours=random.randint(0, 200))
            hi = lo + dt.timedelta(hours=random.randint(0, 30))
            if i % 9 == 0:
                lo = None
            rows.append((f"t/p{p}/f{i}", "t", f"p{p}", 10, lo, hi, day(1), None, True))
        rows.append((f"t/p{p}/_SUCCESS", "t", f"p{p}", 0, None, None, day(1), None, True))
    files = inventory(spark, rows)
    got = {r.partition: (r.files, r.overlapping_pairs, r.unknown_files)
           for r in maintenance.clustering_overlap(files).collect()}
    for p in range(4):
        mine = [(r[4], r[5]) for r in rows if r[2] == f"p{p}" and "_SUCCESS" not in r[0]]
        known = [x for x in mine if x[0] is not None and x[1] is not None]
        pairs = sum(1 for a, b in itertools.combinations(known, 2) if max(a[0], b[0]) <= min(a[1], b[1]))
        assert got[f"p{p}"] == (len(known), pairs, len(mine) - len(known))


def test_bin_packing_bins_stay_near_target(spark):
    rows = [(f"t/p/f{i}", "t", "p", size, None, None, day(1), None, True)
            for i, size in enumerate([0, 5, 10, 40, 60, 70, 90, 200])]
    out = maintenance.compaction_bin_packing(inventory(spark, rows), target_bytes=100, small_bytes=150).collect()
    assert len(out) == 7
    for r in out:
        assert r.bin_bytes <= 100 + 90


def test_table_file_inventory_feeds_the_reports(spark, scratch):
    rows, path = fragmented(spark, scratch)
    open(os.path.join(path, "stray file.txt"), "w").close()
    inv = maintenance.table_file_inventory(spark, path, "events", schema=rows.schema)
    got = inv.collect()
    data = [r for r in got if r.live]
    assert sum(r.num_rows for r in data) == rows.count()
    assert {r.path for r in got if not r.live} == {"stray file.txt"}
    assert all(r.partition.startswith("year=") for r in data)
    assert all(r.min_date is None or r.min_date <= r.max_date for r in data)
    report = {r.partition: r.live_files for r in maintenance.small_file_report(inv).collect()}
    on_disk = {}
    for r in data:
        on_disk[r.partition] = on_disk.get(r.partition, 0) + 1
    assert report == on_disk
    assert maintenance.clustering_overlap(inv).count() == len(on_disk)


def test_optimize_only_fragmented_partitions(spark, scratch):
    rows = records(spark)
    path = os.path.join(scratch, "t")
    sinks.write_partitioned(rows, path, num_ranges=1)
    day3 = rows.where(F.col("day") == 3)
    with sinks.microsecond_timestamps(spark):
        day3.repartition(4).write.mode("append").partitionBy("year", "month", "day").parquet(path)
    untouched = os.path.join(path, "year=2024", "month=1", "day=2")
    before = sorted(os.listdir(untouched))
    back = maintenance.optimize_zorder(spark, path, schema=rows.schema, only_fragmented=True)
    expected = sorted(map(str, rows.unionByName(day3).collect()))
    assert sorted(map(str, back.collect())) == expected
    assert sorted(os.listdir(untouched)) == before
    day3_files = [f for f in os.listdir(os.path.join(path, "year=2024", "month=1", "day=3")) if f.endswith(".parquet")]
    assert len(day3_files) == 1


def test_optimize_to_a_target_file_size(spark, scratch):
    rows, path = fragmented(spark, scratch)
    per_file = maintenance.rows_for_file_size(spark, path, 4000, rows.schema)
    assert per_file >= 1
    back = maintenance.optimize_zorder(spark, path, schema=rows.schema, target_file_bytes=4000)
    assert sorted(map(str, back.collect())) == sorted(map(str, rows.collect()))
    _, stats = count_files(spark, path, rows.schema)
    assert all(s.n <= per_file for s in stats)


def test_bin_packing_matches_running_sums(spark):
    random.seed(11)
    rows = []
    for p in range(3):
        for i in range(40):
            rows.append((f"t/p{p}/f{i:02d}", "t", f"p{p}", random.randint(0, 90), None, None, day(1), None, True))
    out = {r.path: r.bin for r in maintenance.compaction_bin_packing(inventory(spark, rows), target_bytes=200,
                                                                      small_bytes=100).collect()}
    for p in range(3):
        files = sorted((r[3], r[0]) for r in rows if r[2] == f"p{p}")
        running = 0
        for size, path in files:
            assert out[path] == running // 200
            running += size


def test_small_files_and_reclaimable_bytes_edges(spark):
    files = inventory(spark, [
        ("t/p/a.parquet", "t", "p", 0, None, None, day(1), None, True),
        ("t/p/b.parquet", "t", "p", 10, None, None, day(1), None, True),
        ("t/p/c.parquet", "t", "p", 500, None, None, day(1), None, True),
        ("t/p/_SUCCESS", "t", "p", 0, None, None, day(1), None, True),
        ("t/p/old.parquet", "t", "p", 7, None, None, day(1), day(2), False),
        ("t/p/.old.parquet.crc", "t", "p", 1, None, None, day(1), day(2), False),
        ("u/q/a.parquet", "u", "q", 5, None, None, day(1), None, True),
    ])
    small = {(r.table_name, r.partition): tuple(r)[2:] for r in maintenance.small_file_report(files, 100).collect()}
    assert small == {("t", "p"): (3, 510, 2, 10, True), ("u", "q"): (1, 5, 1, 5, False)}
    gone = {r.table_name: (r.files, r.bytes) for r in maintenance.reclaimable_bytes(files, day(31)).collect()}
    assert gone == {"t": (1, 7), "u": (0, 0)}
