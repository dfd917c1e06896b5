"""File layouts: rows per file, files per partition, disjoint ranges."""

from __future__ import annotations

import datetime as dt
import glob
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from quayside.operators import maintenance, sinks
from tests.compare import spark_rows

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
SCHEMA = "id bigint, date timestamp, day int"


def layout(path):
    """Dates of each file, by partition folder, files in order of their dates."""
    found = defaultdict(list)
    for name in glob.glob(f"{path}/day=*/part-*"):
        dates = pq.ParquetFile(name).read(columns=["date"]).column("date").to_pylist()
        assert dates == sorted(dates, key=lambda d: (d is not None, d))
        found[name.split("/")[-2]].append(dates)
    return {k: sorted(v, key=lambda d: (d[0] is not None, d[0], d[-1])) for k, v in found.items()}


def table_of(spark, per_day, tied=None):
    """``per_day`` rows for each day; the middle ones of day 1 share a date if ``tied``."""
    rows = []
    for day, n in per_day.items():
        for i in range(n):
            second = (tied[0] if day == 1 and tied and tied[0] <= i < tied[1] else i)
            rows.append((i, None if day is None else START + dt.timedelta(days=day, seconds=second), day))
    return spark.createDataFrame(rows, SCHEMA)


def test_compaction_keeps_its_row_limit(spark, scratch):
    """One partition is a single large file, one holds many small ones."""
    table = table_of(spark, {1: 4000, 2: 4000})
    table.where("day = 1").coalesce(1).write.partitionBy("day").parquet(scratch, mode="append")
    table.where("day = 2").repartition(8).write.partitionBy("day").parquet(scratch, mode="append")
    got = maintenance.compact_files(spark, scratch, ["day"], max_rows_per_file=1000)
    assert spark_rows(got) == spark_rows(table)
    assert {k: [len(f) for f in v] for k, v in layout(scratch).items()} == {"day=1": [1000] * 4, "day=2": [1000] * 4}


@pytest.mark.parametrize("tied", [None, (900, 1100), (500, 3500)])
def test_clustered_files_are_disjoint_and_never_more(spark, scratch, tied):
    table = table_of(spark, {1: 4000, 2: 10, 3: 1900, None: 2500}, tied)
    with sinks.microsecond_timestamps(spark):
        table.where("day = 3").repartition(2).write.partitionBy("day").parquet(scratch, mode="append")
        table.where("day != 3 OR day IS NULL").repartition(6).write.partitionBy("day").parquet(scratch, mode="append")
    before = Counter(name.split("/")[-2] for name in glob.glob(f"{scratch}/day=*/part-*"))
    got = maintenance.optimize_zorder(spark, scratch, ["day"], target_rows=1000, schema=SCHEMA)
    assert spark_rows(got) == spark_rows(table)
    after = layout(scratch)
    assert all(len(v) < before[k] for k, v in after.items())
    assert len(after["day=1"]) == 4 and len(after["day=3"]) == 1
    assert len(after["day=__HIVE_DEFAULT_PARTITION__"]) == 3
    for one, other in zip(after["day=1"], after["day=1"][1:]):
        assert one[-1] < other[0] or (tied == (500, 3500) and one[-1] == other[0])


def test_every_partition_gets_its_own_files(spark, scratch):
    table = table_of(spark, {1: 6000, 2: 40, 3: 400, 4: 2, None: 100}, (1000, 4500))
    maintenance.write_clustered(table, scratch, ["day"], files_per_partition=4)
    assert spark_rows(spark.read.schema(SCHEMA).parquet(scratch)) == spark_rows(table)
    found = layout(scratch)
    assert {k: len(v) for k, v in found.items()} == {"day=1": 4, "day=2": 4, "day=3": 4, "day=4": 2, "day=__HIVE_DEFAULT_PARTITION__": 4}
    shared = START + dt.timedelta(days=1, seconds=1000)
    for files in (v for k, v in found.items() if k[-1] != "_"):
        for one, other in zip(files, files[1:]):
            assert one[-1] < other[0] or one[-1] == other[0] == shared
    assert max(len(f) for f in found["day=1"]) < 2500 and [len(f) for f in found["day=3"]] == [100] * 4
