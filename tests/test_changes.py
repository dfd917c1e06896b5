"""Publishes with retention, merges, erasure, histories: small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from quayside.operators import publishes, sinks, upserts, versions
from quayside.operators.transform import stamped_distinct
from quayside.sources import storage
from tests.compare import norm, spark_rows

UTC = dt.timezone.utc
ROW = ("row_id bigint, date timestamp, account_id bigint, kind string, region string, amount decimal(18,2), currency string, "
       "score double, tags array<string>, attrs struct<channel:string,device:string,batch_no:int>, note string, src_file string, "
       "loaded_at timestamp, processed_date timestamp")
NAN = float("nan")


def day(n, hour=0):
    return dt.datetime(2024, 1, 1, hour, tzinfo=UTC) + dt.timedelta(days=n - 1)


def row(row_id, landed, date=1, account=1, kind="fee", score=0.0, tags=("a",), attrs=("web", None, 1), note=None, src="landing/a/x"):
    return (row_id, None if date is None else day(date, 5), account, kind, "eu", None, "eur", score,
            None if tags is None else list(tags), attrs, note, src, day(landed), None)


def table_of(spark, rows):
    return spark.createDataFrame(rows, ROW)


def data_files(path):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/**/part-*", recursive=True)}


@pytest.mark.parametrize("fmt", ["parquet", "orc", "json"])
def test_publishes_are_kept_restored_and_removed(spark, scratch, fmt):
    table = f"{scratch}/published"
    rows = [row(i, 1, date=1 + i % 3, score=[0.5, NAN, None, -1.0][i % 4], note="ü \n\"x\"" if i % 2 else None) for i in range(20)]
    rows[3] = row(3, 1, date=None, tags=None, attrs=None)
    first, second = table_of(spark, rows), table_of(spark, rows[:7])
    runs = [dt.datetime(2024, 3, d, tzinfo=UTC) for d in (1, 5, 13)]
    got = publishes.transform_and_retain(first, table, runs[0], fmt)
    wanted = spark_rows(stamped_distinct(first, at=runs[0]))
    assert spark_rows(got) == wanted
    publishes.transform_and_retain(second, table, runs[1], fmt)
    states = lambda: [(r["state"], r["rows"]) for r in publishes.publish_history(spark, table).orderBy("published_at").collect()]
    assert states() == [("kept", 20), ("current", 7)]

    with pytest.raises(ValueError):
        publishes.restore(spark, table, runs[2])
    before = open(f"{table}/publishes.json").read()
    assert publishes.restore(spark, table, runs[1], runs[1]).count() == 7
    assert open(f"{table}/publishes.json").read() == before
    assert spark_rows(publishes.restore(spark, table, runs[0], dt.datetime(2024, 3, 6, tzinfo=UTC))) == wanted
    assert states() == [("current", 20), ("kept", 7)]
    publishes.restore(spark, table, runs[1], dt.datetime(2024, 3, 6, 1, tzinfo=UTC))

    assert publishes.remove_expired(spark, table, dt.datetime(2024, 3, 13, 1, tzinfo=UTC)) == []
    assert len(publishes.remove_expired(spark, table, dt.datetime(2024, 3, 13, 2, tzinfo=UTC))) == 1
    assert states() == [("kept", 20), ("current", 7)]
    publishes.transform_and_retain(first, table, dt.datetime(2024, 3, 13, 2, tzinfo=UTC), fmt)
    assert states() == [("removed", 0), ("kept", 7), ("current", 20)]
    assert len(glob.glob(f"{table}/content-*")) == 2
    with pytest.raises(ValueError):
        publishes.restore(spark, table, runs[0])


def test_failed_publish_replaces_and_deletes_nothing(spark, scratch):
    table = f"{scratch}/published"
    rows = table_of(spark, [row(i, 1) for i in range(5)])
    publishes.transform_and_retain(rows, table, day(1))
    publishes.transform_and_retain(rows, table, day(2))
    files, record = data_files(table), open(f"{table}/publishes.json").read()
    broken = rows.withColumn("note", F.raise_error(F.lit("stop")))
    with pytest.raises(Exception, match="stop"):
        publishes.transform_and_retain(broken, table, day(30))
    assert data_files(table) == files and open(f"{table}/publishes.json").read() == record
    with pytest.raises(ValueError):
        publishes.transform_and_retain(rows, table, day(2))
    assert publishes.read_publish(spark, table).count() == 5


def latest_by_hand(rows):
    """The last row of each record: null lowest, NaN highest, arrays and structs by their elements."""
    def place(v):
        if v is None:
            return (0,)
        if isinstance(v, float):
            return (1, v != v, 0.0 if v != v else v)
        if isinstance(v, str):
            return (1, v.encode())
        return (1, [place(e) for e in v]) if isinstance(v, (list, tuple)) else (1, v)
    best = {}
    for r in rows:
        if r[0] not in best or [place(v) for v in (r[12], *r[:13])] > [place(v) for v in (best[r[0]][12], *best[r[0]][:13])]:
            best[r[0]] = r
    return {k: norm(r[:13]) for k, r in best.items()}


TIES = [row(1, 1, score=NAN), row(1, 1, score=9.0), row(2, 1, tags=("a", None)), row(2, 1, tags=("a",)), row(2, 1, tags=None),
        row(3, 1, attrs=("web", None, 2)), row(3, 1, attrs=("web", "x", 1)), row(3, 1, attrs=None), row(4, 1, note="z"),
        row(4, 1, note="é"), row(5, 1, score=-0.0), row(5, 1, score=0.0), row(6, 2, kind="a"), row(6, 1, kind="z"),
        row(7, 1, date=None), row(7, 1, date=1), row(7, 1, account=None)]


def test_latest_version_ties(spark):
    for rows in (TIES, TIES[::-1], TIES + TIES):
        got = {r["row_id"]: norm(tuple(r)[:13]) for r in versions.latest_versions(table_of(spark, rows).repartition(3)).collect()}
        assert got == {k: norm(_naive(v)) for k, v in latest_by_hand(rows).items()}


def _naive(values):
    return tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in values)


def test_merge_keeps_latest_and_untouched_files(spark, scratch):
    table = f"{scratch}/state"
    first = [row(i, 1, date=1 + i % 4) for i in range(40)] + TIES
    upserts.merge_latest(table_of(spark, first), table, day(10))
    files = data_files(table)
    same = upserts.merge_latest(table_of(spark, first[::-1]), table, day(11))
    assert data_files(table) == files and same.count() == 40
    second = [row(100, 5, date=2), row(9, 5, date=3), row(10, 0, date=9), row(13, 1, date=2, kind="zz"), row(14, 1, date=3, kind="a")]
    got = upserts.merge_latest(table_of(spark, second), table, day(12)).collect()
    want = latest_by_hand(first + second)
    assert {r["row_id"]: norm(tuple(r)[:13]) for r in got} == {k: norm(_naive(v)) for k, v in want.items()}
    assert len(got) == len(want)
    assert {r["row_id"] for r in got if r["processed_date"] == day(12).replace(tzinfo=None)} == {100, 9, 13}
    changed = {f.split("/")[-2] for f in set(data_files(table)) ^ set(files)}
    assert changed == {"day=2", "day=3"}
    assert os.listdir(scratch) == ["state"]


def test_failed_merge_and_lost_exchange_leave_the_table_whole(spark, scratch, monkeypatch):
    table = f"{scratch}/state"
    upserts.merge_latest(table_of(spark, [row(i, 1, date=1 + i % 4) for i in range(20)]), table, day(10))
    files = data_files(table)
    batch = table_of(spark, [row(i, 2, date=3 + i % 4) for i in range(20)])
    move, moves = storage.Folder.move, []

    def failing(self, *args):
        moves.append(args)
        if len(moves) == 5:
            raise OSError("lost")
        move(self, *args)

    monkeypatch.setattr(storage.Folder, "move", failing)
    with pytest.raises(OSError, match="lost"):
        upserts.merge_latest(batch, table, day(11))
    assert data_files(table) == files and os.listdir(scratch) == ["state"]

    # A job that is killed in the middle can't undo anything itself: the next one does.
    moves.clear()
    monkeypatch.setattr(upserts, "_undo", lambda *a: None)
    with pytest.raises(OSError, match="lost"):
        upserts.merge_latest(batch, table, day(11))
    assert data_files(table) != files
    monkeypatch.undo()
    upserts.settle(spark, table)
    assert data_files(table) == files and os.listdir(scratch) == ["state"]
    assert upserts.merge_latest(batch, table, day(11)).where("loaded_at = '2024-01-02'").count() == 20


def test_erased_rows_leave_no_file(spark, scratch):
    table = f"{scratch}/published"
    rows = table_of(spark, [row(i, 1, date=1 + i % 4, account=[7, 8, None][i % 3] if i % 4 else 9) for i in range(60)]
                    + [row(99, 1, date=None, account=7)])
    published = stamped_distinct(rows, at=day(20))
    sinks.write_partitioned(published, table)
    files = data_files(table)
    ids = spark.createDataFrame([(7,), (7,), (None,), (12345,)], "account_id bigint")
    got = upserts.erase_keys(spark, table, ids, schema=published.schema)
    assert spark_rows(got) == spark_rows(published.where("account_id IS NULL OR account_id != 7"))
    left = data_files(table)
    assert {f.split("/")[-2] for f in set(left) & set(files)} == {"day=1"}
    assert not glob.glob(f"{table}/year=__HIVE*/**/part-*", recursive=True)
    assert os.listdir(scratch) == ["published"]
    assert spark.read.schema(published.schema).option("recursiveFileLookup", "true").parquet(scratch).where("account_id = 7").count() == 0
    upserts.erase_keys(spark, table, ids, schema=published.schema)
    assert data_files(table) == left


@pytest.fixture()
def rewrites(spark, monkeypatch):
    """Plans of the rows that rewrite partitions, with a limit for sending tables to every task that small tests reach."""
    plans, rewrite, key = [], upserts._rewrite, "spark.sql.autoBroadcastJoinThreshold"

    def seen(rows, *args):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        rewrite(rows, *args)

    monkeypatch.setattr(upserts, "_rewrite", seen)
    old = spark.conf.get(key)
    spark.conf.set(key, "50000")
    yield plans
    spark.conf.set(key, old)


def test_erasing_few_keys_moves_no_other_row(spark, scratch, rewrites):
    table = f"{scratch}/published"
    published = stamped_distinct(table_of(spark, [row(i, 1, account=i) for i in range(50)]), at=day(20))
    sinks.write_partitioned(published, table)
    ids = spark.range(100_000).where("id % 50000 = 7")
    assert upserts.erase_keys(spark, table, ids, schema=published.schema).count() == 49
    assert "BroadcastHashJoin" in rewrites[0] and "SortMergeJoin" not in rewrites[0]


def test_merging_few_ties_moves_no_whole_row(spark, scratch, rewrites):
    table = f"{scratch}/state"
    note = F.concat_ws(" ", *[F.sha2(F.concat("row_id", F.lit(i)), 256) for i in range(4)])
    upserts.merge_latest(table_of(spark, [row(i, 1) for i in range(2000)]).withColumn("note", note), table, day(10))
    batch = table_of(spark, [row(i, 2) for i in range(1, 2000)] + [row(0, 1, kind="zz")]).withColumn("note", note)
    got = upserts.merge_latest(batch, table, day(11))
    assert got.where("processed_date = '2024-01-11'").count() == 2000
    assert [line for line in rewrites[0].splitlines() if "BroadcastHashJoin" in line and "_same" in line]


def test_history_of_changes_and_changes_back(spark):
    rows = [row(1, 1, kind="a"), row(1, 2, kind="a", src="landing/b/y"), row(1, 3, kind="b"), row(1, 3, kind="a"), row(1, 4, kind="a"),
            row(1, 4, kind="a"), row(2, 1, score=NAN), row(2, 2, score=NAN), row(2, 3, score=-0.0), row(2, 4, score=0.0),
            row(3, 1, attrs=None), row(3, 2, attrs=(None, None, None))]
    got = versions.record_history(table_of(spark, rows).repartition(4)).orderBy("row_id", "version").collect()
    at = lambda n: None if n is None else day(n).replace(tzinfo=None)
    assert [(r["row_id"], r["version"], r["valid_from"], r["valid_to"], r["kind"]) for r in got] == [
        (1, 1, at(1), at(3), "a"), (1, 2, at(3), at(4), "b"), (1, 3, at(4), None, "a"),
        (2, 1, at(1), at(3), "fee"), (2, 2, at(3), None, "fee"), (3, 1, at(1), at(2), "fee"), (3, 2, at(2), None, "fee")]


def test_change_feed(spark):
    old = [row(1, 1), row(2, 1, score=NAN), row(3, 1, kind="a"), row(4, 1, tags=None)]
    new = [row(2, 5, score=NAN, src="landing/b/z"), row(3, 1, kind="a"), row(3, 2, kind="b", note="n"), row(4, 2, tags=()), row(5, 2)]
    got = {r["row_id"]: (r["change"], r["changed_columns"], r["kind"]) for r in
           versions.changed_records(table_of(spark, old), table_of(spark, new)).collect()}
    assert got == {1: ("removed", None, "fee"), 3: ("changed", ["kind", "note"], "b"), 4: ("changed", ["tags"], "fee"),
                   5: ("added", None, "fee")}


def test_missing_deliveries(spark):
    landings = [("landing/a b/x", 1), ("landing/a b/2024/x", 4), ("landing/a b/x", 9), ("landing/c/x", 3), ("flat", 9), ("flat", 7), ("flat", 7)]
    got = versions.missing_deliveries(table_of(spark, [row(i, n, src=s) for i, (s, n) in enumerate(landings)]))
    found = sorted(((r["system"], r["first_day"].day, r["last_day"].day, r["days"], r["ongoing"]) for r in got.collect()),
                   key=lambda r: (r[0] or "", r[1]))
    assert found == [(None, 8, 8, 1, False), ("a b", 2, 3, 2, False), ("a b", 5, 8, 4, False), ("c", 4, 9, 6, True)]
    assert versions.missing_deliveries(table_of(spark, [])).collect() == []


def test_paths_are_resolved_against_their_root():
    below = storage.path_below
    assert below("abfss://c@acc.dfs.example/w/t/day=1/a b%20.parquet", "abfss://c@acc.dfs.example/w/t/") == "day=1/a b%20.parquet"
    assert below("s3://b/w/t/x", "s3a://b/w/t") == "x" and below("x/y", "s3a://b/w/t") == "x/y"
    assert below("file:///w/t/x", "/w/t") == "x" and below("file:/w/t/x", "/w/t/") == "x"
    for outside in ("s3a://b/w/t2/x", "s3a://other/w/t/x", "s3a://b/w/t/../x", "../x", "s3a://b/w/t"):
        assert below(outside, "s3a://b/w/t") is None
    with pytest.raises(ValueError):
        below("/w/t/x", "s3a://b/w/t")


@pytest.mark.parametrize("root, opened, base", [
    ("abfss://c@acc.dfs.example/w/t", "abfss://c@acc.dfs.example/", "c/w/t"), ("s3a://b/w/t", "s3://b/", "b/w/t")])
def test_deletes_where_the_file_system_keeps_the_table(root, opened, base):
    deleted = []

    class Store:
        def delete_file(self, path):
            deleted.append(path)
            if path.endswith("gone"):
                raise FileNotFoundError(path)

    def from_uri(uri):
        assert uri == opened
        return Store(), base.split("/")[0]

    storage.delete_below([(root, f"{root}/day=1/x y"), (root, "day=2/gone"), (root, f"{root}2/z")], from_uri)
    assert deleted == [f"{base}/day=1/x y", f"{base}/day=2/gone"]
