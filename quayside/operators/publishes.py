"""A published table that keeps what each run replaced, for as long as readers may need it.

Every publish writes its own content folder below the table's folder. One small file,
``publishes.json``, names the content that readers see; replacing that file is the only moment
at which anything changes for them:

    published/
      publishes.json
      content-20240301T000000-5f0c1d2e/year=2024/month=1/day=5/part-....parquet
      content-20240305T000000-91ab77e0/...

So a run that fails replaces nothing, a reader that has started goes on reading the files it
began with, and an earlier publish can be brought back without copying a row. Replaced content is
deleted by a later run once it is past its retention. One publish runs at a time per table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.operators import sinks
from quayside.operators.transform import as_instant, stamped_distinct
from quayside.sources.storage import Folder

RETAIN_HOURS = 168
RECORD = "publishes.json"
CONTENT = "content-"
# Text formats cut timestamps to milliseconds and leave out null fields unless told otherwise.
FORMAT_OPTIONS = {"json": {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "false"}}


def _record(folder: Folder) -> dict:
    """The table's record: its publishes in order, and the folder of the current one."""
    return json.loads(folder.read_text(RECORD) or '{"current": null, "publishes": []}')


def _switch(folder: Folder, record: dict, to: dict, at: datetime) -> None:
    """Make ``to`` the content that readers see, as of ``at``."""
    for entry in record["publishes"]:
        if entry["folder"] == record["current"]:
            entry["replaced_at"] = at.isoformat()
    to["replaced_at"] = None
    record["current"] = to["folder"]
    folder.replace_text(RECORD, json.dumps(record, indent=1))


def _find(record: dict, published_at: datetime | str | None) -> dict:
    """The current publish, or the one of a time; one whose content is gone is refused."""
    wanted = None if published_at is None else as_instant(published_at)
    for entry in record["publishes"]:
        if entry["folder"] == record["current"] if wanted is None else datetime.fromisoformat(entry["published_at"]) == wanted:
            if entry["removed"]:
                raise ValueError(f"the content published at {wanted} is past its retention and was removed")
            return entry
    raise ValueError("nothing was published yet" if wanted is None else f"nothing was published at {wanted}")


def _read(spark: SparkSession, table: str, entry: dict) -> DataFrame:
    return (spark.read.format(entry["format"]).schema(T.StructType.fromJson(entry["schema"]))
            .options(**FORMAT_OPTIONS.get(entry["format"], {})).load(f"{table.rstrip('/')}/{entry['folder']}"))


def read_publish(spark: SparkSession, table: str, published_at: datetime | str | None = None) -> DataFrame:
    """The table as readers see it now, or as the run of ``published_at`` left it."""
    return _read(spark, table, _find(_record(Folder(spark, table)), published_at))


def publish(rows: DataFrame, table: str, at: datetime | str | None = None, format: str = "parquet",
            by: Iterable[str] = sinks.PARTITION_COLUMNS, sort_by: Iterable[str] = ("date",),
            retain_hours: float = RETAIN_HOURS) -> DataFrame:
    """Replace the whole table by ``rows``, delete content past its retention, and read back.

    ``rows`` may come from the table itself. ``format`` is any file format that the session
    writes with partition folders; it may differ from one publish to the next. Files are clustered
    by ``sort_by`` within each partition. A second publish of the same time is refused.
    """
    spark, by, at = rows.sparkSession, list(by), as_instant(at)
    folder = Folder(spark, table)
    record = _record(folder)
    if any(datetime.fromisoformat(e["published_at"]) == at for e in record["publishes"]):
        raise ValueError(f"{table} already has a publish of {at}")
    schema = T.StructType([f for f in rows.schema if f.name not in by] + [rows.schema[c] for c in by])
    entry = {"published_at": at.isoformat(), "folder": f"{CONTENT}{at:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}",
             "format": format, "schema": schema.jsonValue(), "replaced_at": None, "removed": False}
    try:
        with sinks.microsecond_timestamps(spark):
            (sinks.cluster_for_write(rows, by, sort_by).write.format(format).partitionBy(*by)
             .options(**FORMAT_OPTIONS.get(format, {})).save(f"{folder.path}/{entry['folder']}"))
    except Exception:
        folder.remove(entry["folder"])
        raise
    record["publishes"].append(entry)
    _switch(folder, record, entry, at)
    remove_expired(spark, table, at, retain_hours, dry_run=False)
    return _read(spark, table, entry)


def restore(spark: SparkSession, table: str, published_at: datetime | str, at: datetime | str | None = None) -> DataFrame:
    """Put the content of an earlier publish back in place, as of ``at``, and read it.

    No row is copied. What was current counts as replaced from ``at`` on and is kept for its
    own retention. A time without a publish, or whose content is removed, is refused.
    """
    folder = Folder(spark, table)
    record = _record(folder)
    entry = _find(record, published_at)
    if entry["folder"] != record["current"]:
        _switch(folder, record, entry, as_instant(at))
    return _read(spark, table, entry)


def remove_expired(spark: SparkSession, table: str, as_of: datetime | str | None = None,
                   retain_hours: float = RETAIN_HOURS, dry_run: bool = True) -> list[str]:
    """Times of the publishes replaced more than ``retain_hours`` before ``as_of``.

    Unless it is a dry run, their content is deleted. The record says so first, so no reader is
    sent to content half deleted, and a run that stopped in between is finished by the next.
    """
    folder, cutoff = Folder(spark, table), as_instant(as_of) - timedelta(hours=retain_hours)
    record = _record(folder)
    expired = [e for e in record["publishes"] if e["replaced_at"] and not e["removed"]
               and datetime.fromisoformat(e["replaced_at"]) < cutoff]
    if not dry_run:
        for entry in expired:
            entry["removed"] = True
        if expired:
            folder.replace_text(RECORD, json.dumps(record, indent=1))
        left = set(folder.names())
        for entry in record["publishes"]:
            if entry["removed"] and entry["folder"] in left:
                folder.remove(entry["folder"])
    return [e["published_at"] for e in expired]


def publish_history(spark: SparkSession, table: str) -> DataFrame:
    """One row per publish: its time, ``current``, ``kept`` or ``removed``, and the rows it still has."""
    record = _record(Folder(spark, table))
    found = spark.createDataFrame([], "published_at timestamp, state string, rows bigint")
    for entry in record["publishes"]:
        state = "removed" if entry["removed"] else "current" if entry["folder"] == record["current"] else "kept"
        rows = spark.range(1).select(F.lit(0).cast("long").alias("rows")) if entry["removed"] else \
            _read(spark, table, entry).agg(F.count(F.lit(1)).alias("rows"))
        published_at = F.lit(datetime.fromisoformat(entry["published_at"])).cast("timestamp")
        found = found.unionByName(rows.select(published_at.alias("published_at"), F.lit(state).alias("state"), "rows"))
    return found


def transform_and_retain(records: DataFrame, table: str, at: datetime | str | None = None, format: str = "parquet",
                         retain_hours: float = RETAIN_HOURS) -> DataFrame:
    """One run of the publishing job: stamp, date parts, distinct rows, publish, clean up."""
    at = as_instant(at)
    return publish(stamped_distinct(records, at=at), table, at, format, retain_hours=retain_hours)
