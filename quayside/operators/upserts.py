"""Changes to single records of a plain partitioned table: merging newer versions, erasing keys.

Only partitions that hold a changed record are rewritten; all others keep their files. The
rewritten partitions are first written beside the table and then exchanged with the old ones,
all or none: an error on the way moves back what was moved, and if the whole job is lost in the middle,
the next one finds its plan and does so. Replaced files are deleted once the exchange is complete.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import sinks
from quayside.operators.maintenance import partition_key
from quayside.operators.transform import derive_date_parts, quoted, stamp_processed
from quayside.operators.versions import KEY, LANDED, STAMP, latest_versions, version_order
from quayside.session import written_meanwhile
from quayside.sources.storage import Folder

PLAN = "plan.json"


def _beside(table: str, use: str) -> str:
    """A fresh folder next to the table, on the same storage, that scans pass over."""
    parent, _, name = table.rstrip("/").rpartition("/")
    return f"{parent}/_{name}-{use}-{uuid.uuid4().hex[:12]}"


def _undo(spark: SparkSession, table: str, aside: Folder) -> None:
    """Move everything back to where it was before the exchange whose plan lies in ``aside``."""
    live = Folder(spark, table)
    for folder, was_there in json.loads(aside.read_text(PLAN)).items():
        moved = aside.exists(folder)
        if live.exists(folder) and (moved or not was_there):
            live.move(folder, aside, f"undone/{folder}")
        if moved:
            aside.move(folder, live, folder)
    aside.remove()


def settle(spark: SparkSession, table: str) -> None:
    """Finish what a lost job left behind: undo an exchange cut short, delete files already replaced."""
    parent, _, name = table.rstrip("/").rpartition("/")
    for left in Folder(spark, parent).names():
        if re.fullmatch(rf"_{re.escape(name)}-replaced-[0-9a-f]{{12}}", left):
            aside = Folder(spark, f"{parent}/{left}")
            _undo(spark, table, aside) if aside.exists(PLAN) else aside.remove()


def exchange_partitions(spark: SparkSession, table: str, staged: str, folders: Iterable[str]) -> None:
    """Put the partition ``folders`` of ``staged`` in place of the table's, all or none.

    A folder that ``staged`` lacks just leaves the table. The replaced files are deleted.
    """
    live, new, aside = Folder(spark, table), Folder(spark, staged), Folder(spark, _beside(table, "replaced"))
    folders = sorted(folders)
    aside.replace_text(PLAN, json.dumps({f: live.exists(f) for f in folders}))
    try:
        for folder in folders:
            if live.exists(folder):
                live.move(folder, aside, folder)
            if new.exists(folder):
                new.move(folder, live, folder)
    except Exception:
        _undo(spark, table, aside)
        raise
    aside.remove(PLAN)
    aside.remove()


def _rewrite(rows: DataFrame, table: str, folders: Iterable[str], by: Sequence[str], sort_by: Sequence[str], format: str) -> None:
    """Replace the partition ``folders`` of the table by ``rows``, which may come from them."""
    spark, staged = rows.sparkSession, _beside(table, "staged")
    try:
        sinks.write_partitioned(rows, staged, by, sort_by, format=format)
        exchange_partitions(spark, table, staged, folders)
    finally:
        Folder(spark, staged).remove()


def merge_latest(batch: DataFrame, table: str, at: datetime | str | None = None, key: str = KEY, landed: str = LANDED,
                 by: Sequence[str] = sinks.PARTITION_COLUMNS, sort_by: Sequence[str] = ("date",),
                 format: str = "parquet") -> DataFrame:
    """Merge landed records into the current-state table at ``table``, and read it back.

    The table holds each record once, in its latest version (see
    :func:`~quayside.operators.versions.latest_versions`); a record whose date changed moves to its
    new partition. Merging a batch again, or an older one, changes nothing and rewrites no file.
    A table that doesn't exist yet is built from the batch.

    Finding what changed reads only keys, landing times and partitions of the table. Whole rows
    are compared just where a record landed at the very instant the table already has.
    """
    spark, by = batch.sparkSession, list(by)
    settle(spark, table)
    latest = derive_date_parts(stamp_processed(latest_versions(batch, key, landed), at, STAMP))
    if not Folder(spark, table).exists():
        staged = _beside(table, "staged")
        sinks.write_partitioned(latest, staged, by, sort_by, format=format)
        parent, _, name = table.rstrip("/").rpartition("/")
        Folder(spark, parent).move(staged.rpartition("/")[2], Folder(spark, parent), name)
        return sinks.read_back(spark, table, latest.schema, format)

    current = sinks.read_back(spark, table, latest.schema, format)
    heads = current.select(quoted(key).alias("_key"), quoted(landed).alias("_landed"), F.struct(*map(quoted, by)).alias("_held"))
    met = latest.join(heads, quoted(key).eqNullSafe(F.col("_key")), "left")
    with written_meanwhile(met, "merge-met") as met:
        newer = met.where(F.col("_held").isNull() | (F.struct(quoted(landed)) > F.struct(F.col("_landed").alias(landed))))
        tied = met.where(F.col("_held").isNotNull() & quoted(landed).eqNullSafe(F.col("_landed")))
        whole = current.select(quoted(key).alias("_same"), version_order(current, landed, (STAMP, *by)).alias("_place"))
        # Ties are few as a rule. Written by themselves they go to the table's rows, and no whole row has to move.
        with written_meanwhile(tied, "merge-tied") as tied:
            tied = tied.join(whole, F.col("_key").eqNullSafe(F.col("_same"))).where(
                version_order(latest, landed, (STAMP, *by)) > F.col("_place"))
            changed = newer.unionByName(tied.drop("_same", "_place"))

            touched = changed.select(*by).union(changed.where(F.col("_held").isNotNull()).select("_held.*"))
            folders = [r[0] for r in touched.select(partition_key(by)).distinct().collect()]
            if folders:
                others = current.where(partition_key(by).isin(folders)).join(
                    changed.select(F.col("_key")), quoted(key).eqNullSafe(F.col("_key")), "left_anti")
                _rewrite(others.unionByName(changed.select(*map(quoted, latest.columns))), table, folders, by, sort_by, format)
    return sinks.read_back(spark, table, latest.schema, format)


def erase_keys(spark: SparkSession, table: str, ids: DataFrame, col: str = "account_id",
               by: Sequence[str] = sinks.PARTITION_COLUMNS, sort_by: Sequence[str] = ("date",),
               schema=None, format: str = "parquet") -> DataFrame:
    """Erase every row whose ``col`` is among ``ids`` (its first column), and read the table back.

    Rows without a value stay, also if ``ids`` holds a null; repeated ids and ids without rows
    change nothing. Afterwards no file of the table, replaced ones included, holds an erased row.
    """
    settle(spark, table)
    current = sinks.read_back(spark, table, schema, format)
    erased = ids.select(F.col(f"`{ids.columns[0]}`").alias("_erased")).where("_erased IS NOT NULL").distinct()
    # Written first: where the ids are few, they go to the table's rows and no row has to move.
    with written_meanwhile(erased, "erased-keys") as erased:
        matches = quoted(col) == F.col("_erased")
        folders = [r[0] for r in current.join(erased, matches, "left_semi").select(partition_key(by)).distinct().collect()]
        if folders:
            kept = current.where(partition_key(by).isin(folders)).join(erased, matches, "left_anti")
            _rewrite(kept, table, folders, by, sort_by, format)
    return sinks.read_back(spark, table, current.schema, format)
