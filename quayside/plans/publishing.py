"""The run as a whole and the publishing variants: ingest, day ranges, partial replaces.

Folders are arguments: a landing tree of raw files, a landing output for the merged
copy, and the published table. All must be disjoint, since Parquet overwrites delete
their target before writing.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.functions.dates import utc_date
from quayside.operators import sinks, transform
from quayside.session import work_path
from quayside.sources.files import merged_schema, scan_recursive
from quayside.sources.paths import paths_overlap


def _disjoint(**folders: str) -> None:
    names = list(folders)
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            if paths_overlap(folders[a], folders[b]):
                raise ValueError(f"{a} {folders[a]!r} overlaps {b} {folders[b]!r}")


def copy_stage(spark: SparkSession, landing: str, landing_out: str, format: str = "parquet",
               schema: T.StructType | None = None, num_files: int | None = 1) -> None:
    """Stage 1: merge every landed file below ``landing`` into ``num_files`` Parquet files
    (``None``: files of the adaptive advisory size)."""
    _disjoint(landing=landing, landing_out=landing_out)
    rows = scan_recursive(spark, landing, format, schema)
    sinks.copy_merge_files(rows, landing_out, "parquet", num_files, sources=[landing])


def copy_merge_landing(spark: SparkSession, landing: str, dst: str, format: str = "parquet",
                       schema: T.StructType | None = None, num_files: int = 1) -> DataFrame:
    """Merge every landed file below ``landing`` into ``num_files`` files at ``dst``; read back.

    Duplicates are kept and no row is parsed or changed. A ``dst`` equal to, inside or
    containing ``landing`` is refused.
    """
    copy_stage(spark, landing, dst, format, schema, num_files)
    return sinks.read_back(spark, dst, schema)


def merge_drifted_files(spark: SparkSession, landing: str, dst: str) -> DataFrame:
    """Merge Parquet files whose columns changed over time into one file at ``dst``; read it back.

    No column, struct field or row is lost: what a file lacks is null, and of two whole-number
    types the wider one is kept (see :func:`~quayside.sources.files.merged_schema`). Types that
    can't be reconciled stop the copy before anything is written.
    """
    _disjoint(landing=landing, dst=dst)
    return copy_merge_landing(spark, landing, dst, schema=merged_schema(spark, landing))


def transform_stage(spark: SparkSession, landing_out: str, target: str,
                    schema: T.StructType | None = None, at: datetime | str | None = None,
                    date_col: str = "date") -> DataFrame:
    """Stage 2: transform the merged rows and publish them, clustered by date.

    The new table is written to a staging folder first and swapped in only once it is
    complete, so a failure while computing or writing leaves the target as it was.
    """
    _disjoint(landing_out=landing_out, target=target)
    merged = sinks.read_back(spark, landing_out, schema)
    rows = transform.stamped_distinct(merged, date_col, at)
    staged = work_path(spark, "publish-staged")
    sinks.ensure_same_storage(spark, staged, target)
    sinks.write_partitioned(rows, staged, sort_by=(date_col,), sources=[landing_out, target])
    sinks.swap_in(spark, staged, target, work_path(spark, "publish-retired"))
    return sinks.read_back(spark, target, rows.schema)


def ingest_and_publish(spark: SparkSession, landing: str, landing_out: str, target: str,
                       format: str = "parquet", schema: T.StructType | None = None,
                       at: datetime | str | None = None, date_col: str = "date",
                       num_files: int | None = None) -> DataFrame:
    """Copy, then transform and publish. A failed stage raises and stops the rest.

    The copy merges the landed files into files of the adaptive advisory size
    (``num_files=1`` merges them into a single file, at the cost of a single writer).

    Both stages replace their output whole, so rerunning after a stop at any point with
    the same inputs and ``at`` gives the same table: nothing lost, nothing twice.
    """
    _disjoint(landing=landing, landing_out=landing_out, target=target)
    sinks.ensure_same_storage(spark, work_path(spark, "publish-staged"), target)
    at = transform.as_instant(at)
    copy_stage(spark, landing, landing_out, format, schema, num_files)
    return transform_stage(spark, landing_out, target, schema, at, date_col)


def _day(value: date | datetime | str) -> date:
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    return date.fromisoformat(value)


def read_day_range(spark: SparkSession, path: str, first_day: date | str, last_day: date | str,
                   schema: T.StructType | None = None) -> DataFrame:
    """Rows of the published partitions whose (year, month, day) lies in the inclusive range.

    The filter uses only partition columns, so Spark prunes folders at planning time
    and reads no file outside the range; the null partition never matches.
    """
    table = sinks.read_back(spark, path, schema)
    day = F.make_date(F.col("year"), F.col("month"), F.col("day"))
    return table.where(day.between(F.lit(_day(first_day)), F.lit(_day(last_day))))


def rows_of_days(records: DataFrame, first_day: date | str, last_day: date | str,
                 date_col: str = "date") -> DataFrame:
    """Records whose UTC day of date lies in the inclusive range."""
    day = utc_date(F.col(date_col), records.schema[date_col].dataType)
    return records.where(day.between(F.lit(_day(first_day)), F.lit(_day(last_day))))


def backfill_date_range(records: DataFrame, target: str, first_day: date | str, last_day: date | str,
                        at: datetime | str | None = None, date_col: str = "date",
                        schema: T.StructType | None = None) -> DataFrame:
    """Reprocess the records of an inclusive range of UTC days and replace those partitions.

    Other partitions, the null one included, keep their files untouched (dynamic
    partition overwrite commits only the partitions present in the new rows). Days of the
    range that have no record any more are moved aside afterwards.
    """
    rows = transform.stamped_distinct(rows_of_days(records, first_day, last_day, date_col), date_col, at)
    sinks.replace_partitions(rows, target, sort_by=(date_col,))
    filled = {date(*r) for r in rows.select("year", "month", "day").distinct().collect()}
    first, last = _day(first_day), _day(last_day)
    empty = {first + timedelta(n) for n in range((last - first).days + 1)} - filled
    folders = [f"year={d.year}/month={d.month}/day={d.day}" for d in sorted(empty)]
    sinks.move_aside(records.sparkSession, target, folders, work_path(records.sparkSession, "backfill-retired"))
    return sinks.read_back(records.sparkSession, target, schema or rows.schema)


def publish_changed_days(batch: DataFrame, target: str, at: datetime | str | None = None,
                         date_col: str = "date", schema: T.StructType | None = None) -> DataFrame:
    """Incremental publish: replace each day partition present in the transformed batch."""
    rows = transform.stamped_distinct(batch, date_col, at)
    sinks.replace_partitions(rows, target, sort_by=(date_col,))
    return sinks.read_back(batch.sparkSession, target, schema or rows.schema)


def overwrite_table(rows: DataFrame, target: str, by=sinks.PARTITION_COLUMNS,
                    schema: T.StructType | None = None) -> DataFrame:
    """Replace the whole partitioned table with ``rows``; days missing from them disappear."""
    sinks.write_overwrite(rows, target, partition_by=by)
    return sinks.read_back(rows.sparkSession, target, schema or rows.schema)
