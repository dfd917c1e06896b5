"""Jobs over the landed records table ``source_rows``.

Each job takes a session and the folder holding the input tables and returns a
DataFrame. Jobs that write take their output folder as an argument; the ``(spark, root)``
forms place output in a fresh folder below the shared checkpoint folder.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import maintenance, sinks, transform
from quayside.session import work_path
from quayside.tables import read_table, table_path

# Processing instant used by the jobs when none is given, so reruns are repeatable.
DEFAULT_AT = "2024-04-01T00:00:00+00:00"

RECORDS = "source_rows"


def records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, RECORDS)


def transform_records(spark: SparkSession, root: str, at: datetime | str = DEFAULT_AT) -> DataFrame:
    """Stamp, add UTC year/month/day, drop exact duplicates, order by date."""
    return transform.transform_records(records(spark, root), at=at)


def stamp_processed(spark: SparkSession, root: str, at: datetime | str = DEFAULT_AT) -> DataFrame:
    """Every record with ``processed_date`` set to one instant."""
    return transform.stamp_processed(records(spark, root), at)


def derive_date_parts(spark: SparkSession, root: str) -> DataFrame:
    """Every record with its UTC calendar year, month and day."""
    return transform.derive_date_parts(records(spark, root))


def derive_year(spark: SparkSession, root: str) -> DataFrame:
    """Every record with its UTC calendar year."""
    return transform.derive_year(records(spark, root))


def derive_month(spark: SparkSession, root: str) -> DataFrame:
    """Every record with its UTC calendar month (1-12)."""
    return transform.derive_month(records(spark, root))


def derive_day(spark: SparkSession, root: str) -> DataFrame:
    """Every record with its UTC day of month (1-31)."""
    return transform.derive_day(records(spark, root))


def dedup_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per set of records equal in every column."""
    return transform.dedup_rows(records(spark, root))


def sort_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Every record, ordered by date ascending with nulls first."""
    return transform.sort_by_date(records(spark, root))


def publish(df: DataFrame, target: str, at: datetime | str = DEFAULT_AT,
            sources=None, max_rows_per_file: int | None = None,
            num_ranges: int | None = None) -> DataFrame:
    """Transform ``df`` and replace the whole table at ``target``; return it read back.

    The plan is scan, projection, distinct (two-phase aggregate), a range shuffle on
    (year, month, day, date) and a local sort, then the partitioned write: rows are in
    date order inside every file and days never interleave across files.
    """
    rows = transform.stamped_distinct(df, at=at)
    sinks.write_partitioned(rows, target, sources=sources, max_rows_per_file=max_rows_per_file,
                            num_ranges=num_ranges)
    return sinks.read_back(df.sparkSession, target, rows.schema)


def transform_and_publish(spark: SparkSession, root: str, at: datetime | str = DEFAULT_AT,
                          target: str | None = None) -> DataFrame:
    """Transform the landed records and overwrite the published, day-partitioned table."""
    target = target or work_path(spark, "published")
    return publish(records(spark, root), target, at, sources=[table_path(root, RECORDS)])


def write_partitioned_days(spark: SparkSession, root: str, at: datetime | str = DEFAULT_AT,
                           target: str | None = None) -> DataFrame:
    """Write the transformed records one folder per UTC day and read them back."""
    target = target or work_path(spark, "days")
    rows = transform.stamped_distinct(records(spark, root), at=at)
    sinks.write_partitioned(rows, target, sources=[table_path(root, RECORDS)])
    return sinks.read_back(spark, target, rows.schema)


def zorder_cluster(spark: SparkSession, root: str, files_per_partition: int = 4,
                   at: datetime | str = DEFAULT_AT, target: str | None = None) -> DataFrame:
    """Write the transformed records clustered by date, ``files_per_partition`` files a day.

    Each file covers a narrow, non-overlapping slice of one day, and Parquet min/max statistics
    on date let readers skip it.
    """
    target = target or work_path(spark, "clustered")
    rows = transform.stamped_distinct(records(spark, root), at=at)
    maintenance.write_clustered(rows, target, files_per_partition=files_per_partition)
    return sinks.read_back(spark, target, rows.schema)


# DuckDB statements of the same results, over the input tables registered as views.
# UTC calendar parts of a timestamptz, whatever the DuckDB session time zone.
UTC_PARTS_SQL = """CAST(year(date AT TIME ZONE 'UTC') AS INTEGER) AS year,
       CAST(month(date AT TIME ZONE 'UTC') AS INTEGER) AS month,
       CAST(day(date AT TIME ZONE 'UTC') AS INTEGER) AS day"""

RECORD_COLUMNS_SQL = "row_id, date, account_id, kind, region, amount, currency, score, tags, attrs, note, src_file, loaded_at"

TRANSFORM_RECORDS_SQL = f"""
SELECT DISTINCT {RECORD_COLUMNS_SQL},
       TIMESTAMPTZ '2024-04-01 00:00:00+00' AS processed_date,
       {UTC_PARTS_SQL}
FROM source_rows
ORDER BY date NULLS FIRST
"""

STAMP_PROCESSED_SQL = f"""
SELECT {RECORD_COLUMNS_SQL}, TIMESTAMPTZ '2024-04-01 00:00:00+00' AS processed_date
FROM source_rows
"""

DERIVE_DATE_PARTS_SQL = f"""
SELECT *, {UTC_PARTS_SQL}
FROM source_rows
"""

DERIVE_YEAR_SQL = "SELECT *, CAST(year(date AT TIME ZONE 'UTC') AS INTEGER) AS year FROM source_rows"

DERIVE_MONTH_SQL = "SELECT *, CAST(month(date AT TIME ZONE 'UTC') AS INTEGER) AS month FROM source_rows"

DERIVE_DAY_SQL = "SELECT *, CAST(day(date AT TIME ZONE 'UTC') AS INTEGER) AS day FROM source_rows"

DEDUP_ROWS_SQL = "SELECT DISTINCT * FROM source_rows"

SORT_BY_DATE_SQL = "SELECT * FROM source_rows ORDER BY date NULLS FIRST"
