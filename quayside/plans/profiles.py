"""Profiling jobs over landed records ``source_rows``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import approx, learn, profiling
from quayside.plans.records import records


def daily_partition_stats(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct rows, accounts and late rows per UTC day."""
    return profiling.daily_partition_stats(records(spark, root))


def duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Exact duplicate rows per landed file."""
    return profiling.duplicate_report(records(spark, root))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of whole days between a record's date and its landing."""
    return profiling.late_arrival_report(records(spark, root))


def hot_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Ten accounts with most rows and their share."""
    return profiling.hot_key_report(records(spark, root))


def relanded_records(spark: SparkSession, root: str) -> DataFrame:
    """Records delivered in more than one landed file."""
    return profiling.relanded_records(records(spark, root))


def amended_row_ids(spark: SparkSession, root: str) -> DataFrame:
    """Records whose kind or amount changed between deliveries."""
    return profiling.amended_row_ids(records(spark, root))


def category_variants(spark: SparkSession, root: str) -> DataFrame:
    """Raw spellings of kind, region and currency with their folded form."""
    return profiling.category_variants(records(spark, root))


def approx_distinct_accounts_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct accounts per UTC day."""
    return approx.approx_distinct_per_day(records(spark, root))


def approx_date_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate deciles of record dates."""
    return approx.approx_date_quantiles(records(spark, root))


def approx_heavy_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts with at least 1% of all rows."""
    return approx.heavy_hitters(records(spark, root))


def sample_rows_per_day(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Repeatable 1% Bernoulli sample of landed records."""
    return approx.sample_rows(records(spark, root), fraction, seed)


def forecast_daily_volume(spark: SparkSession, root: str, horizon_days: int = 14) -> DataFrame:
    """Forecast of records per UTC day for the coming weeks."""
    return learn.forecast_daily_volume(records(spark, root), horizon_days)


def volume_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """UTC days whose record volume departs from the trailing four weeks."""
    return learn.volume_anomalies(records(spark, root))


# DuckDB statements of the same results, over the input tables registered as views.
_UTC_DAY_SQL = """CAST(year(date AT TIME ZONE 'UTC') AS INTEGER) AS year,
       CAST(month(date AT TIME ZONE 'UTC') AS INTEGER) AS month,
       CAST(day(date AT TIME ZONE 'UTC') AS INTEGER) AS day"""

DAILY_PARTITION_STATS_SQL = f"""
WITH d AS (SELECT *, count(*) AS copies FROM source_rows GROUP BY ALL)
SELECT {_UTC_DAY_SQL},
       CAST(sum(copies) AS BIGINT) AS rows,
       count(*) AS distinct_rows,
       count(DISTINCT account_id) AS accounts,
       CAST(coalesce(sum(copies) FILTER (WHERE epoch_us(loaded_at) - epoch_us(date) >= 86400000000), 0) AS BIGINT)
         AS late_rows
FROM d
GROUP BY 1, 2, 3
"""

DUPLICATE_REPORT_SQL = """
WITH d AS (SELECT *, count(*) AS copies FROM source_rows GROUP BY ALL)
SELECT src_file, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(copies) - count(*) AS BIGINT) AS duplicate_rows
FROM d
GROUP BY src_file
"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT CAST(floor((epoch_us(loaded_at) - epoch_us(date)) / 86400000000.0) AS BIGINT) AS lag_days,
       count(*) AS rows
FROM source_rows
WHERE date IS NOT NULL
GROUP BY 1
"""

HOT_KEY_REPORT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, account_id) AS INTEGER) AS rank,
       account_id, count(*) AS rows,
       count(*) / (SELECT count(*) FROM source_rows) AS share
FROM source_rows
WHERE account_id IS NOT NULL
GROUP BY account_id
QUALIFY rank <= 10
"""

RELANDED_RECORDS_SQL = """
SELECT row_id, count(DISTINCT src_file) AS files, min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at
FROM source_rows
WHERE row_id IS NOT NULL
GROUP BY row_id
HAVING count(DISTINCT src_file) >= 2
"""

AMENDED_ROW_IDS_SQL = """
SELECT row_id, count(DISTINCT {'k': kind, 'a': amount}) AS versions, min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at
FROM source_rows
GROUP BY row_id
HAVING count(DISTINCT {'k': kind, 'a': amount}) >= 2
"""

_FOLD_SQL = "lower(regexp_replace(v, '^[\\s\\p{Z}\\x{85}\\x{1c}-\\x{1f}]+|[\\s\\p{Z}\\x{85}\\x{1c}-\\x{1f}]+$', '', 'g'))"

CATEGORY_VARIANTS_SQL = f"""
WITH v AS (
  SELECT 'kind' AS column_name, kind AS v FROM source_rows
  UNION ALL SELECT 'region', region FROM source_rows
  UNION ALL SELECT 'currency', currency FROM source_rows)
SELECT column_name, v AS raw_value, {_FOLD_SQL} AS normalized, count(*) AS rows
FROM v
GROUP BY column_name, v
"""
