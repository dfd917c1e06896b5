"""Jobs over the file inventory ``table_files`` of published tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import maintenance as ops
from quayside.tables import read_table

# The instant at which vacuum and reclaimable-space reports are evaluated.
DEFAULT_AS_OF = "2024-04-01T00:00:00+00:00"


def inventory(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "table_files")


def small_file_report(spark: SparkSession, root: str, small_bytes: int = ops.SMALL_FILE_BYTES) -> DataFrame:
    """Live and small data files per table partition."""
    return ops.small_file_report(inventory(spark, root), small_bytes)


def clustering_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Overlapping file date ranges per table partition."""
    return ops.clustering_overlap(inventory(spark, root))


def storage_by_table(spark: SparkSession, root: str) -> DataFrame:
    """Live, removed and orphan storage per table."""
    return ops.storage_by_table(inventory(spark, root))


def reclaimable_bytes(spark: SparkSession, root: str, as_of: datetime | str = DEFAULT_AS_OF,
                      retain_hours: float = ops.DEFAULT_RETAIN_HOURS) -> DataFrame:
    """Files and bytes a vacuum at ``as_of`` would remove, per table."""
    return ops.reclaimable_bytes(inventory(spark, root), as_of, retain_hours)


def vacuum_table(spark: SparkSession, root: str, as_of: datetime | str = DEFAULT_AS_OF,
                 retain_hours: float = ops.DEFAULT_RETAIN_HOURS, dry_run: bool = True,
                 table_root: str | None = None) -> DataFrame:
    """Files past retention that tables no longer use; deleted under ``table_root`` unless a dry run."""
    files = inventory(spark, root)
    if dry_run:
        return ops.expired_files(files, as_of, retain_hours)
    if not table_root:
        raise ValueError("a table root is needed to delete files")
    return ops.vacuum(files, table_root, as_of, retain_hours, dry_run=False)


def compaction_bin_packing(spark: SparkSession, root: str, target_bytes: int = ops.SMALL_FILE_BYTES) -> DataFrame:
    """Rewrite bins of small live files per partition."""
    return ops.compaction_bin_packing(inventory(spark, root), target_bytes)


# DuckDB statements of the same results, over the input tables registered as views.
_DATA_FILE_SQL = "NOT (regexp_extract(path, '[^/]*$') LIKE '\\_%' ESCAPE '\\' OR regexp_extract(path, '[^/]*$') LIKE '.%')"

SMALL_FILE_REPORT_SQL = f"""
SELECT table_name, partition, count(*) AS live_files, CAST(sum(size_bytes) AS BIGINT) AS live_bytes,
       count(*) FILTER (WHERE size_bytes < 134217728) AS small_files,
       CAST(coalesce(sum(size_bytes) FILTER (WHERE size_bytes < 134217728), 0) AS BIGINT) AS small_bytes_total,
       count(*) FILTER (WHERE size_bytes < 134217728) >= 2 AS needs_compaction
FROM table_files
WHERE live AND {_DATA_FILE_SQL}
GROUP BY table_name, partition
"""

CLUSTERING_OVERLAP_SQL = f"""
WITH f AS (SELECT row_number() OVER () AS i, * FROM table_files WHERE live AND {_DATA_FILE_SQL}),
g AS (SELECT table_name, partition,
             count(*) FILTER (WHERE min_date IS NOT NULL AND max_date IS NOT NULL) AS files,
             count(*) FILTER (WHERE min_date IS NULL OR max_date IS NULL) AS unknown_files
      FROM f GROUP BY table_name, partition),
r AS (SELECT * FROM f WHERE min_date IS NOT NULL AND max_date IS NOT NULL),
p AS (SELECT a.table_name, a.partition, count(*) AS pairs
      FROM r a JOIN r b ON a.table_name = b.table_name AND a.partition = b.partition AND a.i < b.i
      WHERE greatest(a.min_date, b.min_date) <= least(a.max_date, b.max_date)
      GROUP BY a.table_name, a.partition)
SELECT g.table_name, g.partition, g.files, coalesce(p.pairs, 0) AS overlapping_pairs, g.unknown_files
FROM g LEFT JOIN p ON g.table_name = p.table_name AND g.partition = p.partition
"""

STORAGE_BY_TABLE_SQL = """
SELECT table_name,
       count(*) FILTER (WHERE live) AS live_files,
       CAST(coalesce(sum(size_bytes) FILTER (WHERE live), 0) AS BIGINT) AS live_bytes,
       count(*) FILTER (WHERE NOT live AND removed_at IS NOT NULL) AS removed_files,
       CAST(coalesce(sum(size_bytes) FILTER (WHERE NOT live AND removed_at IS NOT NULL), 0) AS BIGINT) AS removed_bytes,
       count(*) FILTER (WHERE NOT live AND removed_at IS NULL) AS orphan_files,
       CAST(coalesce(sum(size_bytes) FILTER (WHERE NOT live AND removed_at IS NULL), 0) AS BIGINT) AS orphan_bytes
FROM table_files
GROUP BY table_name
"""

_EXPIRES_SQL = f"""(NOT live AND {_DATA_FILE_SQL}
  AND coalesce(removed_at, modified_at) < TIMESTAMPTZ '2024-04-01 00:00:00+00' - INTERVAL 168 HOUR)"""

RECLAIMABLE_BYTES_SQL = f"""
SELECT table_name, count(*) FILTER (WHERE {_EXPIRES_SQL}) AS files,
       CAST(coalesce(sum(size_bytes) FILTER (WHERE {_EXPIRES_SQL}), 0) AS BIGINT) AS bytes
FROM table_files
GROUP BY table_name
"""

VACUUM_TABLE_SQL = f"""
SELECT path, table_name, size_bytes, coalesce(removed_at, modified_at) AS expired_since
FROM table_files
WHERE {_EXPIRES_SQL}
  AND table_name IN (SELECT table_name FROM table_files WHERE live)
"""
