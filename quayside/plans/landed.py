"""Jobs over raw landed JSON Lines ``landed_lines``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import sinks, transform
from quayside.plans.records import DEFAULT_AT
from quayside.session import work_path, written_meanwhile
from quayside.sources import landed
from quayside.tables import read_table, table_path


def lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_lines")


def load(spark: SparkSession, root: str, records_path: str | None = None,
         quarantine_path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Parse the landed lines into a records table with a quarantine table beside it."""
    base = work_path(spark, "landed-load")
    return landed.load_landed_json(lines(spark, root), records_path or f"{base}/records",
                                   quarantine_path or f"{base}/quarantine",
                                   sources=[table_path(root, "landed_lines")])


def parse_landed_json(spark: SparkSession, root: str) -> DataFrame:
    """Typed record rows of every well-formed landed line, as written; bad lines are
    written to the quarantine table beside them."""
    return load(spark, root)[0]


def quarantine_landed_lines(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine table: landed lines that are not records, with the reason."""
    return load(spark, root)[1]


def landed_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Top-level fields per landed file, and whether each is declared."""
    return landed.landed_schema_drift(lines(spark, root))


def duplicate_landed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Line texts written more than once in the same file."""
    return landed.duplicate_landed_lines(lines(spark, root))


def invalid_dates_report(spark: SparkSession, root: str) -> DataFrame:
    """Records whose date text is present but invalid."""
    return landed.invalid_dates_report(landed.parse_landed_json(lines(spark, root)))


def publish_landed_json(spark: SparkSession, root: str, at: datetime | str = DEFAULT_AT,
                        target: str | None = None, quarantine: str | None = None,
                        strict_dates: bool = False) -> DataFrame:
    """Parse landed lines, quarantine bad ones, then stamp, dedup and publish by day.

    With ``strict_dates`` the load stops before writing when a record has a date text
    that is not a valid date; otherwise such records load with a null date. The lines
    are parsed once for the check and both writes.
    """
    target = target or work_path(spark, "landed-published")
    quarantine = quarantine or work_path(spark, "landed-quarantine")
    with written_meanwhile(landed.parse_lines(lines(spark, root)).drop("_record"), "landed-parsed") as parsed:
        records = parsed.where(F.col("reason").isNull()).select(*[f.name for f in landed.RECORD_SCHEMA.fields])
        bad = parsed.where(F.col("reason").isNotNull()).select("file_path", "line_no", "line", "reason")
        if strict_dates and landed.invalid_dates_report(records).limit(1).count():
            raise ValueError("strict date validation failed: landed records with invalid dates")
        inputs = [table_path(root, "landed_lines")]
        sinks.write_overwrite(bad, quarantine, sources=inputs)
        rows = transform.stamped_distinct(records.drop("file_path", "line_no"), at=at)
        sinks.write_partitioned(rows, target, sources=inputs)
    return sinks.read_back(spark, target, rows.schema)


# DuckDB statements of the same results, over the input tables registered as views.
_DATE_RE = ("^([0-9]{4})-([0-9]{2})-([0-9]{2})"
            "(?:[T ]([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])(?:\\.([0-9]{1,6}))?(Z|[+-][0-9]{2}:[0-9]{2})?)?$")

CLASSIFIED_LINES_SQL = f"""
WITH l AS (
  SELECT file_path, line_no, line,
         regexp_replace(regexp_replace(line, '^\\x{{FEFF}}', ''), '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g') AS t
  FROM landed_lines),
v AS (
  SELECT *, CASE WHEN json_valid(t) THEN t END AS vt FROM l WHERE t <> ''),
j AS (
  SELECT file_path, line_no, line, coalesce(json_type(vt) = 'OBJECT', false) AS is_obj,
         CASE WHEN json_type(vt) = 'OBJECT' THEN vt END AS t
  FROM v),
c AS (
  SELECT *, CASE WHEN NOT is_obj THEN 'not_json'
                 WHEN coalesce(json_type(t, '$.id') NOT IN ('BIGINT', 'UBIGINT'), true) THEN 'bad_id' END AS reason
  FROM j),
p AS (
  SELECT file_path, line_no, line, reason,
         CASE WHEN reason IS NULL THEN CAST(json_extract(t, '$.id') AS BIGINT) END AS id,
         CASE WHEN json_type(t, '$.date') = 'VARCHAR' THEN json_extract_string(t, '$.date') END AS date_text,
         CASE WHEN json_type(t, '$.account') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract(t, '$.account') AS BIGINT) END AS account,
         CASE WHEN json_type(t, '$.kind') = 'VARCHAR' THEN json_extract_string(t, '$.kind') END AS kind,
         CASE WHEN json_type(t, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(CAST(CAST(json_extract(t, '$.amount') AS VARCHAR) AS DECIMAL(38, 12)) AS DECIMAL(18, 2))
              END AS amount,
         CASE WHEN json_type(t, '$.currency') = 'VARCHAR' THEN json_extract_string(t, '$.currency') END AS currency,
         CASE WHEN json_type(t, '$.tags') = 'ARRAY'
               AND coalesce(list_bool_and(list_transform(json_extract(t, '$.tags[*]'),
                                                         lambda x: json_type(x) IN ('VARCHAR', 'NULL'))), true)
              THEN CAST(json_extract(t, '$.tags') AS VARCHAR[]) END AS tags,
         CASE WHEN json_type(t, '$.note') = 'VARCHAR' THEN json_extract_string(t, '$.note') END AS note,
         t
  FROM c),
d AS (
  SELECT *, regexp_extract(date_text, '{_DATE_RE}', ['y', 'mo', 'd', 'h', 'mi', 's', 'f', 'z']) AS g,
         regexp_matches(date_text, '{_DATE_RE}') AS ok
  FROM p)
SELECT file_path, line_no, line, reason, id, date_text,
       CASE WHEN ok AND TRY_CAST(g.y || '-' || g.mo || '-' || g.d AS DATE) IS NOT NULL THEN
         (CAST(g.y || '-' || g.mo || '-' || g.d || ' ' || coalesce(nullif(g.h, ''), '00') || ':'
               || coalesce(nullif(g.mi, ''), '00') || ':' || coalesce(nullif(g.s, ''), '00') || '.'
               || rpad(g.f, 6, '0') AS TIMESTAMP)
          - CASE WHEN g.z IN ('', 'Z') THEN INTERVAL 0 MINUTE
                 ELSE (CASE WHEN left(g.z, 1) = '-' THEN -1 ELSE 1 END)
                      * (CAST(substr(g.z, 2, 2) AS INTEGER) * INTERVAL 1 HOUR
                         + CAST(substr(g.z, 5, 2) AS INTEGER) * INTERVAL 1 MINUTE) END) AT TIME ZONE 'UTC'
       END AS date,
       account, kind, amount, currency, tags, note, t
FROM d
"""

PARSE_LANDED_JSON_SQL = f"""
SELECT file_path, line_no, id, date_text, date, account, kind, amount, currency, tags, note
FROM ({CLASSIFIED_LINES_SQL}) WHERE reason IS NULL
"""

QUARANTINE_LANDED_LINES_SQL = f"""
SELECT file_path, line_no, line, reason FROM ({CLASSIFIED_LINES_SQL}) WHERE reason IS NOT NULL
"""

LANDED_SCHEMA_DRIFT_SQL = f"""
WITH k AS (SELECT file_path, unnest(json_keys(t)) AS field FROM ({CLASSIFIED_LINES_SQL}) WHERE reason IS NULL)
SELECT file_path, field, count(*) AS lines,
       field IN ('id', 'date', 'account', 'kind', 'amount', 'currency', 'tags', 'note') AS declared
FROM k GROUP BY file_path, field
"""

INVALID_DATES_REPORT_SQL = f"""
SELECT file_path, line_no, date_text FROM ({PARSE_LANDED_JSON_SQL}) WHERE date_text IS NOT NULL AND date IS NULL
"""

DUPLICATE_LANDED_LINES_SQL = """
SELECT file_path, line, count(*) AS copies, min(line_no) AS first_line_no
FROM landed_lines
WHERE regexp_replace(line, '^[\\s\\p{Z}\\x{85}\\x{1c}-\\x{1f}]+|[\\s\\p{Z}\\x{85}\\x{1c}-\\x{1f}]+$', '', 'g') <> ''
GROUP BY file_path, line
HAVING count(*) >= 2
"""

PUBLISH_LANDED_JSON_SQL = f"""
SELECT DISTINCT id, date_text, date, account, kind, amount, currency, tags, note,
       TIMESTAMPTZ '2024-04-01 00:00:00+00' AS processed_date,
       CAST(year(date AT TIME ZONE 'UTC') AS INTEGER) AS year,
       CAST(month(date AT TIME ZONE 'UTC') AS INTEGER) AS month,
       CAST(day(date AT TIME ZONE 'UTC') AS INTEGER) AS day
FROM ({PARSE_LANDED_JSON_SQL})
"""
