"""Jobs over records that land more than once: latest versions, histories, feeds, deliveries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import versions as ops
from quayside.operators.transform import as_instant
from quayside.plans.records import records

# The change feed compares what had landed before the first instant with what landed from the second on.
OLD_BEFORE = "2024-03-01T00:00:00+00:00"
NEW_FROM = "2024-02-01T00:00:00+00:00"


def record_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each record with the time span in which it was valid."""
    return ops.record_history(records(spark, root))


def daily_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Records and total amount per UTC day, kind and currency, each record counted once."""
    return ops.daily_amounts(records(spark, root))


def missing_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Spans of days in which an upstream system landed nothing."""
    return ops.missing_deliveries(records(spark, root))


def publish_changes(spark: SparkSession, root: str, old_before: datetime | str = OLD_BEFORE,
                    new_from: datetime | str = NEW_FROM) -> DataFrame:
    """Records added, removed or changed between two states of the landed records."""
    rows = records(spark, root)
    return ops.changed_records(rows.where(F.col("loaded_at") < F.lit(as_instant(old_before))),
                               rows.where(F.col("loaded_at") >= F.lit(as_instant(new_from))))


# DuckDB statements of the same results, over the input tables registered as views.
_CONTENT_SQL = "date, account_id, kind, region, amount, currency, score, tags, attrs, note"

# The last of several rows first: nulls lowest, also inside arrays and structs.
_TIES_SQL = """date DESC NULLS LAST, account_id DESC NULLS LAST, kind DESC NULLS LAST, region DESC NULLS LAST,
  amount DESC NULLS LAST, currency DESC NULLS LAST, score DESC NULLS LAST,
  list_transform(tags, lambda x: coalesce('1' || x, '0')) DESC NULLS LAST, attrs IS NOT NULL DESC,
  attrs.channel DESC NULLS LAST, attrs.device DESC NULLS LAST, attrs.batch_no DESC NULLS LAST,
  note DESC NULLS LAST, src_file DESC NULLS LAST"""


def latest_sql(where: str = "TRUE") -> str:
    return f"""SELECT * FROM source_rows WHERE {where}
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC, {_TIES_SQL}) = 1"""


RECORD_HISTORY_SQL = f"""
WITH landings AS (SELECT * FROM source_rows
                  QUALIFY row_number() OVER (PARTITION BY row_id, loaded_at ORDER BY {_TIES_SQL}) = 1),
opened AS (SELECT * FROM landings
           QUALIFY row({_CONTENT_SQL}) IS DISTINCT FROM lag(row({_CONTENT_SQL})) OVER (PARTITION BY row_id ORDER BY loaded_at))
SELECT row_id, CAST(row_number() OVER w AS INTEGER) AS version, loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to,
       {_CONTENT_SQL}
FROM opened WINDOW w AS (PARTITION BY row_id ORDER BY loaded_at)
"""

_SPACE_SQL = r"[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x0b\x1c-\x1f]+"


def _code_sql(col: str) -> str:
    return f"lower(regexp_replace(regexp_replace({col}, '^{_SPACE_SQL}', ''), '{_SPACE_SQL}$', ''))"


DAILY_AMOUNTS_SQL = f"""
SELECT CAST(date AT TIME ZONE 'UTC' AS DATE) AS day, {_code_sql('kind')} AS kind, {_code_sql('currency')} AS currency,
       count(*) AS records, count(*) FILTER (WHERE amount IS NULL) AS without_amount, sum(amount) AS amount
FROM ({latest_sql()}) GROUP BY ALL
"""

MISSING_DELIVERIES_SQL = """
WITH d AS (SELECT DISTINCT string_split(src_file, '/')[2] AS system, CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS day FROM source_rows),
g AS (SELECT system, day + 1 AS first_day, lead(day) OVER (PARTITION BY system ORDER BY day) AS next_day,
             max(day) OVER () AS latest FROM d)
SELECT system, first_day, coalesce(next_day - 1, latest) AS last_day,
       CAST(coalesce(next_day - 1, latest) - first_day + 1 AS BIGINT) AS days, next_day IS NULL AS ongoing
FROM g WHERE first_day <= coalesce(next_day - 1, latest)
"""

_DIFFERING_SQL = ", ".join(f"CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in ops.CONTENT)
_SHOWN_SQL = ", ".join(f"CASE WHEN n.row_id IS NULL THEN o.{c} ELSE n.{c} END AS {c}" for c in ops.CONTENT)

PUBLISH_CHANGES_SQL = f"""
WITH o AS ({latest_sql("loaded_at < TIMESTAMPTZ '2024-03-01 00:00:00+00'")}),
n AS ({latest_sql("loaded_at >= TIMESTAMPTZ '2024-02-01 00:00:00+00'")}),
j AS (SELECT coalesce(n.row_id, o.row_id) AS row_id,
             CASE WHEN o.row_id IS NULL THEN 'added' WHEN n.row_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
             list_filter([{_DIFFERING_SQL}], lambda c: c IS NOT NULL) AS differing, {_SHOWN_SQL}
      FROM o FULL JOIN n ON o.row_id = n.row_id)
SELECT row_id, change, CASE WHEN change = 'changed' THEN differing END AS changed_columns, {_CONTENT_SQL}
FROM j WHERE change != 'changed' OR len(differing) > 0
"""
