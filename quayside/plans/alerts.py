"""Jobs over the launcher log ``log_events`` and the alert configuration tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import alerts as ops
from quayside.operators import logs, sinks
from quayside.session import work_path
from quayside.tables import read_table, table_path


def _inputs(spark: SparkSession, root: str):
    return (read_table(spark, root, "log_events"), read_table(spark, root, "alert_rules"),
            read_table(spark, root, "alert_policies"))


def derive_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts raised by failure and completion log lines."""
    log_events, rules, _ = _inputs(spark, root)
    return ops.derive_alerts(log_events, rules)


def route_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Each alert paired with every enabled channel that accepts it."""
    log_events, rules, policies = _inputs(spark, root)
    routed = ops.route_alerts(ops.derive_alerts(log_events, rules), policies)
    return routed.select("log_id", "policy_id", "channel", "is_error")


def alert_outbox(spark: SparkSession, root: str, outbox: str | None = None) -> DataFrame:
    """Write the rendered outbox (one message per alert and accepting channel); read it back.

    Nothing is sent: a sender reads the outbox table.
    """
    outbox = outbox or work_path(spark, "alert-outbox")
    messages = ops.alert_outbox(*_inputs(spark, root))
    sinks.write_overwrite(messages, outbox,
                          sources=[table_path(root, n) for n in ("log_events", "alert_rules", "alert_policies")])
    return spark.read.schema(messages.schema).parquet(outbox)


def alert_volume_by_channel_day(spark: SparkSession, root: str) -> DataFrame:
    """Outgoing messages per UTC day, channel and kind."""
    return ops.alert_volume_by_channel_day(ops.alert_outbox(*_inputs(spark, root)))


def alerts_per_run(spark: SparkSession, root: str) -> DataFrame:
    """Per run: alerting lines, error and success alerts, messages sent, first and last alert."""
    return ops.alerts_per_run(*_inputs(spark, root))


def alert_delivery_failures(spark: SparkSession, root: str) -> DataFrame:
    """Failed alert deliveries per UTC day, channel and reason."""
    return ops.alert_delivery_failures(read_table(spark, root, "log_events"))


def log_level_counts(spark: SparkSession, root: str) -> DataFrame:
    """Log lines per UTC hour and folded level."""
    return logs.log_level_counts(read_table(spark, root, "log_events"))


def write_json_log(spark: SparkSession, root: str, min_level: str = "INFO",
                   path: str | None = None) -> DataFrame:
    """Append kept log lines to a JSON Lines folder and read the folder back."""
    path = path or work_path(spark, "json-log")
    logs.write_json_log(read_table(spark, root, "log_events"), path, min_level)
    return logs.read_json_log(spark, path)


# DuckDB statements of the same results, over the input tables registered as views.
DERIVE_ALERTS_SQL = """
SELECT l.log_id, l.run_id, l.ts, r.subject, coalesce(r.prefix, '') || coalesce(l.detail, '') AS message,
       coalesce(r.is_error, false) AS is_error
FROM log_events l JOIN alert_rules r ON l.event = r.event
"""

_ROUTED_SQL = f"""
SELECT a.*, p.policy_id, p.channel, p.targets
FROM ({DERIVE_ALERTS_SQL}) a JOIN alert_policies p
  ON coalesce(p.enabled, false)
 AND CASE WHEN a.is_error THEN coalesce(p.on_failure, false) ELSE coalesce(p.on_success, false) END
"""

ROUTE_ALERTS_SQL = f"SELECT log_id, policy_id, channel, is_error FROM ({_ROUTED_SQL})"

ALERT_OUTBOX_SQL = f"""
SELECT log_id, policy_id, run_id, ts, channel,
       coalesce(array_to_string(targets, ', '), '') AS destination,
       CASE WHEN channel = 'email' THEN (CASE WHEN is_error THEN '[ERROR] ' ELSE '[SUCCESS] ' END) || subject END
         AS title,
       CASE WHEN channel = 'chat' THEN (CASE WHEN is_error THEN '[ERROR] ' ELSE '[SUCCESS] ' END) || message
            ELSE message END AS body,
       is_error
FROM ({_ROUTED_SQL})
"""

ALERT_VOLUME_BY_CHANNEL_DAY_SQL = f"""
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, channel, is_error, count(*) AS messages,
       count(DISTINCT run_id) AS runs
FROM ({ALERT_OUTBOX_SQL})
GROUP BY 1, 2, 3
"""

ALERTS_PER_RUN_SQL = f"""
WITH a AS (SELECT * FROM ({DERIVE_ALERTS_SQL}) WHERE run_id IS NOT NULL),
m AS (SELECT run_id, count(*) AS messages FROM ({_ROUTED_SQL}) WHERE run_id IS NOT NULL GROUP BY run_id)
SELECT a.run_id, count(*) AS alerts, count(*) FILTER (WHERE is_error) AS error_alerts,
       count(*) FILTER (WHERE NOT is_error) AS success_alerts, coalesce(any_value(m.messages), 0) AS messages,
       min(ts) AS first_alert_at, max(ts) AS last_alert_at
FROM a LEFT JOIN m USING (run_id)
GROUP BY a.run_id
"""

ALERT_DELIVERY_FAILURES_SQL = """
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day,
       CASE event WHEN 'email_alert_failed' THEN 'email' ELSE 'chat' END AS channel,
       detail, count(*) AS lines, count(DISTINCT run_id) AS runs
FROM log_events
WHERE event IN ('email_alert_failed', 'chat_alert_failed')
GROUP BY 1, 2, 3
"""

_LEVEL_SQL = "upper(regexp_replace(level, '^[\\s\\p{Z}\\x{85}\\x{1c}-\\x{1f}]+|[\\s\\p{Z}\\x{85}\\x{1c}-\\x{1f}]+$', '', 'g'))"

LOG_LEVEL_COUNTS_SQL = f"""
SELECT to_timestamp(floor(epoch_us(ts) / 3600000000.0) * 3600) AS hour_start,
       {_LEVEL_SQL} AS level_norm, count(*) AS lines
FROM log_events
GROUP BY 1, 2
"""

WRITE_JSON_LOG_SQL = f"""
SELECT * FROM log_events
WHERE {_LEVEL_SQL} NOT IN ('DEBUG', 'INFO', 'WARNING', 'ERROR', 'CRITICAL')
   OR {_LEVEL_SQL} IN ('INFO', 'WARNING', 'ERROR', 'CRITICAL')
"""
