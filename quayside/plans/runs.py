"""Jobs over the launcher's attempt history ``run_attempts`` (and its log)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import approx, learn
from quayside.operators import runs as ops
from quayside.operators.transform import as_instant
from quayside.tables import read_table

# The instant at which open copy attempts are judged, and the training cut-off.
DEFAULT_AS_OF = "2024-04-15T00:00:00+00:00"
DEFAULT_SPLIT_AT = "2024-03-01T00:00:00+00:00"


def attempts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "run_attempts")


def policy(spark: SparkSession, root: str, name: str) -> ops.RetryPolicy:
    return ops.policy_from_table(read_table(spark, root, "retry_policies"), name)


def retry_backoff(spark: SparkSession, root: str, policy_name: str = "launcher") -> DataFrame:
    """Retry status, delay and due time of every stage attempt under the launcher policy."""
    return ops.retry_backoff(attempts(spark, root), policy(spark, root, policy_name))


def fixed_interval_retry(spark: SparkSession, root: str, policy_name: str = "copy_service") -> DataFrame:
    """Retry status of copy attempts under the copy service's fixed-interval policy."""
    return ops.fixed_interval_retry(attempts(spark, root), policy(spark, root, policy_name))


def run_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """One row per run: status, first failed stage and its last error."""
    return ops.run_outcomes(attempts(spark, root))


def run_duration_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per pipeline: run counts by outcome and exact p50/p95 durations."""
    return ops.run_duration_stats(attempts(spark, root))


def stage_failure_rates(spark: SparkSession, root: str) -> DataFrame:
    """Failure rate per pipeline, stage and UTC hour of day."""
    return ops.stage_failure_rates(attempts(spark, root))


def top_error_messages(spark: SparkSession, root: str) -> DataFrame:
    """Ten most frequent folded error messages."""
    return ops.top_error_messages(attempts(spark, root))


def time_to_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Next successful run after each failed run, per pipeline."""
    return ops.time_to_recovery(attempts(spark, root))


def copy_timeout_breaches(spark: SparkSession, root: str,
                          as_of: datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Copy attempts beyond the seven-day timeout."""
    return ops.copy_timeout_breaches(attempts(spark, root), as_instant(as_of))


def runs_missing_logs(spark: SparkSession, root: str) -> DataFrame:
    """Runs present in only one of the attempt history and the log."""
    return ops.runs_missing_logs(attempts(spark, root), read_table(spark, root, "log_events"))


def failure_log_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Runs whose failed attempts and failure log lines disagree."""
    return ops.failure_log_reconcile(attempts(spark, root), read_table(spark, root, "log_events"))


def rerun_chains(spark: SparkSession, root: str) -> DataFrame:
    """Original run and depth of every run's restart chain."""
    return ops.rerun_chains(attempts(spark, root))


def stage_duration_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per pipeline and stage: exact p50/p95/max duration of finished attempts."""
    return ops.stage_duration_stats(attempts(spark, root))


def retry_effectiveness(spark: SparkSession, root: str, policy_name: str = "launcher") -> DataFrame:
    """Per pipeline and stage: first-attempt failures rescued by a retry, exhausted, or open."""
    return ops.retry_effectiveness(attempts(spark, root), policy(spark, root, policy_name))


def approx_run_duration_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50/p95 run duration per pipeline."""
    return approx.approx_run_duration_percentiles(attempts(spark, root))


def predict_attempt_failure(spark: SparkSession, root: str,
                            split_at: datetime | str = DEFAULT_SPLIT_AT) -> DataFrame:
    """Failure probability of attempts started after ``split_at``, learnt from earlier ones."""
    return learn.predict_attempt_failure(attempts(spark, root), split_at)


def cluster_error_messages(spark: SparkSession, root: str) -> DataFrame:
    """Families of error messages of failed attempts."""
    return learn.cluster_error_messages(attempts(spark, root))


def attempts_from_log(spark: SparkSession, root: str) -> DataFrame:
    """The attempt history of all runs, rebuilt from the launcher's log."""
    return ops.attempts_from_log(read_table(spark, root, "log_events"))


def colliding_publishes(spark: SparkSession, root: str) -> DataFrame:
    """Runs whose transform stage overlapped with another run's of the same pipeline."""
    return ops.colliding_publishes(attempts(spark, root))


# DuckDB statements of the same results, over the input tables registered as views.
_DISTINCT_ATTEMPTS_SQL = "SELECT DISTINCT ON (run_id, stage_no, attempt) * FROM run_attempts"


def _retry_sql(where: str, policy_name: str) -> str:
    delay = "least(p.max_delay, p.initial_delay * pow(p.exponential_base, a.attempt - 1))"
    is_retry = "(a.ok = false AND a.attempt < p.max_attempts)"
    return f"""
WITH a AS ({_DISTINCT_ATTEMPTS_SQL}),
     p AS (SELECT * FROM retry_policies WHERE name = '{policy_name}')
SELECT a.run_id, a.stage_no, a.attempt,
       CASE WHEN a.ok IS NULL THEN 'running' WHEN a.ok THEN 'done'
            WHEN a.attempt < p.max_attempts THEN 'retry' ELSE 'exhausted' END AS status,
       CASE WHEN {is_retry} THEN {delay} END AS delay_s,
       CASE WHEN {is_retry} THEN a.ended_at + to_microseconds(CAST(round({delay} * 1000000) AS BIGINT)) END AS due_at
FROM a, p
{where}
"""


RETRY_BACKOFF_SQL = _retry_sql("", "launcher")

FIXED_INTERVAL_RETRY_SQL = _retry_sql("WHERE a.stage = 'copy'", "copy_service")

RUN_OUTCOMES_SQL = f"""
WITH a AS ({_DISTINCT_ATTEMPTS_SQL}),
s AS (SELECT run_id, stage_no, min(stage) AS stage, bool_or(coalesce(ok, false)) AS succ,
             coalesce(bool_or(ok = false AND attempt >= 3), false) AS out,
             first(error ORDER BY attempt DESC) AS last_error
      FROM a GROUP BY run_id, stage_no),
r AS (SELECT run_id, first(pipeline ORDER BY stage_no, attempt) AS pipeline, count(*) AS attempts,
             min(started_at) AS started_at, max(ended_at) AS max_end
      FROM a GROUP BY run_id),
st AS (SELECT run_id, coalesce(bool_or(stage_no = 1 AND succ), false) AS s1,
              coalesce(bool_or(stage_no = 2 AND succ), false) AS s2,
              coalesce(bool_or(out AND NOT succ), false) AS any_failed
       FROM s GROUP BY run_id),
f AS (SELECT run_id, first(stage ORDER BY stage_no) AS failed_stage,
             first(last_error ORDER BY stage_no) AS last_error
      FROM s WHERE out AND NOT succ GROUP BY run_id)
SELECT r.run_id, r.pipeline,
       CASE WHEN st.s1 AND st.s2 THEN 'succeeded' WHEN st.any_failed THEN 'failed' ELSE 'incomplete' END AS status,
       f.failed_stage, f.last_error, r.attempts, r.started_at,
       CASE WHEN (st.s1 AND st.s2) OR st.any_failed THEN r.max_end END AS ended_at
FROM r JOIN st USING (run_id) LEFT JOIN f USING (run_id)
"""

RUN_DURATION_STATS_SQL = f"""
WITH o AS ({RUN_OUTCOMES_SQL}),
d AS (SELECT pipeline, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_s,
             row_number() OVER (PARTITION BY pipeline ORDER BY epoch_us(ended_at) - epoch_us(started_at), run_id) AS rk,
             count(*) OVER (PARTITION BY pipeline) AS n
      FROM o WHERE status <> 'incomplete'),
p AS (SELECT pipeline, max(duration_s) FILTER (WHERE rk = ceil(0.5 * n)) AS p50_s,
             max(duration_s) FILTER (WHERE rk = ceil(0.95 * n)) AS p95_s
      FROM d GROUP BY pipeline),
c AS (SELECT pipeline, count(*) AS runs, count(*) FILTER (WHERE status = 'succeeded') AS succeeded,
             count(*) FILTER (WHERE status = 'failed') AS failed,
             count(*) FILTER (WHERE status = 'incomplete') AS incomplete
      FROM o GROUP BY pipeline)
SELECT c.pipeline, c.runs, c.succeeded, c.failed, c.incomplete, p.p50_s, p.p95_s
FROM c LEFT JOIN p USING (pipeline)
"""

STAGE_FAILURE_RATES_SQL = f"""
WITH a AS ({_DISTINCT_ATTEMPTS_SQL})
SELECT pipeline, stage, CAST(hour(started_at AT TIME ZONE 'UTC') AS INTEGER) AS hour,
       count(*) AS attempts, count(*) FILTER (WHERE NOT ok) AS failed,
       count(*) FILTER (WHERE NOT ok) / count(*) AS failure_rate
FROM a WHERE ok IS NOT NULL
GROUP BY 1, 2, 3
"""

_SPACE_SQL = "[\\s\\p{Z}\\x{85}\\x{1c}-\\x{1f}]"

TOP_ERROR_MESSAGES_SQL = f"""
WITH a AS ({_DISTINCT_ATTEMPTS_SQL}),
m AS (SELECT run_id,
             regexp_replace(lower(regexp_replace(
               list_filter(string_split_regex(error, '\\r\\n|\\r|\\n'),
                           lambda x: regexp_replace(x, '^{_SPACE_SQL}+|{_SPACE_SQL}+$', '', 'g') <> '')[-1],
               '^{_SPACE_SQL}+|{_SPACE_SQL}+$', '', 'g')), '[0-9]+', '#', 'g') AS message
      FROM a WHERE ok = false AND error IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, message) AS INTEGER) AS rank,
       message, count(*) AS attempts, count(DISTINCT run_id) AS runs
FROM m WHERE message IS NOT NULL GROUP BY message
QUALIFY rank <= 10
"""

TIME_TO_RECOVERY_SQL = f"""
WITH o AS ({RUN_OUTCOMES_SQL}),
f AS (SELECT * FROM o WHERE status = 'failed'),
s AS (SELECT * FROM o WHERE status = 'succeeded')
SELECT f.run_id, f.pipeline, f.ended_at AS failed_at, r.run_id AS recovered_by,
       (epoch_us(r.ended_at) - epoch_us(f.ended_at)) / 1e6 AS recovery_s
FROM f LEFT JOIN LATERAL (
  SELECT s.run_id, s.ended_at FROM s
  WHERE s.pipeline = f.pipeline AND s.started_at > f.ended_at
  ORDER BY s.started_at, s.run_id LIMIT 1) r ON true
"""

COPY_TIMEOUT_BREACHES_SQL = f"""
WITH a AS ({_DISTINCT_ATTEMPTS_SQL}),
e AS (SELECT *, (epoch_us(coalesce(ended_at, TIMESTAMPTZ '2024-04-15 00:00:00+00')) - epoch_us(started_at))
                / 1e6 AS elapsed
      FROM a WHERE stage = 'copy')
SELECT run_id, attempt, started_at, ended_at, ended_at IS NULL AS still_running, elapsed - 604800 AS overrun_s
FROM e WHERE elapsed > 604800
"""

RUNS_MISSING_LOGS_SQL = """
WITH a AS (SELECT DISTINCT run_id FROM run_attempts),
l AS (SELECT DISTINCT run_id FROM log_events WHERE run_id IS NOT NULL)
SELECT coalesce(a.run_id, l.run_id) AS run_id, a.run_id IS NOT NULL AS in_attempts, l.run_id IS NOT NULL AS in_log
FROM a FULL OUTER JOIN l ON a.run_id = l.run_id
WHERE a.run_id IS NULL OR l.run_id IS NULL
"""

FAILURE_LOG_RECONCILE_SQL = """
WITH a AS (SELECT DISTINCT run_id, stage, attempt FROM run_attempts WHERE ok = false),
l AS (SELECT DISTINCT run_id, stage, attempt FROM log_events
      WHERE event = 'operation_failed' AND run_id IS NOT NULL AND stage IS NOT NULL AND attempt IS NOT NULL),
j AS (SELECT coalesce(a.run_id, l.run_id) AS run_id, a.run_id IS NOT NULL AS in_a, l.run_id IS NOT NULL AS in_l
      FROM a FULL OUTER JOIN l ON a.run_id = l.run_id AND a.stage = l.stage AND a.attempt = l.attempt)
SELECT run_id, count(*) FILTER (WHERE in_a) AS failed_attempts, count(*) FILTER (WHERE in_l) AS failure_lines,
       count(*) FILTER (WHERE in_a AND NOT in_l) AS missing_in_log,
       count(*) FILTER (WHERE in_l AND NOT in_a) AS missing_in_attempts
FROM j GROUP BY run_id
HAVING count(*) FILTER (WHERE in_a AND NOT in_l) > 0 OR count(*) FILTER (WHERE in_l AND NOT in_a) > 0
"""

RETRY_EFFECTIVENESS_SQL = f"""
WITH a AS ({_DISTINCT_ATTEMPTS_SQL}),
p AS (SELECT * FROM retry_policies WHERE name = 'launcher'),
s AS (SELECT a.run_id, a.stage_no, first(a.pipeline ORDER BY a.attempt) AS pipeline, min(a.stage) AS stage,
             bool_or(a.attempt = 1 AND NOT a.ok) AS first_failed,
             min(a.attempt) FILTER (WHERE a.ok) AS ok_attempt,
             coalesce(bool_or(a.ok = false AND a.attempt >= p.max_attempts), false) AS ran_out,
             sum(least(p.max_delay, p.initial_delay * pow(p.exponential_base, a.attempt - 1)))
               FILTER (WHERE a.ok = false AND a.attempt < p.max_attempts) AS wait_s
      FROM a, p GROUP BY a.run_id, a.stage_no)
SELECT pipeline, stage, count(*) AS first_failures,
       count(*) FILTER (WHERE ok_attempt = 2) AS ok_on_2,
       count(*) FILTER (WHERE ok_attempt = 3) AS ok_on_3,
       count(*) FILTER (WHERE ok_attempt > 3) AS ok_later,
       count(*) FILTER (WHERE ok_attempt IS NULL AND ran_out) AS exhausted,
       count(*) FILTER (WHERE ok_attempt IS NULL AND NOT ran_out) AS open,
       coalesce(sum(wait_s), 0.0) AS backoff_wait_s
FROM s WHERE first_failed
GROUP BY pipeline, stage
"""

STAGE_DURATION_STATS_SQL = f"""
WITH a AS ({_DISTINCT_ATTEMPTS_SQL}),
d AS (SELECT pipeline, stage, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_s,
             row_number() OVER (PARTITION BY pipeline, stage
                                ORDER BY epoch_us(ended_at) - epoch_us(started_at), run_id, attempt) AS rk,
             count(*) OVER (PARTITION BY pipeline, stage) AS n
      FROM a WHERE ended_at IS NOT NULL)
SELECT pipeline, stage, max(n) AS attempts,
       max(duration_s) FILTER (WHERE rk = ceil(0.5 * n)) AS p50_s,
       max(duration_s) FILTER (WHERE rk = ceil(0.95 * n)) AS p95_s,
       max(duration_s) AS max_s
FROM d GROUP BY pipeline, stage
"""

RERUN_CHAINS_SQL = """
WITH RECURSIVE runs AS (SELECT run_id, min(rerun_of) AS parent FROM run_attempts GROUP BY run_id),
walk AS (
  SELECT run_id AS start, run_id AS cur, 0 AS depth, [run_id] AS seen FROM runs
  UNION ALL
  SELECT w.start, r2.run_id, w.depth + 1, list_append(w.seen, r2.run_id)
  FROM walk w JOIN runs r ON r.run_id = w.cur JOIN runs r2 ON r2.run_id = r.parent
  WHERE NOT list_contains(w.seen, r2.run_id)),
last AS (SELECT start, arg_max(cur, depth) AS cur, max(depth) AS depth FROM walk GROUP BY start),
ends AS (SELECT l.start, l.cur, l.depth, r.parent, p.run_id IS NOT NULL AS parent_known
         FROM last l JOIN runs r ON r.run_id = l.cur LEFT JOIN runs p ON p.run_id = r.parent)
SELECT start AS run_id,
       CASE WHEN parent_known THEN NULL ELSE cur END AS root_run_id,
       CAST(CASE WHEN parent_known THEN NULL ELSE depth END AS INTEGER) AS depth,
       CASE WHEN parent_known THEN false ELSE parent IS NOT NULL END AS missing_parent
FROM ends
"""

ATTEMPTS_FROM_LOG_SQL = """
WITH e AS (SELECT * FROM log_events JOIN (VALUES
             ('copy_requested', 1, 'copy', 0), ('copy_request_failed', 1, 'copy', 1), ('copy_started', 1, 'copy', 2),
             ('transform_requested', 2, 'transform', 0), ('transform_job_failed', 2, 'transform', 1),
             ('transform_job_created', 2, 'transform', 2)) k(event, stage_no, stage_name, step) USING (event)
           WHERE run_id IS NOT NULL),
p AS (SELECT run_id, min(context['pipeline']) AS pipeline FROM log_events GROUP BY run_id),
f AS (SELECT run_id, stage_no, stage_name, attempt, min(ts) AS logged_at, first(detail ORDER BY ts, log_id) AS error
      FROM e WHERE step = 1 AND attempt IS NOT NULL GROUP BY ALL),
s AS (SELECT run_id, stage_no, stage_name, min(ts) FILTER (WHERE step = 2) AS success, bool_or(step = 0) AS requested,
             coalesce(max(attempt) FILTER (WHERE step = 1), 0) AS failed FROM e GROUP BY ALL),
a AS (SELECT run_id, stage_no, stage_name, attempt, false AS ok, error, logged_at FROM f
      UNION ALL
      SELECT run_id, stage_no, stage_name, failed + 1, CASE WHEN success IS NOT NULL THEN true END, NULL, success
      FROM s WHERE success IS NOT NULL OR (requested AND failed < 3))
SELECT run_id, pipeline, stage_no, stage_name AS stage, attempt, ok, error, logged_at FROM a LEFT JOIN p USING (run_id)
"""

COLLIDING_PUBLISHES_SQL = """
WITH s AS (SELECT run_id, first(pipeline ORDER BY stage_no, attempt) AS pipeline,
                  min(started_at) FILTER (WHERE stage_no = 2 AND ended_at IS NOT NULL) AS started_at,
                  max(ended_at) FILTER (WHERE stage_no = 2) AS ended_at FROM run_attempts GROUP BY run_id)
SELECT a.run_id, a.pipeline, a.started_at, a.ended_at, count(*) AS collisions, bool_or(b.ended_at > a.ended_at) AS overwritten
FROM s a JOIN s b ON a.pipeline IS NOT DISTINCT FROM b.pipeline AND a.run_id != b.run_id
                 AND a.started_at < b.ended_at AND b.started_at < a.ended_at
GROUP BY ALL
"""
