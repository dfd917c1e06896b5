"""Retry schedules, run outcomes, recovery, restart chains, on built attempt rows."""

from __future__ import annotations

import datetime as dt

from quayside.operators import runs

UTC = dt.timezone.utc
SCHEMA = ("run_id long, pipeline string, stage_no int, stage string, attempt int, ok boolean, "
          "error string, started_at timestamp, ended_at timestamp, rerun_of long")


def t(h, m=0, s=0):
    return dt.datetime(2024, 1, 1, h, m, s, tzinfo=UTC)


def attempt(run, stage_no, n, ok, start, end=None, error=None, pipeline="p", rerun_of=None):
    stage = "copy" if stage_no == 1 else "transform"
    if ok is False and error is None:
        error = f"{stage} error {n}"
    return (run, pipeline, stage_no, stage, n, ok, error, start, end, rerun_of)


def history():
    return [
        attempt(1, 1, 1, True, t(1), t(1, 5)), attempt(1, 2, 1, True, t(1, 6), t(1, 9)),
        attempt(1, 2, 1, True, t(1, 6), t(1, 9)),
        attempt(2, 1, 1, False, t(2), t(2, 1)), attempt(2, 1, 2, False, t(2, 2), t(2, 3)),
        attempt(2, 1, 3, False, t(2, 4), t(2, 5), error="Traceback\n  at x\nTimeoutError: after 14 s\n  \n"),
        attempt(3, 1, 1, True, t(3), t(3, 1)), attempt(3, 2, 1, False, t(3, 2), t(3, 3)),
        attempt(3, 2, 2, False, t(3, 4), t(3, 5)), attempt(3, 2, 3, False, t(3, 6), t(3, 7)),
        attempt(4, 1, 1, True, t(4), t(4, 1)), attempt(4, 2, 1, None, t(4, 2)),
        attempt(5, 1, 1, False, t(5), t(5, 1)), attempt(5, 1, 2, True, t(5, 2), t(5, 3)),
        attempt(5, 2, 1, True, t(5, 4), t(5, 8)),
        attempt(6, 1, 1, True, t(2, 5), t(2, 6), rerun_of=2), attempt(6, 2, 1, True, t(2, 7), t(2, 9), rerun_of=2),
    ]


def test_retry_backoff_delays(spark):
    df = spark.createDataFrame(history(), SCHEMA)
    got = {(r.run_id, r.stage_no, r.attempt): (r.status, r.delay_s, r.due_at)
           for r in runs.retry_backoff(df).collect()}
    assert got[(2, 1, 1)] == ("retry", 1.0, dt.datetime(2024, 1, 1, 2, 1, 1))
    assert got[(2, 1, 2)] == ("retry", 2.0, dt.datetime(2024, 1, 1, 2, 3, 2))
    assert got[(2, 1, 3)] == ("exhausted", None, None)
    assert got[(4, 2, 1)] == ("running", None, None)
    assert got[(1, 1, 1)] == ("done", None, None)
    assert len(got) == len(history()) - 1
    capped = runs.retry_backoff(df, runs.RetryPolicy(10, 1.0, 3.0, 2.0)).collect()
    assert max(r.delay_s for r in capped if r.delay_s is not None) == 3.0
    fixed = runs.fixed_interval_retry(df).collect()
    assert {r.delay_s for r in fixed if r.status == "retry"} == {30.0}
    assert {r.status for r in fixed if (r.run_id, r.attempt) == (2, 3)} == {"retry"}


def test_run_outcomes(spark):
    df = spark.createDataFrame(history(), SCHEMA)
    got = {r.run_id: r for r in runs.run_outcomes(df).collect()}
    assert got[1].status == "succeeded" and got[1].attempts == 2 and got[1].ended_at == dt.datetime(2024, 1, 1, 1, 9)
    assert got[2].status == "failed" and got[2].failed_stage == "copy"
    assert got[2].last_error.endswith("TimeoutError: after 14 s\n  \n")
    assert got[3].status == "failed" and got[3].failed_stage == "transform" and got[3].last_error == "transform error 3"
    assert got[4].status == "incomplete" and got[4].ended_at is None
    assert got[5].status == "succeeded" and got[5].attempts == 3


def test_time_to_recovery_and_top_errors(spark):
    df = spark.createDataFrame(history(), SCHEMA)
    rec = {r.run_id: (r.recovered_by, r.recovery_s) for r in runs.time_to_recovery(df).collect()}
    # run 2 failed at 02:05; run 6 started at 02:05, not strictly after; runs 3 and 4 did not
    # succeed, so run 5 is the next success
    assert rec[2] == (5, (dt.datetime(2024, 1, 1, 5, 8) - dt.datetime(2024, 1, 1, 2, 5)).total_seconds())
    assert rec[3] == (5, (dt.datetime(2024, 1, 1, 5, 8) - dt.datetime(2024, 1, 1, 3, 7)).total_seconds())
    top = [(r.rank, r.message, r.attempts) for r in runs.top_error_messages(df).collect()]
    assert top[:2] == [(1, "copy error #", 3), (2, "transform error #", 3)]
    assert (3, "timeouterror: after # s", 1) in top


def test_rerun_chains_with_cycle_and_missing_parent(spark):
    rows = [attempt(r, 1, 1, True, t(1), t(2), rerun_of=p)
            for r, p in [(10, None), (11, 10), (12, 11), (13, 12), (20, 99), (21, 20),
                         (30, 31), (31, 30), (32, 31), (40, None)]]
    rows.append(attempt(11, 1, 2, True, t(1), t(2), rerun_of=12))
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.run_id: (r.root_run_id, r.depth, r.missing_parent) for r in runs.rerun_chains(df).collect()}
    # run 11 names parents 10 and 12: the smallest is taken
    assert got[10] == (10, 0, False)
    assert got[13] == (10, 3, False)
    assert got[21] == (20, 1, True)
    assert got[20] == (20, 0, True)
    assert got[30] == (None, None, False) and got[32] == (None, None, False)
    assert got[40] == (40, 0, False)


def test_runs_missing_logs_and_reconcile(spark):
    df = spark.createDataFrame(history(), SCHEMA)
    logs = spark.createDataFrame(
        [(1, 2, "copy", 1, "operation_failed"), (2, 2, "copy", 2, "operation_failed"),
         (3, 2, "copy", 2, "operation_failed"), (4, 3, "transform", 9, "operation_failed"),
         (5, 77, None, None, "run_complete"), (6, None, None, None, "heartbeat")],
        "log_id long, run_id long, stage string, attempt int, event string")
    missing = {(r.run_id, r.in_attempts, r.in_log) for r in runs.runs_missing_logs(df, logs).collect()}
    assert (77, False, True) in missing and (1, True, False) in missing
    rec = {r.run_id: tuple(r)[1:] for r in runs.failure_log_reconcile(df, logs).collect()}
    assert rec[2] == (3, 2, 1, 0)
    assert rec[3] == (3, 1, 3, 1)
    assert rec[5] == (1, 0, 1, 0)


def test_error_families_merge_variable_parts(spark):
    from quayside.operators import learn
    # error texts below are made up for the test
    errors = [
        "Traceback (most recent call last):\n  File \"/srv/a.py\", line 3\nTimeoutError: request timed out after 14 s",
        "TimeoutError: request timed out after 2 s\n",
        "ConnectionError: upstream host store-10.ingest.invalid refused connection",
        "ConnectionError: upstream host store-7.ingest.invalid refused connection",
        "FileNotFoundError: /landing/pos/2024/01/26/part-1.json",
        "FileNotFoundError: /landing/web/2024/02/01/part-9.json",
        "HTTP 503 Service Unavailable",
    ]
    rows = [attempt(100 + i, 1, 1, False, t(1), t(2), error=e) for i, e in enumerate(errors)]
    df = spark.createDataFrame(rows, SCHEMA)
    families = {r.template: (r.attempts, r.runs) for r in learn.cluster_error_messages(df).collect()}
    assert len(families) == 4
    assert sorted(v[0] for v in families.values()) == [1, 2, 2, 2]


def test_copy_timeout_is_strict_and_open_attempts_use_as_of(spark):
    week = dt.timedelta(days=7)
    start = t(0)
    rows = [attempt(1, 1, 1, True, start, start + week),
            attempt(2, 1, 1, False, start, start + week + dt.timedelta(microseconds=1)),
            attempt(3, 1, 1, None, start, None),
            attempt(3, 1, 1, None, start, None),
            attempt(4, 2, 1, True, start, start + 2 * week)]
    df = spark.createDataFrame(rows, SCHEMA)
    as_of = start + week + dt.timedelta(hours=1)
    got = {(r.run_id, r.attempt): (r.still_running, round(r.overrun_s, 6))
           for r in runs.copy_timeout_breaches(df, as_of).collect()}
    assert got == {(2, 1): (False, 0.000001), (3, 1): (True, 3600.0)}


def test_blank_errors_have_no_message(spark):
    rows = [attempt(n, 1, 1, False, t(1), t(2), error=e) for n, e in enumerate([" \n", "", "\r\n\t", "Disk 7 full"])]
    top = runs.top_error_messages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.rank, r.message, r.attempts) for r in top] == [(1, "disk # full", 1)]
