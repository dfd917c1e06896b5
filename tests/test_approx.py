"""Approximate and learnt results against exact answers on the test tables."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from quayside.operators import approx, learn, runs
from quayside.plans import profiles
from quayside.plans import runs as run_jobs
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return os.path.join(data_root(), request.param)


def test_distinct_accounts_within_error(spark, root):
    est = {(r.year, r.month, r.day): r.accounts_est for r in profiles.approx_distinct_accounts_per_day(spark, root).collect()}
    exact = {(r.year, r.month, r.day): r.n for r in profiles.daily_partition_stats(spark, root)
             .select("year", "month", "day", F.col("accounts").alias("n")).collect()}
    assert set(est) == set(exact)
    for key, n in exact.items():
        if n < 14:
            assert abs(est[key] - n) <= 2
        else:
            assert abs(est[key] - n) <= 0.15 * n


def test_date_deciles_rank_condition(spark, root):
    got = profiles.approx_date_quantiles(spark, root).orderBy("q").collect()
    dates = sorted(r.date for r in spark.read.parquet(f"{root}/source_rows.parquet")
                   .where(F.col("date").isNotNull()).select("date").collect())
    n = len(dates)
    assert [r.q for r in got] == [round(0.1 * i, 1) for i in range(1, 10)]
    for r in got:
        first = dates.index(r.date_q) + 1
        last = n - dates[::-1].index(r.date_q)
        best = min(abs(k - r.q * n) for k in (first, last, min(max(round(r.q * n), first), last)))
        assert best <= 0.01 * n
    assert [r.date_q for r in got] == sorted(r.date_q for r in got)


def test_heavy_accounts_conditions(spark, root):
    got = {r.account_id: r.share_est for r in profiles.approx_heavy_accounts(spark, root).collect()}
    table = spark.read.parquet(f"{root}/source_rows.parquet")
    total = table.count()
    exact = {r.account_id: r.n / total for r in table.where(F.col("account_id").isNotNull())
             .groupBy("account_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    for acct, share in exact.items():
        if share >= 0.012:
            assert acct in got
        if share < 0.008:
            assert acct not in got
    for acct, est in got.items():
        assert abs(est - exact[acct]) <= 0.2 * exact[acct]
    assert 4200017 in got


def test_run_duration_percentiles_rank_condition(spark, root):
    attempts = spark.read.parquet(f"{root}/run_attempts.parquet")
    finished = runs.finished_runs(runs.run_outcomes(attempts)).select("pipeline", "duration_s").collect()
    by_pipeline = {}
    for r in finished:
        by_pipeline.setdefault(r.pipeline, []).append(r.duration_s)
    for r in approx.approx_run_duration_percentiles(attempts).collect():
        values = sorted(by_pipeline[r.pipeline])
        n = len(values)
        assert r.finished_runs == n
        for q, v in ((0.5, r.p50_s), (0.95, r.p95_s)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(1, 0.01 * n)


def test_exact_percentiles_are_nearest_rank(spark, root):
    attempts = spark.read.parquet(f"{root}/run_attempts.parquet")
    finished = runs.finished_runs(runs.run_outcomes(attempts)).select("pipeline", "duration_s").collect()
    by_pipeline = {}
    for r in finished:
        by_pipeline.setdefault(r.pipeline, []).append(r.duration_s)
    for r in runs.run_duration_stats(attempts).collect():
        values = sorted(by_pipeline.get(r.pipeline, []))
        if not values:
            assert r.p50_s is None
            continue
        assert r.p50_s == values[math.ceil(0.5 * len(values)) - 1]
        assert r.p95_s == values[math.ceil(0.95 * len(values)) - 1]


def test_sample_rate_per_day_and_repeatable(spark, root):
    table = spark.read.parquet(f"{root}/source_rows.parquet")
    sample = approx.sample_rows(table, 0.01, seed=7)
    again = approx.sample_rows(table, 0.01, seed=7)
    assert sorted(map(str, sample.collect())) == sorted(map(str, again.collect()))
    day = F.to_date("date")
    n = {r.d: r.c for r in table.groupBy(day.alias("d")).agg(F.count(F.lit(1)).alias("c")).collect()}
    k = {r.d: r.c for r in sample.groupBy(day.alias("d")).agg(F.count(F.lit(1)).alias("c")).collect()}
    for d, cnt in n.items():
        assert abs(k.get(d, 0) - 0.01 * cnt) <= 4 * math.sqrt(cnt * 0.01 * 0.99) + 1


def test_failure_model_quality(spark):
    root = os.path.join(data_root(), "sf0.01")
    scores = run_jobs.predict_attempt_failure(spark, root)
    attempts = spark.read.parquet(f"{root}/run_attempts.parquet").dropDuplicates(["run_id", "stage_no", "attempt"])
    labelled = scores.join(attempts.select("run_id", "stage_no", "attempt", "ok"), ["run_id", "stage_no", "attempt"])
    rows = [(r.p_fail, 0 if r.ok else 1) for r in labelled.collect()]
    assert all(0 <= p <= 1 for p, _ in rows)
    pos = [p for p, y in rows if y]
    neg = [p for p, y in rows if not y]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    auc = wins / (len(pos) * len(neg))
    assert auc >= 0.65
    assert abs(sum(p for p, _ in rows) / len(rows) - len(pos) / len(rows)) <= 0.05


def test_forecast_and_anomalies_shapes(spark, root):
    table = spark.read.parquet(f"{root}/source_rows.parquet")
    fc = learn.forecast_daily_volume(table, horizon_days=7).collect()
    assert len(fc) == 7 and all(r.rows_forecast >= 0 for r in fc)
    days = [r.day for r in fc]
    assert days == sorted(days) and len(set(days)) == 7
    an = learn.volume_anomalies(table).collect()
    assert {r.day for r in an if r.rows} == {r.day for r in learn.daily_volume(table).collect()}
    assert all(r.baseline > 0 for r in an if not r.rows)


def test_forecast_held_out_accuracy(spark):
    """Totals over held-out fortnights, fitted only on earlier days: the forecast errs by
    less than 40% on average and no more than repeating the previous fortnight."""
    import datetime as dt
    table = spark.read.parquet(os.path.join(data_root(), "sf0.01", "source_rows.parquet"))
    daily = {r.day: r.rows for r in learn.daily_volume(table).collect()}
    ours, naive = [], []
    for cut in [dt.date(2024, 2, 5), dt.date(2024, 2, 12), dt.date(2024, 2, 19), dt.date(2024, 3, 4)]:
        history = table.where(F.to_date("date") < F.lit(cut))
        forecast = learn.forecast_daily_volume(history, horizon_days=14, start=cut).collect()
        assert min(r.day for r in forecast) == cut and len(forecast) == 14
        actual = sum(daily.get(cut + dt.timedelta(days=i), 0) for i in range(14))
        before = sum(daily.get(cut - dt.timedelta(days=14 - i), 0) for i in range(14))
        ours.append(abs(sum(r.rows_forecast for r in forecast) - actual) / actual)
        naive.append(abs(before - actual) / actual)
    assert sum(ours) / len(ours) < 0.4
    assert sum(ours) <= sum(naive)


def test_volume_anomalies_flag_an_injected_spike(spark):
    import datetime as dt
    base = spark.read.parquet(os.path.join(data_root(), "sf0.01", "source_rows.parquet")).where(
        (F.col("date") >= F.lit(dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)))
        & (F.col("date") < F.lit(dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc))))
    # a burst of copies of the busiest day in a stable stretch, made up for the test
    daily = {r.day: r.rows for r in learn.daily_volume(base).collect()}
    target = max((d for d in daily if dt.date(2024, 3, 1) <= d <= dt.date(2024, 3, 25)), key=lambda d: daily[d])
    start = dt.datetime(target.year, target.month, target.day, tzinfo=dt.timezone.utc)
    day_rows = base.where((F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(start + dt.timedelta(days=1))))
    spiked = base
    for _ in range(20):
        spiked = spiked.unionByName(day_rows)
    flagged = {r.day for r in learn.volume_anomalies(spiked).collect() if r.anomaly}
    assert target in flagged
