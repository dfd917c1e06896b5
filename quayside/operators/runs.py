"""Launcher run history as tables: retries, run outcomes, durations, failures, recovery.

The launcher runs each pipeline as two stages (1 = copy, 2 = transform), retrying a
failed stage with exponential back-off. Its attempt rows arrive late and sometimes
twice; a repeated (run_id, stage_no, attempt) is one attempt.

Run-level jobs first hash-partition attempts by ``run_id`` and then drop repeated
attempts: the attempt key contains ``run_id``, so both the dedup and the per-run
aggregate reuse that one shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.dates import add_seconds, seconds_between, utc_hour_of_day
from quayside.functions.text import error_signature
from quayside.operators.ranking import GROUP_SIZE, RANK, rank_within_groups, running_sum_within_groups

ATTEMPT_KEY = ["run_id", "stage_no", "attempt"]


@dataclass(frozen=True)
class RetryPolicy:
    """How often and how long to wait before calling a failed stage again.

    ``max_attempts`` counts the first call. The wait after failed attempt n is
    ``min(max_delay, initial_delay * exponential_base ** (n - 1))`` seconds.
    """

    max_attempts: int = 3
    initial_delay: float = 1.0
    max_delay: float = 60.0
    exponential_base: float = 2.0


# The launcher's own policy and the copy service's fixed 30-second policy.
LAUNCHER_POLICY = RetryPolicy(3, 1.0, 60.0, 2.0)
COPY_SERVICE_POLICY = RetryPolicy(4, 30.0, 30.0, 1.0)


def policy_from_table(policies: DataFrame, name: str) -> RetryPolicy:
    """Read one named row of a retry policy table (names are unique)."""
    rows = (policies.where(F.col("name") == F.lit(name))
            .select("max_attempts", "initial_delay", "max_delay", "exponential_base")
            .limit(2).collect())
    if len(rows) != 1:
        raise ValueError(f"expected exactly one retry policy named {name!r}, found {len(rows)}")
    r = rows[0]
    return RetryPolicy(int(r.max_attempts), float(r.initial_delay), float(r.max_delay),
                       float(r.exponential_base))


def distinct_attempts(attempts: DataFrame) -> DataFrame:
    """One row per (run_id, stage_no, attempt); repeated rows are copies."""
    return attempts.dropDuplicates(ATTEMPT_KEY)


def retry_status(attempts: DataFrame, policy: RetryPolicy = LAUNCHER_POLICY) -> DataFrame:
    """Per attempt: 'running', 'done', 'retry' or 'exhausted', the delay and the due time.

    Works on batch and streaming inputs alike; it assumes one row per attempt.
    """
    ok, attempt = F.col("ok"), F.col("attempt")
    status = (F.when(ok.isNull(), F.lit("running"))
              .when(ok, F.lit("done"))
              .when(attempt < F.lit(policy.max_attempts), F.lit("retry"))
              .otherwise(F.lit("exhausted")))
    raw_delay = F.lit(policy.initial_delay) * F.pow(F.lit(policy.exponential_base),
                                                    (attempt - F.lit(1)).cast("double"))
    delay = F.least(F.lit(policy.max_delay), raw_delay)
    is_retry = ok.isNotNull() & ~ok & (attempt < F.lit(policy.max_attempts))
    return attempts.select(
        "run_id", "stage_no", "attempt", status.alias("status"),
        F.when(is_retry, delay).alias("delay_s"),
        F.when(is_retry, add_seconds(F.col("ended_at"), delay)).alias("due_at"))


def retry_backoff(attempts: DataFrame, policy: RetryPolicy = LAUNCHER_POLICY) -> DataFrame:
    """Retry status of every distinct stage attempt under ``policy``."""
    return retry_status(distinct_attempts(attempts), policy)


def fixed_interval_retry(attempts: DataFrame, policy: RetryPolicy = COPY_SERVICE_POLICY) -> DataFrame:
    """The copy service's own fixed-interval policy, applied to copy attempts."""
    return retry_backoff(attempts.where(F.col("stage") == F.lit("copy")), policy)


def run_aggregates(num_stages: int = 2, max_attempts: int = 3,
                   attempt_count: Column | None = None) -> list[Column]:
    """Per-run aggregate expressions over attempt rows (batch or streaming).

    A stage succeeded when one of its attempts has ok true; it failed when none has
    and an attempt numbered ``max_attempts`` or more has ok false. ``attempt_count``
    counts the run's attempts; the default counts rows, for distinct attempt rows.
    """
    stage_no, ok, attempt = F.col("stage_no"), F.col("ok"), F.col("attempt")
    count = attempt_count if attempt_count is not None else F.count(F.lit(1))
    aggs = [
        F.min_by("pipeline", stage_no.cast("long") * F.lit(1 << 32) + attempt.cast("long")).alias("pipeline"),
        count.alias("attempts"),
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("last_ended_at"),
    ]
    for k in range(1, num_stages + 1):
        in_k = stage_no == F.lit(k)
        aggs += [
            F.coalesce(F.bool_or(in_k & F.coalesce(ok, F.lit(False))), F.lit(False)).alias(f"s{k}_ok"),
            F.coalesce(F.bool_or(in_k & (ok == F.lit(False)) & (attempt >= F.lit(max_attempts))),
                       F.lit(False)).alias(f"s{k}_out"),
            F.min(F.when(in_k, F.col("stage"))).alias(f"s{k}_stage"),
            F.max_by(F.when(in_k, F.col("error")), F.when(in_k, attempt)).alias(f"s{k}_error"),
        ]
    return aggs


def outcome_columns(num_stages: int = 2) -> list[Column]:
    """Turn :func:`run_aggregates` into status, failed stage and last error."""
    failed = [F.col(f"s{k}_out") & ~F.col(f"s{k}_ok") for k in range(1, num_stages + 1)]
    all_ok = F.lit(True)
    for k in range(1, num_stages + 1):
        all_ok = all_ok & F.col(f"s{k}_ok")
    any_failed = F.lit(False)
    for f in failed:
        any_failed = any_failed | f
    status = (F.when(all_ok, F.lit("succeeded")).when(any_failed, F.lit("failed"))
              .otherwise(F.lit("incomplete")))
    failed_stage = F.lit(None).cast("string")
    last_error = F.lit(None).cast("string")
    for k in range(num_stages, 0, -1):
        failed_stage = F.when(failed[k - 1], F.col(f"s{k}_stage")).otherwise(failed_stage)
        last_error = F.when(failed[k - 1], F.col(f"s{k}_error")).otherwise(last_error)
    return [
        F.col("run_id"), F.col("pipeline"), status.alias("status"),
        failed_stage.alias("failed_stage"), last_error.alias("last_error"),
        F.col("attempts").cast("long").alias("attempts"), F.col("started_at"),
        F.when(status != F.lit("incomplete"), F.col("last_ended_at")).alias("ended_at"),
    ]


def run_outcomes(attempts: DataFrame, num_stages: int = 2, max_attempts: int = 3) -> DataFrame:
    """One row per run: succeeded, failed or incomplete, first failed stage, its last error."""
    per_run = (distinct_attempts(attempts.repartition("run_id"))
               .groupBy("run_id").agg(*run_aggregates(num_stages, max_attempts)))
    return per_run.select(*outcome_columns(num_stages))


def finished_runs(outcomes: DataFrame) -> DataFrame:
    """Succeeded or failed runs with ``duration_s`` in seconds (microsecond precision)."""
    return (outcomes.where(F.col("status") != F.lit("incomplete"))
            .withColumn("duration_s", seconds_between(F.col("started_at"), F.col("ended_at"))))


def run_duration_stats(attempts: DataFrame) -> DataFrame:
    """Per pipeline: run counts by outcome and nearest-rank p50 / p95 of finished runs.

    The nearest-rank percentile q is the value at rank ceil(q * N) of the pipeline's
    finished durations in ascending order. Ranks come from a range-partitioned global
    sort (:func:`rank_within_groups`), so a pipeline holding most runs is ranked by many
    tasks, and no group's values are ever held in one list.
    """
    outcomes = run_outcomes(attempts)
    counts = outcomes.groupBy("pipeline").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "succeeded").alias("succeeded"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.count_if(F.col("status") == "incomplete").alias("incomplete"))
    finished = finished_runs(outcomes).select("pipeline", "run_id", "duration_s")
    ranked = rank_within_groups(finished, ["pipeline"], [F.col("duration_s").asc(), F.col("run_id").asc()])
    rank, size = F.col(RANK), F.col(GROUP_SIZE)
    picks = ranked.groupBy("pipeline").agg(
        F.max(F.when(rank == F.ceil(size * F.lit(0.5)), F.col("duration_s"))).alias("p50_s"),
        F.max(F.when(rank == F.ceil(size * F.lit(0.95)), F.col("duration_s"))).alias("p95_s"))
    return (counts.join(picks, "pipeline", "left")
            .select("pipeline", "runs", "succeeded", "failed", "incomplete", "p50_s", "p95_s"))


def stage_failure_rates(attempts: DataFrame) -> DataFrame:
    """Failure rate of finished attempts per pipeline, stage and UTC hour of start."""
    finished = distinct_attempts(attempts).where(F.col("ok").isNotNull())
    return (finished.groupBy("pipeline", "stage", utc_hour_of_day(F.col("started_at")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("attempts"), F.count_if(~F.col("ok")).alias("failed"))
            .withColumn("failure_rate", F.col("failed") / F.col("attempts")))


def top_error_messages(attempts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent folded error messages of failed attempts.

    Messages are the last non-blank line of the error, lower-cased with digit runs
    folded to '#'. Ties go to the message that sorts first byte by byte. A blank error has
    no message and is left out.
    """
    failed = (distinct_attempts(attempts)
              .where((F.col("ok") == F.lit(False)) & F.col("error").isNotNull())
              .select("run_id", error_signature(F.col("error")).alias("message"))
              .where(F.col("message").isNotNull()))
    counted = failed.groupBy("message").agg(F.count(F.lit(1)).alias("attempts"),
                                            F.count_distinct("run_id").alias("runs"))
    top = counted.orderBy(F.desc("attempts"), F.asc("message")).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("attempts"), F.asc("message"))).cast("int").alias("rank"),
        "message", "attempts", "runs")


def time_to_recovery(attempts: DataFrame) -> DataFrame:
    """For each failed run, the next succeeded run of its pipeline and the time to it.

    Failed runs (at their end) and succeeded runs (at their start) form one time line per
    pipeline, ordered by (instant, successes first, run id). A running count of
    successes along the line numbers each success and tells each failed run how many
    successes precede it, so its recovery is the success numbered one more: an
    equi-join on (pipeline, success number). The running count comes from
    :func:`running_sum_within_groups`, which stays balanced when one pipeline holds most
    runs; no pairs of runs are formed. A success starting at the very instant of the
    failure sorts before it and does not count.
    """
    outcomes = run_outcomes(attempts).where(F.col("status").isin("failed", "succeeded"))
    failed = F.col("status") == F.lit("failed")
    events = outcomes.select(
        "run_id", "pipeline", "ended_at",
        F.when(failed, F.col("ended_at")).otherwise(F.col("started_at")).alias("t"),
        F.when(failed, F.lit(1)).otherwise(F.lit(0)).alias("kind"))
    order = [F.col("t").asc_nulls_first(), F.col("kind").asc(), F.col("run_id").asc()]
    counted = running_sum_within_groups(events, ["pipeline"], order, F.lit(1) - F.col("kind"), "successes")
    failures = counted.where(F.col("kind") == F.lit(1)).select(
        "run_id", "pipeline", F.col("ended_at").alias("failed_at"), (F.col("successes") + F.lit(1)).alias("want"))
    successes = counted.where(F.col("kind") == F.lit(0)).select(
        F.col("pipeline").alias("s_pipeline"), F.col("successes").alias("s_number"),
        F.col("run_id").alias("recovered_by"), F.col("ended_at").alias("s_end"))
    joined = failures.join(successes, (failures["pipeline"] == successes["s_pipeline"])
                           & (failures["want"] == successes["s_number"]) & failures["failed_at"].isNotNull(), "left")
    return joined.select("run_id", "pipeline", "failed_at", "recovered_by",
                         seconds_between(F.col("failed_at"), F.col("s_end")).alias("recovery_s"))


COPY_TIMEOUT_SECONDS = 7 * 24 * 3600


def copy_timeout_breaches(attempts: DataFrame, as_of, timeout_s: int = COPY_TIMEOUT_SECONDS) -> DataFrame:
    """Copy attempts that ran, or still run at ``as_of``, longer than the timeout."""
    copies = distinct_attempts(attempts.where(F.col("stage") == F.lit("copy")))
    end = F.coalesce(F.col("ended_at"), F.lit(as_of).cast("timestamp"))
    elapsed = seconds_between(F.col("started_at"), end)
    return (copies.where(elapsed > F.lit(float(timeout_s)))
            .select("run_id", "attempt", "started_at", "ended_at",
                    F.col("ended_at").isNull().alias("still_running"),
                    (elapsed - F.lit(float(timeout_s))).alias("overrun_s")))


def runs_missing_logs(attempts: DataFrame, log_events: DataFrame) -> DataFrame:
    """Run ids present in exactly one of the attempt history and the log.

    Both sides become (run_id, flag) rows of one union and a single aggregate, so the
    comparison costs one shuffle and no join.
    """
    flagged = (attempts.select("run_id", F.lit(True).alias("a"), F.lit(False).alias("l"))
               .unionByName(log_events.where(F.col("run_id").isNotNull())
                            .select("run_id", F.lit(False).alias("a"), F.lit(True).alias("l"))))
    seen = flagged.groupBy("run_id").agg(F.bool_or("a").alias("in_attempts"), F.bool_or("l").alias("in_log"))
    return seen.where(F.col("in_attempts") != F.col("in_log"))


def failure_log_reconcile(attempts: DataFrame, log_events: DataFrame,
                          failure_event: str = "operation_failed") -> DataFrame:
    """Per run, failed attempts without a failure log line and failure lines without an attempt."""
    key = ["run_id", "stage", "attempt"]
    failed = (attempts.where(F.col("ok") == F.lit(False))
              .select(*key, F.lit(True).alias("a"), F.lit(False).alias("l")))
    lines = (log_events.where((F.col("event") == F.lit(failure_event)) & F.col("run_id").isNotNull()
                              & F.col("stage").isNotNull() & F.col("attempt").isNotNull())
             .select(*key, F.lit(False).alias("a"), F.lit(True).alias("l")))
    both = failed.unionByName(lines).repartition("run_id")
    per_key = both.groupBy(*key).agg(F.bool_or("a").alias("a"), F.bool_or("l").alias("l"))
    per_run = per_key.groupBy("run_id").agg(
        F.count_if("a").alias("failed_attempts"),
        F.count_if("l").alias("failure_lines"),
        F.count_if(F.col("a") & ~F.col("l")).alias("missing_in_log"),
        F.count_if(F.col("l") & ~F.col("a")).alias("missing_in_attempts"))
    return per_run.where((F.col("missing_in_log") > 0) | (F.col("missing_in_attempts") > 0))


def rerun_chains(attempts: DataFrame, checkpoint_every: int = 1) -> DataFrame:
    """Walk ``rerun_of`` links from every run back to the original run of its chain.

    Pointer jumping: each round replaces every run's pointer by its pointer's pointer
    and adds the distances, so a chain of depth d resolves in about log2(d) rounds of
    one equi-join each, without materialising paths. A run whose parent is not itself
    a run is the end of its walk (``missing_parent`` when a parent was named). Runs
    that never reach an end after the pointers stop resolving lie on, or lead into, a
    cycle: their root and depth are null. Each round is checkpointed to the shared
    checkpoint folder, which keeps the plan small and survives lost executors.
    """
    runs = attempts.groupBy("run_id").agg(F.min("rerun_of").alias("parent"))
    ids = runs.select(F.col("run_id").alias("known_id"))
    nodes = (runs.join(ids, runs["parent"] == ids["known_id"], "left")
             .select("run_id", "parent", F.col("known_id").isNotNull().alias("steps_up")))
    state = nodes.select(
        "run_id",
        F.when(F.col("steps_up"), F.col("parent")).otherwise(F.col("run_id")).alias("ptr"),
        F.when(F.col("steps_up"), F.lit(1)).otherwise(F.lit(0)).alias("dist"),
        (~F.col("steps_up")).alias("ptr_final"))
    state = state.checkpoint()
    unresolved = state.where(~F.col("ptr_final")).count()
    rounds = 0
    while unresolved > 0:
        hop = state.select(F.col("run_id").alias("via"), F.col("ptr").alias("via_ptr"),
                           F.col("dist").alias("via_dist"), F.col("ptr_final").alias("via_final"))
        state = (state.join(hop, state["ptr"] == hop["via"], "left")
                 .select("run_id",
                         F.coalesce("via_ptr", "ptr").alias("ptr"),
                         (F.col("dist") + F.coalesce("via_dist", F.lit(0))).alias("dist"),
                         F.coalesce("via_final", "ptr_final").alias("ptr_final")))
        rounds += 1
        if rounds % checkpoint_every == 0:
            state = state.checkpoint()
        still = state.where(~F.col("ptr_final")).count()
        if still == unresolved:
            break
        unresolved = still
    ends = nodes.select(F.col("run_id").alias("end_id"), F.col("parent").isNotNull().alias("end_missing"))
    resolved = state.join(ends, state["ptr"] == ends["end_id"], "left")
    final = F.col("ptr_final")
    return resolved.select(
        "run_id",
        F.when(final, F.col("ptr")).alias("root_run_id"),
        F.when(final, F.col("dist")).cast("int").alias("depth"),
        F.when(final, F.col("end_missing")).otherwise(F.lit(False)).alias("missing_parent"))


def retry_effectiveness(attempts: DataFrame, policy: RetryPolicy = LAUNCHER_POLICY) -> DataFrame:
    """Does retrying pay off? Per pipeline and stage, over stage executions whose first
    attempt failed: how many later succeeded, on which attempt, how many ran out of
    attempts, and the back-off wait the retries added under ``policy``.

    One shuffle on ``run_id`` serves the attempt dedup and the per-execution aggregate;
    the final aggregate is keyed by (pipeline, stage) and pre-combines in every task.
    """
    ok, attempt = F.col("ok"), F.col("attempt")
    wait = F.least(F.lit(policy.max_delay),
                   F.lit(policy.initial_delay) * F.pow(F.lit(policy.exponential_base), (attempt - 1).cast("double")))
    per_stage = (distinct_attempts(attempts.repartition("run_id"))
                 .groupBy("run_id", "stage_no")
                 .agg(F.min_by("pipeline", attempt).alias("pipeline"), F.min("stage").alias("stage"),
                      F.max(F.when(attempt == 1, ~ok)).alias("first_failed"),
                      F.min(F.when(ok, attempt)).alias("ok_attempt"),
                      F.coalesce(F.bool_or((ok == F.lit(False)) & (attempt >= F.lit(policy.max_attempts))),
                                 F.lit(False)).alias("ran_out"),
                      F.sum(F.when((ok == F.lit(False)) & (attempt < F.lit(policy.max_attempts)), wait))
                      .alias("wait_s")))
    retried = per_stage.where(F.col("first_failed"))
    return retried.groupBy("pipeline", "stage").agg(
        F.count(F.lit(1)).alias("first_failures"),
        F.count_if(F.col("ok_attempt") == 2).alias("ok_on_2"),
        F.count_if(F.col("ok_attempt") == 3).alias("ok_on_3"),
        F.count_if(F.col("ok_attempt") > 3).alias("ok_later"),
        F.count_if(F.col("ok_attempt").isNull() & F.col("ran_out")).alias("exhausted"),
        F.count_if(F.col("ok_attempt").isNull() & ~F.col("ran_out")).alias("open"),
        F.coalesce(F.sum("wait_s"), F.lit(0.0)).alias("backoff_wait_s"))


def stage_duration_stats(attempts: DataFrame) -> DataFrame:
    """Per pipeline and stage: finished attempts and nearest-rank p50 / p95 / max duration.

    Sizes timeouts: the copy activity's seven-day limit, or a launcher's call timeout,
    can be set against what attempts actually take. Ranks come from the balanced
    :func:`rank_within_groups`, so a pipeline holding most attempts is spread over tasks.
    """
    finished = (distinct_attempts(attempts).where(F.col("ended_at").isNotNull())
                .select("pipeline", "stage", "run_id", "attempt",
                        seconds_between(F.col("started_at"), F.col("ended_at")).alias("duration_s")))
    ranked = rank_within_groups(finished, ["pipeline", "stage"],
                                [F.col("duration_s").asc(), F.col("run_id").asc(), F.col("attempt").asc()])
    rank, size = F.col(RANK), F.col(GROUP_SIZE)
    return ranked.groupBy("pipeline", "stage").agg(
        F.max(size).alias("attempts"),
        F.max(F.when(rank == F.ceil(size * F.lit(0.5)), F.col("duration_s"))).alias("p50_s"),
        F.max(F.when(rank == F.ceil(size * F.lit(0.95)), F.col("duration_s"))).alias("p95_s"),
        F.max("duration_s").alias("max_s"))


# Log events of each stage: its request, a failed attempt, its success.
STAGE_EVENTS = {
    (1, "copy"): ("copy_requested", "copy_request_failed", "copy_started"),
    (2, "transform"): ("transform_requested", "transform_job_failed", "transform_job_created"),
}


def attempts_from_log(log_events: DataFrame, max_attempts: int = 3) -> DataFrame:
    """The attempt history of all runs, rebuilt from the launcher's log.

    Every numbered failure line is a failed attempt. A stage that succeeded has one more attempt
    after them, and so has one that was requested and is still waiting for an outcome or a retry
    (``ok`` null), unless its attempts are used up. Lines shipped twice change nothing: they
    are reduced to one row per run, stage, kind and attempt before anything moves.
    """
    def per_event(values: dict) -> Column:
        return F.create_map(*[F.lit(x) for pair in values.items() for x in pair])[F.col("event")]

    stages = {e: stage for stage, events in STAGE_EVENTS.items() for e in events}
    step = {e: i for events in STAGE_EVENTS.values() for i, e in enumerate(events)}
    lines = log_events.where("run_id IS NOT NULL").select(
        "run_id", per_event({e: n for e, (n, _) in stages.items()}).alias("stage_no"), per_event(step).alias("step"),
        F.when(per_event(step) == 1, F.col("attempt")).alias("attempt"), "ts", "log_id", "detail",
        F.try_element_at("context", F.lit("pipeline")).alias("pipeline"))
    told = lines.groupBy("run_id", "stage_no", "step", "attempt").agg(
        F.min("ts").alias("logged_at"), F.min_by("detail", F.struct("ts", "log_id")).alias("error"), F.min("pipeline").alias("pipeline"))
    of_run, of_stage = Window.partitionBy("run_id"), Window.partitionBy("run_id", "stage_no")
    failed, done = F.max("attempt").over(of_stage), F.max(F.col("step") == 2).over(of_stage)
    told = told.withColumns({"pipeline": F.min("pipeline").over(of_run), "failed": F.coalesce(failed, F.lit(0)), "done": done})
    failure, success = F.col("step") == 1, F.col("step") == 2
    waiting = (F.col("step") == 0) & ~F.col("done") & (F.col("failed") < max_attempts)
    return told.where((failure & F.col("attempt").isNotNull()) | success | waiting).select(
        "run_id", "pipeline", "stage_no", F.create_map(*[F.lit(x) for stage in STAGE_EVENTS for x in stage])[F.col("stage_no")].alias("stage"),
        F.when(failure, F.col("attempt")).otherwise(F.col("failed") + 1).cast("int").alias("attempt"),
        F.when(failure, False).when(success, True).alias("ok"), F.when(failure, F.col("error")).alias("error"),
        F.when(failure | success, F.col("logged_at")).alias("logged_at"))


def colliding_publishes(attempts: DataFrame, stage_no: int = 2) -> DataFrame:
    """Runs whose publishing stage overlapped in time with another run's of the same pipeline.

    Each publish replaces the whole table, so of two that overlap one is lost: ``overwritten`` says
    that another one ended later. Spans that only touch don't collide. All starts and ends of a
    pipeline are counted along one line, so no pair is formed and a pipeline with most runs is
    spread over many tasks.
    """
    spans = (attempts.groupBy("run_id").agg(
        F.min_by("pipeline", F.struct("stage_no", "attempt")).alias("pipeline"),
        F.min(F.when((F.col("stage_no") == stage_no) & F.col("ended_at").isNotNull(), F.col("started_at"))).alias("started_at"),
        F.max(F.when(F.col("stage_no") == stage_no, F.col("ended_at"))).alias("ended_at")).where("ended_at IS NOT NULL"))
    point = F.col("started_at") == F.col("ended_at")
    # Counts of starts and ends travel in one number, 32 bits each.
    moments = (spans.select("pipeline", F.col("started_at").alias("t"), F.lit(1 << 32).alias("v"), point.cast("long").alias("points"))
               .unionAll(spans.select("pipeline", F.col("ended_at").alias("t"), F.lit(1).cast("long").alias("v"), F.lit(0).cast("long")))
               .groupBy("pipeline", "t").agg(F.sum("v").alias("v"), F.sum("points").alias("points")))
    counted = running_sum_within_groups(moments, ["pipeline"], [F.col("t")], F.col("v"), "upto")
    starts, ends = F.shiftright("upto", 32), F.col("upto").bitwiseAND(F.lit((1 << 32) - 1))
    line = counted.select(F.col("pipeline").alias("p"), "t", (starts - F.shiftright("v", 32)).alias("started"), ends.alias("ended"), "points")

    def at(side: str) -> DataFrame:
        return line.select(*[F.col(c).alias(f"{side}_{c}") for c in line.columns])

    met = spans
    for side, moment in (("s", "started_at"), ("e", "ended_at")):
        met = met.join(at(side), F.col("pipeline").eqNullSafe(F.col(f"{side}_p")) & (F.col(moment) == F.col(f"{side}_t")))
    # Spans begun before this one ends, less those over before it starts, less itself.
    others = F.col("e_started") - F.col("s_ended") + F.when(point, F.col("s_points")).otherwise(F.lit(-1))
    later = F.col("e_started") - F.col("e_ended") + F.col("e_points") > 0
    return (met.select("run_id", "pipeline", "started_at", "ended_at", others.cast("long").alias("collisions"), later.alias("overwritten"))
            .where("collisions > 0"))
