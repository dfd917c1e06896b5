"""Live run history: run outcomes kept up to date, retry schedule emitted once per attempt.

Attempt rows arrive in any order, days late and sometimes twice. Nothing here uses a
watermark, so a late row is never dropped; the state grows with the number of runs
(per-run aggregates) or attempts (first-seen keys), and lives in the state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quayside.operators import runs
from quayside.streaming.sinks import read_upserted, upsert_batches

OUTCOME_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("pipeline", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("failed_stage", T.StringType()),
    T.StructField("last_error", T.StringType()),
    T.StructField("attempts", T.LongType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("ended_at", T.TimestampType()),
])


def live_run_aggregates(attempts: DataFrame, num_stages: int = 2, max_attempts: int = 3) -> DataFrame:
    """Per-run aggregates that repeated attempt rows cannot change.

    Every aggregate is idempotent under copies (or, min, max, arg-min/max of equal
    copies); the attempt count is the size of the set of (stage, attempt) pairs, which is
    small per run. One stateful operator, updated as rows arrive.
    """
    distinct_count = F.size(F.collect_set(F.struct("stage_no", "attempt")))
    return attempts.groupBy("run_id").agg(*runs.run_aggregates(num_stages, max_attempts, distinct_count))


def start_run_outcomes(attempts: DataFrame, table: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Keep the run outcome table at ``table`` current (update mode into an upsert log)."""
    outcomes = live_run_aggregates(attempts).select(*runs.outcome_columns())
    writer = (outcomes.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(upsert_batches(table)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_run_outcomes(spark: SparkSession, table: str) -> DataFrame:
    """The current run outcome table."""
    return read_upserted(spark, table, ["run_id"], OUTCOME_SCHEMA)


def start_retry_schedule(attempts: DataFrame, target: str, checkpoint: str,
                         policy: runs.RetryPolicy = runs.LAUNCHER_POLICY,
                         available_now: bool = True) -> StreamingQuery:
    """Emit each distinct attempt's retry status once, when first seen."""
    first_seen = attempts.dropDuplicates(runs.ATTEMPT_KEY)
    writer = (runs.retry_status(first_seen, policy).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(target)
