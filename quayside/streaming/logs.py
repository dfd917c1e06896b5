"""The live launcher log: JSON Lines shipping, hourly level counts, the alert outbox."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.dates import utc_hour_start
from quayside.functions.text import level_norm
from quayside.operators import alerts, logs
from quayside.streaming.sinks import read_upserted, upsert_batches

LEVEL_COUNT_SCHEMA = T.StructType([
    T.StructField("hour_start", T.TimestampType()),
    T.StructField("level_norm", T.StringType()),
    T.StructField("lines", T.LongType()),
])


def start_json_log(log_events: DataFrame, folder: str, checkpoint: str, min_level: str = "INFO",
                   available_now: bool = True) -> StreamingQuery:
    """Ship kept lines to a JSON Lines folder, exactly once across restarts."""
    writer = (logs.filter_levels(log_events, min_level).writeStream.format("json")
              .options(**logs.JSON_OPTIONS)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(folder)


def start_hourly_level_counts(log_events: DataFrame, table: str, checkpoint: str,
                              available_now: bool = True) -> StreamingQuery:
    """Running line counts per UTC hour and folded level.

    There is no watermark, so a line arriving after its hour still counts; the state
    holds one counter per (hour, level) seen.
    """
    counts = (log_events.groupBy(utc_hour_start(F.col("ts")).alias("hour_start"),
                                 level_norm(F.col("level")).alias("level_norm"))
              .agg(F.count(F.lit(1)).alias("lines")))
    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(upsert_batches(table)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_hourly_level_counts(spark: SparkSession, table: str) -> DataFrame:
    """The current hourly level counts."""
    return read_upserted(spark, table, ["hour_start", "level_norm"], LEVEL_COUNT_SCHEMA)


def start_alert_outbox(log_events: DataFrame, rules: DataFrame, policies: DataFrame, outbox: str,
                       checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Turn each alerting line into its channel messages as it arrives (append-only outbox).

    Rules and policies are static tables joined to the stream (broadcast after a size
    check); each micro-batch is committed once by the file sink, so no message is
    written twice after a restart.
    """
    messages = alerts.alert_outbox(log_events, rules, policies)
    writer = (messages.writeStream.format("parquet").option("checkpointLocation", checkpoint)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(outbox)
