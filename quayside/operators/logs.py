"""The launcher's structured log as a table: level filters, JSON Lines sink, counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.functions.dates import utc_hour_start
from quayside.functions.text import at_or_above, level_norm

# Timestamp format of the JSON log: ISO-8601 in UTC with six fraction digits.
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

JSON_OPTIONS = {"timestampFormat": ISO_MICROS, "timeZone": "UTC", "ignoreNullFields": "true"}

LOG_SCHEMA = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("level", T.StringType()),
    T.StructField("event", T.StringType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("stage", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("detail", T.StringType()),
    T.StructField("context", T.MapType(T.StringType(), T.StringType())),
    T.StructField("host", T.StringType()),
])


def filter_levels(log_events: DataFrame, min_level: str = "INFO") -> DataFrame:
    """Lines at or above ``min_level`` (DEBUG < INFO < WARNING < ERROR < CRITICAL).

    Levels compare after trimming and upper-casing; unknown level names are kept.
    """
    return log_events.where(at_or_above(F.col("level"), min_level))


def write_json_log(log_events: DataFrame, path: str, min_level: str = "INFO") -> None:
    """Append kept lines to a JSON Lines folder, one object per line, nulls left out."""
    (filter_levels(log_events, min_level).write.mode("append")
     .options(**JSON_OPTIONS).json(path))


def read_json_log(spark: SparkSession, path: str, schema: T.StructType = LOG_SCHEMA) -> DataFrame:
    """Read a JSON Lines log folder with its declared schema."""
    return spark.read.schema(schema).options(**JSON_OPTIONS).json(path)


def log_level_counts(log_events: DataFrame) -> DataFrame:
    """Lines per UTC hour and folded level name."""
    return (log_events.groupBy(utc_hour_start(F.col("ts")).alias("hour_start"),
                               level_norm(F.col("level")).alias("level_norm"))
            .agg(F.count(F.lit(1)).alias("lines")))
