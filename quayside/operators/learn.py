"""Learning from run history and landed volumes: failure scores, error families,
volume forecasts and anomalies."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.dates import utc_date, utc_hour_of_day, utc_weekday
from quayside.functions.text import error_signature
from quayside.operators import runs
from quayside.operators.transform import as_instant


def attempt_features(attempts: DataFrame) -> DataFrame:
    """Distinct finished attempts with the allowed features and the failure label."""
    finished = runs.distinct_attempts(attempts).where(F.col("ok").isNotNull())
    return finished.select(
        "run_id", "stage_no", "attempt", "pipeline", "started_at",
        utc_hour_of_day(F.col("started_at")).alias("hour"),
        utc_weekday(F.col("started_at")).alias("weekday"),
        F.when(F.col("ok"), F.lit(0.0)).otherwise(F.lit(1.0)).alias("label"))


def predict_attempt_failure(attempts: DataFrame, split_at: datetime | str,
                            reg_param: float = 0.01) -> DataFrame:
    """Train a logistic regression on attempts started before ``split_at``; score the rest.

    Features: pipeline (one-hot), stage number, attempt number, UTC hour and weekday of
    the start (one-hot). Training is Spark ML's distributed L-BFGS; scoring is a
    projection. Unseen pipelines fall into their own bucket.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler

    cut = F.lit(as_instant(split_at)).cast("timestamp")
    data = attempt_features(attempts).withColumn("stage_cat", F.col("stage_no").cast("string")) \
        .withColumn("attempt_cat", F.col("attempt").cast("string"))
    train = data.where(F.col("started_at") < cut)
    test = data.where(F.col("started_at") >= cut)
    cats = ["pipeline", "stage_cat", "attempt_cat"]
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in cats]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in cats] + ["hour", "weekday"],
                            outputCols=[f"{c}_oh" for c in cats] + ["hour_oh", "weekday_oh"],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in cats] + ["hour_oh", "weekday_oh"],
                                outputCol="features")
    model = Pipeline(stages=[*indexers, encoder, assembler,
                             LogisticRegression(labelCol="label", regParam=reg_param, maxIter=50)]).fit(train)
    from pyspark.ml.functions import vector_to_array
    scored = model.transform(test)
    return scored.select("run_id", "stage_no", "attempt",
                         vector_to_array(F.col("probability"))[1].alias("p_fail"))


# Rewrites that turn an error's last line into the template of its family: quoted text,
# host names, hexadecimal ids, paths and numbers become placeholders.
TEMPLATE_RULES = [
    (r"'[^']*'|\"[^\"]*\"", "<str>"),
    (r"\b[a-z0-9-]+(\.[a-z0-9-]+)+\.[a-z]{2,}\b", "<host>"),
    (r"\b0x[0-9a-f]+\b|\b[0-9a-f]{8,}\b", "<hex>"),
    (r"(/[\w.-]+)+", "<path>"),
    (r"[a-z]*#[\w#-]*", "<n>"),
]


def error_template(error):
    """Family template of an error text: its folded last line with variable parts masked."""
    text = error_signature(error)
    for pattern, repl in TEMPLATE_RULES:
        text = F.regexp_replace(text, pattern, repl)
    return F.regexp_replace(text, r"\s+", " ")


def cluster_error_messages(attempts: DataFrame) -> DataFrame:
    """Group failed attempts' error texts into families of the same cause.

    A family is a template: the exception line with ids, hosts, paths, quoted values
    and numbers masked. Grouping is one aggregate, so it scales with the number of
    failures, never with pairs of them.
    """
    failed = (runs.distinct_attempts(attempts)
              .where((F.col("ok") == F.lit(False)) & F.col("error").isNotNull())
              .select("run_id", "pipeline", "stage", error_template(F.col("error")).alias("template"),
                      error_signature(F.col("error")).alias("message")))
    return (failed.groupBy("template").agg(
        F.xxhash64("template").alias("family_id"),
        F.count(F.lit(1)).alias("attempts"),
        F.count_distinct("run_id").alias("runs"),
        F.count_distinct("message").alias("variants"),
        F.count_distinct("pipeline").alias("pipelines"),
        F.min("message").alias("example"))
        .select("family_id", "template", "attempts", "runs", "variants", "pipelines", "example"))


def daily_volume(records: DataFrame, date_col: str = "date") -> DataFrame:
    """Landed records per UTC day of date (rows with null date left out)."""
    return (records.where(F.col(date_col).isNotNull())
            .groupBy(utc_date(F.col(date_col), records.schema[date_col].dataType).alias("day"))
            .agg(F.count(F.lit(1)).alias("rows")))


def forecast_daily_volume(records: DataFrame, horizon_days: int = 14, weeks: int = 4,
                          start: datetime | str | None = None) -> DataFrame:
    """Forecast records per UTC day for the next ``horizon_days`` days.

    Seasonal average: the forecast for a day is the mean count of the same weekday over
    the last ``weeks`` weeks before the forecast start (by default the day after the
    last day with data), with a band of one standard deviation. The history is one row
    per day, so the computation is small whatever the data size.
    """
    daily = daily_volume(records)
    first = (F.lit(as_instant(start)).cast("date") if start
             else F.date_add(daily.select(F.max("day")).scalar(), 1))
    future = daily.agg(F.max("day")).select(
        F.explode(F.sequence(first, F.date_add(first, horizon_days - 1))).alias("day"))
    history = daily.where((F.col("day") < first) & (F.col("day") >= F.date_sub(first, 7 * weeks)))
    by_weekday = history.groupBy(F.dayofweek("day").alias("weekday")).agg(
        F.avg("rows").alias("rows_forecast"), F.stddev("rows").alias("rows_sd"),
        F.count(F.lit(1)).alias("history_days"))
    forecast = F.coalesce(F.col("rows_forecast"), F.lit(0.0))
    spread = F.coalesce(F.col("rows_sd"), F.lit(0.0))
    return (future.withColumn("weekday", F.dayofweek("day")).join(by_weekday, "weekday", "left")
            .select("day", "weekday", forecast.alias("rows_forecast"),
                    F.greatest(forecast - spread, F.lit(0.0)).alias("low"), (forecast + spread).alias("high"),
                    F.coalesce("history_days", F.lit(0)).cast("long").alias("history_days")))


def volume_anomalies(records: DataFrame, window_days: int = 28, threshold: float = 3.0,
                     min_history: int = 7) -> DataFrame:
    """Flag UTC days whose volume departs from the trailing ``window_days`` days.

    z = (rows - mean) / sd over the preceding days (the day itself excluded); a day is
    anomalous when |z| exceeds ``threshold`` with at least ``min_history`` prior days. Days
    without any record count as days of zero rows while there is data in the window before
    them. Where the preceding days were all equal, z is null and any other count is anomalous.
    The window is one row per day, so it stays small whatever the number of records.
    """
    counted = daily_volume(records)
    span = counted.agg(F.min("day").alias("a"), F.max("day").alias("b")).where("a is not null")
    filled = (span.select(F.explode(F.sequence("a", "b")).alias("day")).join(counted, "day", "left")
              .select("day", F.coalesce("rows", F.lit(0)).alias("rows")))
    trailing = Window.orderBy("day").rowsBetween(-window_days, -1)
    stats = filled.select(
        "day", "rows",
        F.avg("rows").over(trailing).alias("baseline"),
        F.stddev("rows").over(trailing).alias("sd"),
        F.count("rows").over(trailing).alias("history_days")).where("rows > 0 or baseline > 0")
    z = F.try_divide(F.col("rows") - F.col("baseline"), F.col("sd"))
    departs = F.when(F.col("sd") == 0, F.col("rows") != F.col("baseline")).otherwise(F.abs(z) > threshold)
    return stats.select(
        "day", "rows", "baseline", "sd", z.alias("z"),
        F.coalesce((F.col("history_days") >= min_history) & departs, F.lit(False)).alias("anomaly"))
