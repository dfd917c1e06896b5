"""Alerting as tables: log events become alerts, alerts are routed and rendered.

Nothing is sent. The result is an outbox: one row per alert and accepting channel, with
the destination, title and body a sender would use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.dates import utc_date

# Message tags for failure and success alerts.
ERROR_TAG = "[ERROR] "
SUCCESS_TAG = "[SUCCESS] "

# Log events that report a failed alert delivery, and the channel each one names.
DELIVERY_FAILURE_EVENTS = {"email_alert_failed": "email", "chat_alert_failed": "chat"}


def derive_alerts(log_events: DataFrame, rules: DataFrame) -> DataFrame:
    """One alert per log line whose event names a rule exactly (case counts).

    message = prefix || detail (a missing part is empty); a null rule flag means not an
    error. Every line counts, re-shipped ones too: a failed stage alerts once per
    failed attempt and the run alerts again when it fails. Spark broadcasts
    the rule table by its measured size, so the log is not shuffled for this join.
    """
    rule_cols = rules.select(
        F.col("event").alias("rule_event"), "subject",
        F.coalesce(F.col("prefix"), F.lit("")).alias("prefix"),
        F.coalesce(F.col("is_error"), F.lit(False)).alias("is_error"))
    joined = log_events.join(rule_cols,
                             log_events["event"] == rule_cols["rule_event"], "inner")
    return joined.select(
        "log_id", "run_id", "ts", "subject",
        F.concat(F.col("prefix"), F.coalesce(F.col("detail"), F.lit(""))).alias("message"),
        "is_error")


def accepted_kinds(policies: DataFrame) -> DataFrame:
    """One row per (policy, alert kind it accepts): enabled and the flag for that kind.

    Spelling out which kinds a policy takes turns routing into an equi-join on
    ``is_error`` instead of a conditional (nested-loop) join.
    """
    enabled = F.coalesce(F.col("enabled"), F.lit(False))
    kinds = F.array(
        F.struct(F.lit(True).alias("kind_is_error"),
                 (enabled & F.coalesce(F.col("on_failure"), F.lit(False))).alias("accepts")),
        F.struct(F.lit(False).alias("kind_is_error"),
                 (enabled & F.coalesce(F.col("on_success"), F.lit(False))).alias("accepts")))
    return (policies.select("policy_id", "channel", "targets", F.explode(kinds).alias("k"))
            .where(F.col("k.accepts"))
            .select("policy_id", "channel", "targets", F.col("k.kind_is_error").alias("kind_is_error")))


def route_alerts(alerts: DataFrame, policies: DataFrame) -> DataFrame:
    """Pair each alert with every enabled policy that accepts its kind."""
    kinds = accepted_kinds(policies)
    return (alerts.join(kinds, alerts["is_error"] == kinds["kind_is_error"], "inner")
            .drop("kind_is_error"))


def render_alerts(routed: DataFrame) -> DataFrame:
    """Outbox rows: destination, title and body as each channel formats them.

    Email puts the tag in the title and the message in the body, with recipients
    joined by ', '. Chat has no title; the tag goes before the message.
    """
    tag = F.when(F.col("is_error"), F.lit(ERROR_TAG)).otherwise(F.lit(SUCCESS_TAG))
    email = F.col("channel") == F.lit("email")
    chat = F.col("channel") == F.lit("chat")
    return routed.select(
        "log_id", "policy_id", "run_id", "ts", "channel",
        F.coalesce(F.array_join(F.col("targets"), ", "), F.lit("")).alias("destination"),
        F.when(email, F.concat(tag, F.col("subject"))).alias("title"),
        F.when(chat, F.concat(tag, F.col("message"))).otherwise(F.col("message")).alias("body"),
        "is_error")


def alert_outbox(log_events: DataFrame, rules: DataFrame, policies: DataFrame) -> DataFrame:
    """Alerts derived from the whole log, routed and rendered: the outbox table."""
    return render_alerts(route_alerts(derive_alerts(log_events, rules), policies))


def alert_volume_by_channel_day(outbox: DataFrame) -> DataFrame:
    """Outgoing messages per UTC day, channel and kind, with the number of runs they cover."""
    return (outbox.groupBy(utc_date(F.col("ts")).alias("day"), "channel", "is_error")
            .agg(F.count(F.lit(1)).alias("messages"), F.count_distinct("run_id").alias("runs")))


def alert_delivery_failures(log_events: DataFrame) -> DataFrame:
    """Failed alert deliveries per UTC day, channel and reason, whatever the level."""
    channel = F.lit(None).cast("string")
    for event, name in DELIVERY_FAILURE_EVENTS.items():
        channel = F.when(F.col("event") == F.lit(event), F.lit(name)).otherwise(channel)
    failures = log_events.where(F.col("event").isin(*DELIVERY_FAILURE_EVENTS))
    return (failures.groupBy(utc_date(F.col("ts")).alias("day"), channel.alias("channel"), "detail")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("run_id").alias("runs")))


def alerts_per_run(log_events: DataFrame, rules: DataFrame, policies: DataFrame) -> DataFrame:
    """Per run with alerts: alerting lines (errors, successes), outgoing messages, first
    and last alert. A failing run alerts once per failed attempt and once more when it
    fails, so this shows how loud each run was.

    Alert lines and routed messages become rows of one union, counted by a single
    aggregate keyed by run (pre-combined in every task); nothing is joined on ``run_id``.
    """
    found = derive_alerts(log_events, rules).where(F.col("run_id").isNotNull())
    routed = route_alerts(found, policies)
    lines = found.select("run_id", F.lit(1).alias("alerts"), F.col("is_error").cast("int").alias("errors"),
                         (~F.col("is_error")).cast("int").alias("successes"), F.lit(0).alias("messages"),
                         "ts")
    messages = routed.select("run_id", F.lit(0).alias("alerts"), F.lit(0).alias("errors"),
                             F.lit(0).alias("successes"), F.lit(1).alias("messages"),
                             F.lit(None).cast("timestamp").alias("ts"))
    return lines.unionByName(messages).groupBy("run_id").agg(
        F.sum("alerts").cast("long").alias("alerts"),
        F.sum("errors").cast("long").alias("error_alerts"),
        F.sum("successes").cast("long").alias("success_alerts"),
        F.sum("messages").cast("long").alias("messages"),
        F.min("ts").alias("first_alert_at"),
        F.max("ts").alias("last_alert_at"))
