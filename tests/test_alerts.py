"""Alert derivation, routing over every policy flag combination, and rendering."""

from __future__ import annotations

import datetime as dt
import itertools

from quayside.operators import alerts, logs

UTC = dt.timezone.utc
LOG_SCHEMA = "log_id long, ts timestamp, level string, event string, run_id long, detail string"


def log_rows(spark):
    return spark.createDataFrame([
        (1, dt.datetime(2024, 1, 1, tzinfo=UTC), "ERROR", "run_failed", 7, "boom"),
        (2, dt.datetime(2024, 1, 1, tzinfo=UTC), "INFO", "run_complete", 8, None),
        (3, dt.datetime(2024, 1, 2, tzinfo=UTC), "ERROR", "Run_Failed", 9, "case differs"),
        (4, dt.datetime(2024, 1, 2, tzinfo=UTC), "WARNING", "chat_alert_failed", None, "quota"),
        (5, dt.datetime(2024, 1, 2, tzinfo=UTC), "ERROR", "run_failed", 7, "boom"),
    ], LOG_SCHEMA)


def rules(spark):
    return spark.createDataFrame([
        ("run_failed", "Test Subject", "Run failed: ", True),
        ("run_complete", "Done", "Finished ", False),
        ("chat_alert_failed", "Alert problem", None, None),
    ], "event string, subject string, prefix string, is_error boolean")


def test_derive_alerts(spark):
    got = {r.log_id: (r.subject, r.message, r.is_error) for r in alerts.derive_alerts(log_rows(spark), rules(spark)).collect()}
    assert got == {1: ("Test Subject", "Run failed: boom", True), 2: ("Done", "Finished ", False),
                   4: ("Alert problem", "quota", False), 5: ("Test Subject", "Run failed: boom", True)}


def test_routing_over_all_flag_combinations(spark):
    flags = [True, False, None]
    policies = []
    for i, (enabled, on_failure, on_success) in enumerate(itertools.product([True, False], flags, flags)):
        policies.append((i, "email" if i % 2 else "chat", ["a@x", "b@x"] if i % 3 else [], enabled, on_failure, on_success))
    pol = spark.createDataFrame(policies, "policy_id long, channel string, targets array<string>, "
                                          "enabled boolean, on_failure boolean, on_success boolean")
    found = alerts.derive_alerts(log_rows(spark), rules(spark))
    routed = {(r.log_id, r.policy_id) for r in alerts.route_alerts(found, pol).collect()}
    want = set()
    for a in found.collect():
        for pid, _, _, enabled, on_failure, on_success in policies:
            flag = on_failure if a.is_error else on_success
            if enabled and flag:
                want.add((a.log_id, pid))
    assert routed == want


def test_render_formats(spark):
    pol = spark.createDataFrame([(1, "email", ["a@x", "b@x"], True, True, True), (2, "chat", [], True, True, True)],
                                "policy_id long, channel string, targets array<string>, enabled boolean, "
                                "on_failure boolean, on_success boolean")
    out = {(r.log_id, r.channel): r for r in alerts.alert_outbox(log_rows(spark), rules(spark), pol).collect()}
    email, chat = out[(1, "email")], out[(1, "chat")]
    assert (email.destination, email.title, email.body) == ("a@x, b@x", "[ERROR] Test Subject", "Run failed: boom")
    assert (chat.destination, chat.title, chat.body) == ("", None, "[ERROR] Run failed: boom")
    assert out[(2, "chat")].body == "[SUCCESS] Finished "


def test_level_filter_and_delivery_failures(spark):
    df = spark.createDataFrame([(1, " info "), (2, "Debug"), (3, "WARNING"), (4, "custom"), (5, "critical")],
                               "log_id long, level string")
    assert sorted(r.log_id for r in logs.filter_levels(df, "INFO").collect()) == [1, 3, 4, 5]
    assert sorted(r.log_id for r in logs.filter_levels(df, "ERROR").collect()) == [4, 5]
    fails = alerts.alert_delivery_failures(log_rows(spark)).collect()
    assert [(r.channel, r.detail, r.lines, r.runs) for r in fails] == [("chat", "quota", 1, 0)]


def test_json_log_appends_with_microseconds(spark, scratch):
    df = spark.createDataFrame([(1, dt.datetime(2024, 1, 1, 0, 0, 0, 123456, tzinfo=UTC), "INFO", "x", None,
                                 None, None, None, {"k": "v"}, "h"),
                                (2, dt.datetime(2024, 1, 1, tzinfo=UTC), "debug", "y", 3, None, None, None, None, "h")],
                               logs.LOG_SCHEMA)
    logs.write_json_log(df, scratch)
    back = logs.read_json_log(spark, scratch).collect()
    assert [r.log_id for r in back] == [1]
    assert back[0].ts == dt.datetime(2024, 1, 1, 0, 0, 0, 123456) and back[0].context == {"k": "v"}
    text = "".join(open(f"{scratch}/{f}").read() for f in __import__("os").listdir(scratch) if f.endswith(".json"))
    assert '"ts":"2024-01-01T00:00:00.123456Z"' in text and "run_id" not in text
    logs.write_json_log(df, scratch)
    assert logs.read_json_log(spark, scratch).count() == 2
