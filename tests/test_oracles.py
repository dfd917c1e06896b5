"""Each job against an independent DuckDB statement of the same result.

Runs on the smallest scale and on the odd tables (nulls, repeated rows, repeated keys).
"""

from __future__ import annotations

import os

import pytest

from quayside.plans import alerts, files, landed, profiles, records, runs, versions
from tests.compare import diff, duck_rows, spark_rows
from tests.conftest import data_root

CASES = {
    "transform_records": (records.transform_records, records.TRANSFORM_RECORDS_SQL),
    "stamp_processed": (records.stamp_processed, records.STAMP_PROCESSED_SQL),
    "derive_date_parts": (records.derive_date_parts, records.DERIVE_DATE_PARTS_SQL),
    "derive_year": (records.derive_year, records.DERIVE_YEAR_SQL),
    "derive_month": (records.derive_month, records.DERIVE_MONTH_SQL),
    "derive_day": (records.derive_day, records.DERIVE_DAY_SQL),
    "dedup_rows": (records.dedup_rows, records.DEDUP_ROWS_SQL),
    "sort_by_date": (records.sort_by_date, records.SORT_BY_DATE_SQL),
    "transform_and_publish": (records.transform_and_publish, records.TRANSFORM_RECORDS_SQL),
    "write_partitioned_days": (records.write_partitioned_days, records.TRANSFORM_RECORDS_SQL),
    "zorder_cluster": (records.zorder_cluster, records.TRANSFORM_RECORDS_SQL),
    "daily_partition_stats": (profiles.daily_partition_stats, profiles.DAILY_PARTITION_STATS_SQL),
    "duplicate_report": (profiles.duplicate_report, profiles.DUPLICATE_REPORT_SQL),
    "late_arrival_report": (profiles.late_arrival_report, profiles.LATE_ARRIVAL_REPORT_SQL),
    "hot_key_report": (profiles.hot_key_report, profiles.HOT_KEY_REPORT_SQL),
    "relanded_records": (profiles.relanded_records, profiles.RELANDED_RECORDS_SQL),
    "amended_row_ids": (profiles.amended_row_ids, profiles.AMENDED_ROW_IDS_SQL),
    "category_variants": (profiles.category_variants, profiles.CATEGORY_VARIANTS_SQL),
    "small_file_report": (files.small_file_report, files.SMALL_FILE_REPORT_SQL),
    "clustering_overlap": (files.clustering_overlap, files.CLUSTERING_OVERLAP_SQL),
    "storage_by_table": (files.storage_by_table, files.STORAGE_BY_TABLE_SQL),
    "reclaimable_bytes": (files.reclaimable_bytes, files.RECLAIMABLE_BYTES_SQL),
    "vacuum_table": (files.vacuum_table, files.VACUUM_TABLE_SQL),
    "retry_backoff": (runs.retry_backoff, runs.RETRY_BACKOFF_SQL),
    "fixed_interval_retry": (runs.fixed_interval_retry, runs.FIXED_INTERVAL_RETRY_SQL),
    "run_outcomes": (runs.run_outcomes, runs.RUN_OUTCOMES_SQL),
    "run_duration_stats": (runs.run_duration_stats, runs.RUN_DURATION_STATS_SQL),
    "stage_failure_rates": (runs.stage_failure_rates, runs.STAGE_FAILURE_RATES_SQL),
    "top_error_messages": (runs.top_error_messages, runs.TOP_ERROR_MESSAGES_SQL),
    "time_to_recovery": (runs.time_to_recovery, runs.TIME_TO_RECOVERY_SQL),
    "copy_timeout_breaches": (runs.copy_timeout_breaches, runs.COPY_TIMEOUT_BREACHES_SQL),
    "runs_missing_logs": (runs.runs_missing_logs, runs.RUNS_MISSING_LOGS_SQL),
    "failure_log_reconcile": (runs.failure_log_reconcile, runs.FAILURE_LOG_RECONCILE_SQL),
    "rerun_chains": (runs.rerun_chains, runs.RERUN_CHAINS_SQL),
    "retry_effectiveness": (runs.retry_effectiveness, runs.RETRY_EFFECTIVENESS_SQL),
    "stage_duration_stats": (runs.stage_duration_stats, runs.STAGE_DURATION_STATS_SQL),
    "attempts_from_log": (runs.attempts_from_log, runs.ATTEMPTS_FROM_LOG_SQL),
    "colliding_publishes": (runs.colliding_publishes, runs.COLLIDING_PUBLISHES_SQL),
    "record_history": (versions.record_history, versions.RECORD_HISTORY_SQL),
    "daily_amounts": (versions.daily_amounts, versions.DAILY_AMOUNTS_SQL),
    "missing_deliveries": (versions.missing_deliveries, versions.MISSING_DELIVERIES_SQL),
    "publish_changes": (versions.publish_changes, versions.PUBLISH_CHANGES_SQL),
    "derive_alerts": (alerts.derive_alerts, alerts.DERIVE_ALERTS_SQL),
    "route_alerts": (alerts.route_alerts, alerts.ROUTE_ALERTS_SQL),
    "alert_outbox": (alerts.alert_outbox, alerts.ALERT_OUTBOX_SQL),
    "alert_volume_by_channel_day": (alerts.alert_volume_by_channel_day, alerts.ALERT_VOLUME_BY_CHANNEL_DAY_SQL),
    "alert_delivery_failures": (alerts.alert_delivery_failures, alerts.ALERT_DELIVERY_FAILURES_SQL),
    "alerts_per_run": (alerts.alerts_per_run, alerts.ALERTS_PER_RUN_SQL),
    "log_level_counts": (alerts.log_level_counts, alerts.LOG_LEVEL_COUNTS_SQL),
    "write_json_log": (alerts.write_json_log, alerts.WRITE_JSON_LOG_SQL),
    "parse_landed_json": (landed.parse_landed_json, landed.PARSE_LANDED_JSON_SQL),
    "quarantine_landed_lines": (landed.quarantine_landed_lines, landed.QUARANTINE_LANDED_LINES_SQL),
    "landed_schema_drift": (landed.landed_schema_drift, landed.LANDED_SCHEMA_DRIFT_SQL),
    "invalid_dates_report": (landed.invalid_dates_report, landed.INVALID_DATES_REPORT_SQL),
    "duplicate_landed_lines": (landed.duplicate_landed_lines, landed.DUPLICATE_LANDED_LINES_SQL),
    "publish_landed_json": (landed.publish_landed_json, landed.PUBLISH_LANDED_JSON_SQL),
}

SCALES = ("sf0.001", "odd")


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, name, scale):
    root = os.path.join(data_root(), scale)
    job, sql = CASES[name]
    got = spark_rows(job(spark, root))
    want = duck_rows(root, sql)
    assert got == want, f"{name} at {scale}:\n" + diff(got, want)
