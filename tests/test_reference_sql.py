"""Every batch job equals its DuckDB reference SQL on the small and the dirty tables."""

from __future__ import annotations

import pytest

from compare import compare, duck
from paysieve.plans import jobs
from paysieve.plans import reference_sql as sql

CASES = [
    (jobs.raw_row_count, sql.RAW_ROW_COUNT),
    (jobs.stage_payments, sql.STAGE_PAYMENTS),
    (jobs.staging_null_audit, sql.STAGING_NULL_AUDIT),
    (jobs.exact_duplicate_count, sql.EXACT_DUPLICATE_COUNT),
    (jobs.quarantine_invalid_payments, sql.QUARANTINE_INVALID_PAYMENTS),
    (jobs.preview_rows, sql.PREVIEW_ROWS),
    (jobs.column_profile, sql.COLUMN_PROFILE),
    (jobs.timestamp_parse_failures, sql.TIMESTAMP_PARSE_FAILURES),
    (jobs.account_length_distribution, sql.ACCOUNT_LENGTH_DISTRIBUTION),
    (jobs.amount_describe, sql.AMOUNT_DESCRIBE),
    (jobs.label_distribution, sql.LABEL_DISTRIBUTION),
    (jobs.payment_type_distribution, sql.PAYMENT_TYPE_DISTRIBUTION),
    (jobs.top_patterns, sql.TOP_PATTERNS),
    (jobs.distinct_pairs, sql.DISTINCT_PAIRS),
    (jobs.distinct_accounts, sql.DISTINCT_ACCOUNTS),
    (jobs.dataset_profile, sql.DATASET_PROFILE),
    (jobs.hourly_activity, sql.HOURLY_ACTIVITY),
    (jobs.top_receivers_by_count, sql.TOP_RECEIVERS_BY_COUNT),
    (jobs.cross_currency_flows, sql.CROSS_CURRENCY_FLOWS),
    (jobs.location_corridors, sql.LOCATION_CORRIDORS),
    (jobs.daily_payment_volume, sql.DAILY_PAYMENT_VOLUME),
    (jobs.receiver_weekly_activity, sql.RECEIVER_WEEKLY_ACTIVITY),
    (jobs.structuring_alerts, sql.STRUCTURING_ALERTS),
    (jobs.structuring_alert_count, sql.STRUCTURING_ALERT_COUNT),
    (jobs.pair_weekly_activity, sql.PAIR_WEEKLY_ACTIVITY),
    (jobs.smurfing_alerts, sql.SMURFING_ALERTS),
    (jobs.smurfing_alert_count, sql.SMURFING_ALERT_COUNT),
    (jobs.combined_alerts, sql.COMBINED_ALERTS),
    (jobs.alerts_per_rule, sql.ALERTS_PER_RULE),
    (jobs.alert_id_collisions, sql.ALERT_ID_COLLISIONS),
    (jobs.transaction_flags, sql.TRANSACTION_FLAGS),
    (jobs.rule_flags_long, sql.RULE_FLAGS_LONG),
    (jobs.confusion_matrix, sql.CONFUSION_MATRIX),
    (jobs.rule_evaluation, sql.RULE_EVALUATION),
    (jobs.rule_evaluation_report, sql.RULE_EVALUATION_REPORT),
    (jobs.pattern_recall, sql.PATTERN_RECALL),
    (jobs.rule_overlap, sql.RULE_OVERLAP),
    (jobs.weekly_rule_performance, sql.WEEKLY_RULE_PERFORMANCE),
    (jobs.queue_precision_at_k, sql.QUEUE_PRECISION_AT_K),
    (jobs.alert_counts, sql.ALERT_COUNTS),
    (jobs.dashboard_summary, sql.DASHBOARD_SUMMARY),
    (jobs.dashboard_summary_totals, sql.DASHBOARD_SUMMARY_TOTALS),
    (jobs.dashboard_summary_by_rule, sql.DASHBOARD_SUMMARY_BY_RULE),
    (jobs.dashboard_report, sql.DASHBOARD_REPORT),
    (jobs.kpi_cards, sql.KPI_CARDS),
    (jobs.distinct_alerts_by_rule, sql.DISTINCT_ALERTS_BY_RULE),
    (jobs.top_alerted_accounts, sql.TOP_ALERTED_ACCOUNTS),
    (jobs.alert_queue, sql.ALERT_QUEUE),
    (jobs.smurfing_alerts_selected, sql.SMURFING_ALERTS_SELECTED),
    (jobs.weekly_alert_trend, sql.WEEKLY_ALERT_TREND),
    (jobs.account_alert_profile, sql.ACCOUNT_ALERT_PROFILE),
    (jobs.manifest_reconciliation, sql.MANIFEST_RECONCILIATION),
    (jobs.late_arrival_profile, sql.LATE_ARRIVAL_PROFILE),
    (jobs.fx_latest_rates, sql.FX_LATEST_RATES),
    (jobs.payments_in_eur, sql.PAYMENTS_IN_EUR),
    (jobs.fx_rate_coverage, sql.FX_RATE_COVERAGE),
    (jobs.structuring_alerts_eur, sql.STRUCTURING_ALERTS_EUR),
    (jobs.account_weekly_baseline, sql.ACCOUNT_WEEKLY_BASELINE),
    (jobs.baseline_deviation_alerts, sql.BASELINE_DEVIATION_ALERTS),
    (jobs.threshold_sweep, sql.THRESHOLD_SWEEP),
    (jobs.threshold_tuning, sql.THRESHOLD_TUNING),
    (jobs.round_trip_pairs, sql.ROUND_TRIP_PAIRS),
    (jobs.fan_out_senders, sql.FAN_OUT_SENDERS),
    (jobs.two_hop_chains, sql.TWO_HOP_CHAINS),
    (jobs.recurring_pair_alerts, sql.RECURRING_PAIR_ALERTS),
    (jobs.rolling_window_structuring, sql.ROLLING_WINDOW_STRUCTURING),
    (jobs.alert_payments_drilldown, sql.ALERT_PAYMENTS_DRILLDOWN),
    (jobs.threshold_backtest, sql.THRESHOLD_BACKTEST),
    (jobs.missed_laundering_reasons, sql.MISSED_LAUNDERING_REASONS),
    (jobs.broken_line_recovery, sql.BROKEN_LINE_RECOVERY),
    (jobs.alert_priority_score, sql.ALERT_PRIORITY_SCORE),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,query", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_reference_sql(spark, folder, job, query):
    import os

    from compare import data_root

    data_dir = os.path.join(data_root(), folder)
    diff = compare(job(spark, data_dir), duck(data_dir), query)
    assert diff is None, diff
