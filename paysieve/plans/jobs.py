"""One job per published table or report.

Every job takes ``(spark, data_dir)``: the data folder holds the stored
Parquet tables (``raw_payments``, ``batch_manifest``, ``fx_rates`` and
``rule_thresholds``).  Jobs that go through the payments once return a lazy
plan.  Jobs that need them several times share one stored copy of the staged
payments, or of their weekly groups, under the session's shared checkpoint
folder, so that the raw text is parsed once for each state of the input.  Reports change no published name;
``stage_payments``, ``combined_alerts``, ``rule_evaluation`` and
``dashboard_summary`` publish their results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.operators import approx as ap
from paysieve.operators import backtest as bt
from paysieve.operators import baseline as bl
from paysieve.operators import broken_lines as br
from paysieve.operators import cores as co
from paysieve.operators import evaluation as ev
from paysieve.operators import feed as fd
from paysieve.operators import fx as fxo
from paysieve.operators import missed as ms
from paysieve.operators import network as nw
from paysieve.operators import patterns as pt
from paysieve.operators import priority as pi
from paysieve.operators import profiling as pr
from paysieve.operators import reporting as rp
from paysieve.operators import risk_model as rm
from paysieve.operators import risk_spread as rs
from paysieve.operators import rules as ru
from paysieve.operators import sampling as sa
from paysieve.operators import staging as st
from paysieve.operators import thresholds as th
from paysieve.plans.published import publish_alerts, publish_evaluation, publish_summary
from paysieve.schemas import RAW_COLUMNS, RAW_SCHEMA, STAGED_COLUMNS
from paysieve.sources.tables import RAW_PAYMENTS, read_batch_manifest, read_fx_rates, read_raw_payments, read_rule_thresholds, table_path
from paysieve.storage import checkpoint, publish, publish_folder, run_folder, save_table, stored_once


# ---------------------------------------------------------------- inputs


def staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.stage(read_raw_payments(spark, data_dir))


def _structuring(tx: DataFrame) -> DataFrame:
    return ru.structuring(tx)


def _smurfing(tx: DataFrame) -> DataFrame:
    return ru.smurfing(tx)


def _stored(spark: SparkSession, data_dir: str) -> str:
    return stored_once(spark, "payments", table_path(data_dir, RAW_PAYMENTS), lambda: staged(spark, data_dir))


def payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed payments from the stored copy that all reports over the same files share."""
    return spark.read.parquet(_stored(spark, data_dir))


def pair_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly groups of the rules, from the stored copy that all reports over the same files share."""
    source = table_path(data_dir, RAW_PAYMENTS)
    return spark.read.parquet(stored_once(spark, "pair_weeks", source, lambda: ru.pair_weeks(staged(spark, data_dir))))


def alerted_groups(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The receivers and pairs that raise an alert, from the stored copy that all reports over the same files share."""
    source = table_path(data_dir, RAW_PAYMENTS)
    found = stored_once(spark, "alerted_weeks", source, lambda: ru.alerted_weeks(ru.pair_weeks(staged(spark, data_dir))))
    return ru.by_rule(spark.read.parquet(found))


def _combined(receivers: DataFrame, senders: DataFrame) -> DataFrame:
    return ru.combine_alerts(ru.structuring_from_activity(receivers), ru.smurfing_from_activity(senders))


def _alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _combined(*alerted_groups(spark, data_dir))


def _flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.group_counts(ev.label_totals(staged(spark, data_dir)), *alerted_groups(spark, data_dir))


def _evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.evaluate(ev.confusion(_flag_counts(spark, data_dir)))


def _summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.summary(_evaluation(spark, data_dir), _alerts(spark, data_dir))


# ---------------------------------------------------------------- staging and checks


def raw_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in the landed raw table."""
    return pr.row_count(read_raw_payments(spark, data_dir))


def stage_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, trimmed payments, one per raw row, stored and published as ``stg_transactions``."""
    return publish_folder(spark, _stored(spark, data_dir), "stg_transactions")


def staging_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs per typed staged field."""
    return st.null_audit(staged(spark, data_dir))


def exact_duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus copies of identical staged payments."""
    return st.duplicate_count(staged(spark, data_dir))


def quarantine_invalid_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows that fail validation, with their reasons.

    They are published as ``quarantined_payments``, the staged rows that pass as ``clean_payments``.
    """
    # Payments are parsed once; each is in one of the two tables.
    path = run_folder(spark, "checked_payments")
    rows = save_table(st.checked(read_raw_payments(spark, data_dir)), path)
    publish_folder(spark, path, "clean_payments", STAGED_COLUMNS, "reasons = ''")
    return publish(rows.where("reasons != ''").select(*RAW_COLUMNS, "source_file", "reasons"), "quarantined_payments")


def broken_line_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of broken deliveries, with the fields of those that hold a whole payment.

    These are published as ``recovered_payments``, ready for staging, and the others
    as ``unrecovered_lines``.
    """
    lines = publish(br.recover_lines(read_raw_payments(spark, data_dir)), "broken_lines")
    publish(lines.where("recovered").select(*RAW_SCHEMA.names), "recovered_payments")
    publish(lines.where("not recovered").select("source_file", "ingested_at", "line", "field_count"), "unrecovered_lines")
    return lines.drop("ingested_at")


# ---------------------------------------------------------------- profiling


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten thousand landed rows in a repeatable order."""
    return pr.preview(read_raw_payments(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, filled, empty and distinct counts per staged column."""
    return pr.column_profile(staged(spark, data_dir))


def timestamp_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose untrimmed date and time do not parse."""
    return pr.parse_failures(read_raw_payments(spark, data_dir))


def account_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account identifier lengths per side."""
    return pr.length_distribution(staged(spark, data_dir))


def amount_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount statistics with exact quartiles."""
    return pr.describe(staged(spark, data_dir), "amount")


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per label value."""
    return pr.value_counts(staged(spark, data_dir), "is_laundering")


def payment_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per payment type."""
    return pr.value_counts(staged(spark, data_dir), "payment_type")


def top_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent transaction patterns."""
    return pr.top_values(staged(spark, data_dir), "transaction_pattern", 20)


def distinct_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ordered sender-receiver pairs."""
    return pr.pair_count(staged(spark, data_dir))


def distinct_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct accounts on either side."""
    return pr.account_count(staged(spark, data_dir))


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row profile of the staged payments."""
    return pr.dataset_profile(staged(spark, data_dir))


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments and illicit payments by hour of day."""
    return pr.hourly_activity(staged(spark, data_dir))


def top_receivers_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty busiest receiving accounts."""
    return pr.top_receivers(staged(spark, data_dir), 20)


def cross_currency_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments credited in another currency, per currency pair."""
    return pr.cross_currency_flows(staged(spark, data_dir))


def location_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume and illicit share per bank-location corridor."""
    return pr.location_corridors(staged(spark, data_dir))


def daily_payment_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments and amounts per day and currency."""
    return pr.daily_volume(staged(spark, data_dir))


# ---------------------------------------------------------------- rules and alerts


def receiver_weekly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly incoming activity per receiver and currency."""
    return ru.receiver_activity(staged(spark, data_dir))


def structuring_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan-in alerts under the default structuring thresholds."""
    return _structuring(staged(spark, data_dir))


def structuring_alert_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of structuring alerts."""
    return ru.alert_count(_structuring(staged(spark, data_dir)))


def pair_weekly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly activity per ordered pair and currency."""
    return ru.pair_activity(staged(spark, data_dir))


def smurfing_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated-pair alerts under the default smurfing thresholds."""
    return _smurfing(staged(spark, data_dir))


def smurfing_alert_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of smurfing alerts."""
    return ru.alert_count(_smurfing(staged(spark, data_dir)))


def combined_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both rules' alerts in the common layout, published as ``alerts``."""
    return publish_alerts(*alerted_groups(spark, data_dir))[2]


def alerts_per_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert rows per rule."""
    return ru.alerts_per_rule(_alerts(spark, data_dir))


def alert_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert identifiers shared by several alerts."""
    return ru.alert_id_collisions(_alerts(spark, data_dir))


# ---------------------------------------------------------------- evaluation


def transaction_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged payment with its rule flags and labels."""
    tx = payments(spark, data_dir)
    return ev.flag(tx, _structuring(tx), _smurfing(tx))


def rule_flags_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three rows per payment: one per rule and one for either rule."""
    return ev.flags_long(transaction_flags(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerted payments against labels, per rule."""
    return ev.confusion(_flag_counts(spark, data_dir))


def rule_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts with precision, recall, F1 and alert rate, published as ``rule_evaluation``."""
    groups = alerted_groups(spark, data_dir)
    publish_alerts(*groups)
    return publish_evaluation(staged(spark, data_dir), *groups)


def rule_evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule evaluation with ratios as percentages."""
    return ev.evaluation_report(_evaluation(spark, data_dir))


def pattern_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Illicit payments caught per rule and pattern."""
    tx = payments(spark, data_dir)
    return ev.pattern_recall(tx, _structuring(tx), _smurfing(tx))


def rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments flagged by one, both, either or neither rule."""
    return ev.overlap(_flag_counts(spark, data_dir))


def weekly_rule_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule quality per week."""
    tx = payments(spark, data_dir)
    return ev.weekly_performance(tx, _structuring(tx), _smurfing(tx))


def queue_precision_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Illicit share of payments covered by the top 10, 100 and 1000 queue alerts."""
    return ev.precision_at_k(payments(spark, data_dir), _alerts(spark, data_dir))


def missed_laundering_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """The limits that kept each rule from flagging illicit payments."""
    return ms.missed_reasons(payments(spark, data_dir))


# ---------------------------------------------------------------- reporting


def alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts per rule plus an all-rules total."""
    return rp.alert_counts(_alerts(spark, data_dir))


def dashboard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard summary: alerts, confusion counts, ratios, prevalence and lift, published as ``dashboard_summary``."""
    groups = alerted_groups(spark, data_dir)
    alerts = publish_alerts(*groups)[2]
    return publish_summary(publish_evaluation(staged(spark, data_dir), *groups), alerts)


def dashboard_summary_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The all-rules summary line."""
    return rp.totals(_summary(spark, data_dir))


def dashboard_summary_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-rule summary lines."""
    return rp.by_rule(_summary(spark, data_dir))


def dashboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report-ready summary with percentages."""
    return rp.summary_report(_summary(spark, data_dir))


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine headline figures."""
    return rp.kpis(_summary(spark, data_dir))


def distinct_alerts_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct alert ids per rule."""
    return rp.distinct_alerts(_alerts(spark, data_dir))


def top_alerted_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten accounts with most distinct alerts."""
    return rp.top_accounts(_alerts(spark, data_dir), 10)


def alert_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The investigation queue."""
    return rp.queue(_alerts(spark, data_dir))


def alerts_for_rules(spark: SparkSession, data_dir: str, rule_names: list[str] | None = None) -> DataFrame:
    """Alerts of selected rules (all by default)."""
    return rp.for_rules(_alerts(spark, data_dir), rule_names)


def smurfing_alerts_selected(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule selector applied with only SMURFING chosen."""
    return alerts_for_rules(spark, data_dir, [ru.SMURFING])


def weekly_alert_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts and alerted accounts per rule and week."""
    return rp.weekly_alert_trend(_alerts(spark, data_dir))


def account_alert_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per alerted account: alert counts, weeks and currencies."""
    return rp.account_alert_profile(_alerts(spark, data_dir))


# ---------------------------------------------------------------- feed and currencies


def manifest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered files against the manifest of expected row counts."""
    return fd.manifest_reconciliation(read_raw_payments(spark, data_dir), read_batch_manifest(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and files by days between payment date and landing day."""
    return fd.late_arrival_profile(read_raw_payments(spark, data_dir))


def fx_latest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """One resolved rate per currency and day."""
    return fxo.latest_rates(read_fx_rates(spark, data_dir))


def payments_in_eur(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged payment converted to euros at the latest rate of the past week."""
    rates = fxo.latest_rates(read_fx_rates(spark, data_dir))
    return fxo.to_eur(staged(spark, data_dir), rates)


def fx_rate_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per currency, payments that can and cannot be converted."""
    return fxo.rate_coverage(payments_in_eur(spark, data_dir))


def structuring_alerts_eur(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fan-in rule across currencies, on euro amounts."""
    return fxo.structuring_in_eur(payments_in_eur(spark, data_dir))


def account_weekly_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly received totals next to each account's trailing eight-week baseline."""
    return bl.account_baseline(staged(spark, data_dir))


def baseline_deviation_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks far above an account's own recent normal."""
    return bl.deviation_alerts(bl.account_baseline(staged(spark, data_dir)))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert volume and detection quality for every stored rule setting."""
    return th.sweep(pair_weeks(spark, data_dir), read_rule_thresholds(spark, data_dir))


def threshold_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best-F1 setting per rule."""
    return th.best_settings(threshold_sweep(spark, data_dir))


def threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each week's score of the setting that was best before it."""
    return bt.backtest(pair_weeks(spark, data_dir), read_rule_thresholds(spark, data_dir))


# ---------------------------------------------------------------- patterns and networks


def round_trip_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs paying each other both ways in one week and currency."""
    return pt.round_trip_pairs(staged(spark, data_dir))


def fan_out_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Senders paying ten or more receivers in one week and currency."""
    return pt.fan_out_senders(staged(spark, data_dir))


def two_hop_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments passed on within 72 hours at 90-100% of the amount."""
    return pt.two_hop_chains(payments(spark, data_dir))


def recurring_pair_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smurfing pairs alerted in consecutive weeks."""
    return pt.recurring_pairs(_smurfing(staged(spark, data_dir)))


def rolling_window_structuring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan-in alerts over sliding seven-day windows."""
    return pt.rolling_structuring(staged(spark, data_dir))


def alert_payments_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every alert with the payments it was built from."""
    return pt.alert_payments(_alerts(spark, data_dir), payments(spark, data_dir))


def account_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts grouped into networks linked by alerted payments."""
    drill = alert_payments_drilldown(spark, data_dir)
    return nw.connected_components(nw.undirected_edges(drill, "sender_account", "alerted_account"))


def account_risk_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely every account's payments tie it to alerted accounts."""
    return rs.risk_spread(staged(spark, data_dir), _alerts(spark, data_dir).select(F.col("alerted_account").alias("account")))


def account_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How tightly knit the group is that each account deals with."""
    return co.core_numbers(staged(spark, data_dir))


def alert_priority_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """The investigation queue in one order across rules and currencies."""
    alerts = checkpoint(_alerts(spark, data_dir))
    # Only payments of alerts matter, for their euros and for the networks they form.
    columns = ("sender_account", "receiver_account", "payment_currency", "transaction_date", "transaction_datetime", "amount")
    covered = pt.to_alerted_receivers(staged(spark, data_dir).select(*columns), alerts)
    covered = save_table(covered, run_folder(spark, "alerted_payments"))
    links = nw.undirected_edges(pt.alert_payments(alerts, covered), "sender_account", "alerted_account")
    in_eur = fxo.to_eur(covered, fxo.latest_rates(read_fx_rates(spark, data_dir)))
    return pi.prioritise(alerts, in_eur, nw.connected_components(links))


# ---------------------------------------------------------------- estimates, samples and models


def approx_distinct_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct accounts (within about 1% relative error)."""
    return ap.approx_accounts(staged(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate amount percentiles without a full sort."""
    return ap.approx_quantiles(staged(spark, data_dir))


def approx_top_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receivers taking at least 1% of payments, with bounded memory."""
    return ap.heavy_receivers(staged(spark, data_dir))


def below_threshold_review_sample(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """A per-payment-type sample of payments no rule flagged."""
    receivers, senders = alerted_groups(spark, data_dir)
    alerts = ru.structuring_from_activity(receivers), ru.smurfing_from_activity(senders)
    flags = ev.flag(payments(spark, data_dir), *alerts, extra=("payment_type",))
    population = flags.where((F.col("structuring_alerted") == 0) & (F.col("smurfing_alerted") == 0))
    return sa.stratified_sample(population, "payment_type", seed=seed).select(*sa.REVIEW_COLUMNS)


def laundering_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk scores for later weeks' receiver groups from a model trained on earlier weeks."""
    return rm.train_and_score(payments(spark, data_dir))
