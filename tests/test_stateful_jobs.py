"""Restartable and incremental jobs give the same tables as one uninterrupted run."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from paysieve.operators import rules as ru
from paysieve.operators import staging as st
from paysieve.plans import backfill, batch, history, published
from paysieve.schemas import RAW_SCHEMA
from paysieve.sources.tables import read_raw_payments
from paysieve.streaming import jobs as streaming


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_backfill_survives_stops(spark, small_dir):
    raw = read_raw_payments(spark, small_dir)
    state = tempfile.mkdtemp(prefix="backfill-")
    # Stop after one batch, twice, then finish; a redone batch must not duplicate.
    backfill.backfill(raw, state, weeks_per_batch=5, max_batches=1)
    backfill.backfill(raw, state, weeks_per_batch=5, max_batches=1)
    done = backfill.completed_weeks(spark, state)
    backfill.run_batch(spark, state, sorted(done)[:3])  # redo finished weeks
    result = backfill.backfill(raw, state, weeks_per_batch=5)
    expected = ru.combine_alerts(ru.structuring(st.stage(raw)), ru.smurfing(st.stage(raw)))
    assert _same(result, expected)


def test_history_merge_matches_day_by_day_replay(spark, small_dir):
    # The first thirty load days keep the day-by-day replay short.
    full = read_raw_payments(spark, small_dir)
    first = full.agg(F.min(F.to_date("ingested_at"))).collect()[0][0]
    raw = full.where(F.to_date("ingested_at") <= F.date_add(F.lit(first), 29))
    state = tempfile.mkdtemp(prefix="history-")
    merged = history.merge_history(raw, state, days_per_merge=7)
    # Re-merging an old day changes nothing.
    before = merged.count()
    history.merge_through(raw, state, merged.agg(F.min("first_raised_on")).collect()[0][0])
    assert history.current_history(spark, state)[0].count() == before
    # Brute force: evaluate the rules on rows loaded up to each load day.
    rows = raw.withColumn("_day", F.to_date(F.col("ingested_at")))
    days = sorted(r._day for r in rows.select("_day").distinct().collect())
    state_by_key = {}
    for day in days:
        tx = st.stage(rows.where(F.col("_day") <= F.lit(day)).drop("_day"))
        alerts = ru.combine_alerts(ru.structuring(tx), ru.smurfing(tx)).collect()
        active = {}
        for a in alerts:
            key = (a.rule_name, a.alerted_account, a.related_account, a.period_start, a.payment_currency)
            active[key] = (a.transaction_count, a.total_amount)
        for key, (n, total) in active.items():
            if key not in state_by_key:
                state_by_key[key] = [day, day, "active", n, total]
            else:
                s = state_by_key[key]
                if (s[2], s[3], s[4]) != ("active", n, total):
                    s[1] = day
                s[2:] = ["active", n, total]
        for key, s in state_by_key.items():
            if key in active:
                continue
            acts = [r for r in _group_measures(tx, key)]
            n, total = acts[0] if acts else (s[3], s[4])
            if (s[2], s[3], s[4]) != ("withdrawn", n, total):
                s[1] = day
            s[2:] = ["withdrawn", n, total]
    got = {
        (r.rule_name, r.alerted_account, r.related_account, r.period_start, r.payment_currency):
        [r.first_raised_on, r.last_changed_on, r.status, r.transaction_count, r.total_amount]
        for r in merged.collect()
    }
    assert got == state_by_key


def _group_measures(tx, key):
    rule, receiver, sender, week, currency = key
    act = ru.receiver_activity(tx) if rule == ru.STRUCTURING else ru.pair_activity(tx)
    cond = act["receiver_account"].eqNullSafe(F.lit(receiver)) & act["period_start"].eqNullSafe(F.lit(week))
    cond = cond & act["payment_currency"].eqNullSafe(F.lit(currency))
    if rule == ru.SMURFING:
        cond = cond & act["sender_account"].eqNullSafe(F.lit(sender))
    return [(r.transaction_count, r.total_amount) for r in act.where(cond).collect()]


def test_batch_run_replaces_published_results(spark, small_dir):
    raw = read_raw_payments(spark, small_dir)
    first = batch.run_screening(raw).collect()
    alerts = spark.table("alerts").collect()
    assert alerts and sorted(first) == sorted(spark.table("dashboard_summary").collect())
    # Without labels the alerts stay the same, and the flagged payments have none.
    batch.run_screening(raw.withColumn("is_laundering_raw", F.lit(None).cast("string")))
    assert sorted(map(repr, alerts)) == sorted(map(repr, spark.table("alerts").collect()))
    assert spark.table("transaction_flags").where("is_laundering IS NOT NULL").isEmpty()


def test_published_views_have_the_size_of_their_tables(spark, small_dir):
    sizes = {r.view_name: (r.row_count, r.column_count) for r in published.publish_views(spark, small_dir).collect()}
    assert len(sizes) == 8
    assert sizes["stg_transactions"] == (read_raw_payments(spark, small_dir).count(), 13)
    assert sizes["alerts"][0] == sizes["rule_structuring"][0] + sizes["rule_smurfing"][0]
    assert (sizes["dashboard_summary_totals"][0], sizes["dashboard_summary_by_rule"][0]) == (1, 2)
    empty = read_raw_payments(spark, small_dir).limit(0)
    folder = tempfile.mkdtemp(prefix="empty-")
    empty.write.parquet(f"{folder}/raw_payments.parquet")
    assert published.publish_views(spark, folder).count() == 8


def _payments(spark, rows):
    """Made-up payments of (sender, amount) to one receiver on one day."""
    day = dt.datetime(2025, 3, 5, 9)
    line = {"date_raw": "2025-03-04", "time_raw": "10:00:00", "receiver_account_raw": "900", "payment_currency_raw": "Euro",
            "source_file": "a.csv", "ingested_at": day}
    full = [{**line, "sender_account_raw": sender, "amount_raw": amount} for sender, amount in rows]
    return spark.createDataFrame([tuple(r.get(c) for c in RAW_SCHEMA.names) for r in full], RAW_SCHEMA)


def test_streaming_alert_disappears_when_a_later_payment_cancels_it(spark):
    folder = tempfile.mkdtemp(prefix="stream-")
    paths = f"{folder}/in", f"{folder}/out", f"{folder}/progress"
    _payments(spark, [("1", "4000"), ("2", "4000"), ("3", "4000")]).write.parquet(paths[0])
    assert [r.alerted_account for r in streaming.stream_alerts(spark, *paths).collect()] == ["900"]
    _payments(spark, [("4", "20000")]).write.mode("append").parquet(paths[0])
    assert streaming.stream_alerts(spark, *paths).collect() == []


def test_streaming_without_files_has_no_alerts(spark):
    folder = tempfile.mkdtemp(prefix="stream-")
    _payments(spark, []).write.parquet(f"{folder}/in")
    assert streaming.stream_alerts(spark, f"{folder}/in", f"{folder}/out", f"{folder}/progress").collect() == []
