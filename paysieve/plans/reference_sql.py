"""Reference SQL for DuckDB stating what the batch jobs return.

Each constant is a complete query over the stored tables registered as views
under their table names (``raw_payments``, ``fx_rates``, ...).  The test suite
runs them next to the Spark jobs on small tables and compares results, so they
are written for clarity rather than speed.  All share one staging step.
"""

from __future__ import annotations

# Unicode White_Space characters (RE2 syntax), as trimmed by staging.
_WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _trim(col: str) -> str:
    return f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"


_RAW = (
    "date_raw", "time_raw", "sender_account_raw", "receiver_account_raw", "amount_raw",
    "payment_currency_raw", "received_currency_raw", "sender_bank_location_raw",
    "receiver_bank_location_raw", "payment_type_raw", "is_laundering_raw", "laundering_type_raw",
)

_TRIMMED = ",\n    ".join(f"{_trim(c)} AS {c[:-4]}" for c in _RAW)

_DATE_RE = r"(\d{4})-(\d{1,2})-(\d{1,2})"
_TIME_RE = r"(\d{1,2}):(\d{1,2}):(\d{1,2})(\.\d{1,6})?"

_STAGED_SELECT = """    d AS transaction_date,
    CASE WHEN time_shape AND hh <= 23 AND mi <= 59 AND ss <= 59
         THEN printf('%02d:%02d:%02d', hh, mi, ss) END AS transaction_time,
    CASE WHEN d IS NOT NULL AND time_shape AND hh <= 23 AND mi <= 59 AND ss <= 59
         THEN CAST(strftime(d, '%Y-%m-%d') || printf(' %02d:%02d:%02d', hh, mi, ss) || frac AS TIMESTAMP) END
      AS transaction_datetime,
    sender_account,
    receiver_account,
    CASE WHEN regexp_full_match(amount, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?')
         THEN try_cast(amount AS DECIMAL(38,9)) END AS amount,
    payment_currency,
    received_currency,
    sender_bank_location,
    receiver_bank_location,
    payment_type,
    CASE WHEN regexp_full_match(is_laundering, '[+-]?\\d+') THEN try_cast(is_laundering AS BIGINT) END
      AS is_laundering,
    laundering_type AS transaction_pattern
"""

# Staged payments: the thirteen typed columns, one row per raw row.
STAGED_PAYMENTS_CTE = f"""
trimmed AS (
  SELECT raw_payments.*,
    {_TRIMMED}
  FROM raw_payments
),
parts AS (
  SELECT *,
    CASE WHEN regexp_full_match(date, '{_DATE_RE}') THEN try_cast(date AS DATE) END AS d,
    regexp_full_match(time, '{_TIME_RE}') AS time_shape,
    try_cast(regexp_extract(time, '{_TIME_RE}', 1) AS INTEGER) AS hh,
    try_cast(regexp_extract(time, '{_TIME_RE}', 2) AS INTEGER) AS mi,
    try_cast(regexp_extract(time, '{_TIME_RE}', 3) AS INTEGER) AS ss,
    regexp_extract(time, '{_TIME_RE}', 4) AS frac
  FROM trimmed
),
stg AS (
  SELECT
{_STAGED_SELECT}  FROM parts
)"""

STAGE_PAYMENTS = f"WITH {STAGED_PAYMENTS_CTE}\nSELECT * FROM stg"

RAW_ROW_COUNT = "SELECT count(*)::BIGINT AS total_rows FROM raw_payments"

STAGING_NULL_AUDIT = f"""WITH {STAGED_PAYMENTS_CTE}
SELECT count(*)::BIGINT AS total_transactions,
  count(*) FILTER (WHERE transaction_date IS NULL)::BIGINT AS null_transaction_date,
  count(*) FILTER (WHERE transaction_time IS NULL)::BIGINT AS null_transaction_time,
  count(*) FILTER (WHERE transaction_datetime IS NULL)::BIGINT AS null_transaction_datetime,
  count(*) FILTER (WHERE amount IS NULL)::BIGINT AS null_amount,
  count(*) FILTER (WHERE is_laundering IS NULL)::BIGINT AS null_is_laundering
FROM stg"""

EXACT_DUPLICATE_COUNT = f"""WITH {STAGED_PAYMENTS_CTE}
SELECT coalesce(sum(n - 1), 0)::BIGINT AS duplicate_rows
FROM (SELECT count(*) AS n FROM stg GROUP BY ALL_COLUMNS_PLACEHOLDER)"""
EXACT_DUPLICATE_COUNT = EXACT_DUPLICATE_COUNT.replace(
    "ALL_COLUMNS_PLACEHOLDER",
    "transaction_date, transaction_time, transaction_datetime, sender_account, receiver_account, amount, "
    "payment_currency, received_currency, sender_bank_location, receiver_bank_location, payment_type, "
    "is_laundering, transaction_pattern",
)

_ACTIVITY_MEASURES = """
    count(*)::BIGINT AS transaction_count,
    sum(amount)::DECIMAL(38,9) AS total_amount,
    min(amount) AS min_individual_amount,
    max(amount) AS max_individual_amount,
    min(transaction_datetime) AS first_transaction_datetime,
    max(transaction_datetime) AS last_transaction_datetime"""

# total / count rounded half up to 9 places, exactly (totals are positive).
_AVERAGE = """CAST(
      ((2 * CAST(total_amount * 1000000000 AS HUGEINT) + transaction_count) // (2 * transaction_count)) // 1000000000
      || '.' || lpad((((2 * CAST(total_amount * 1000000000 AS HUGEINT) + transaction_count)
      // (2 * transaction_count)) % 1000000000)::VARCHAR, 9, '0') AS DECIMAL(38,9))"""

RECEIVER_ACTIVITY_CTE = f"""
rule_input AS (
  SELECT *, CAST(date_trunc('week', transaction_date) AS DATE) AS period_start FROM stg WHERE amount > 0
),
receiver_agg AS (
  SELECT receiver_account, period_start, payment_currency, {_ACTIVITY_MEASURES},
    count(DISTINCT sender_account)::BIGINT AS distinct_senders
  FROM rule_input GROUP BY receiver_account, period_start, payment_currency
),
receiver_activity AS (
  SELECT receiver_account, period_start, payment_currency, transaction_count, distinct_senders, total_amount,
    {_AVERAGE} AS average_amount,
    min_individual_amount, max_individual_amount, first_transaction_datetime, last_transaction_datetime
  FROM receiver_agg
),
pair_agg AS (
  SELECT sender_account, receiver_account, period_start, payment_currency, {_ACTIVITY_MEASURES},
    count(DISTINCT transaction_date)::BIGINT AS active_days
  FROM rule_input GROUP BY sender_account, receiver_account, period_start, payment_currency
),
pair_activity AS (
  SELECT sender_account, receiver_account, period_start, payment_currency, transaction_count, active_days,
    (24 * date_diff('day', CAST(first_transaction_datetime AS DATE), CAST(last_transaction_datetime AS DATE))
      + hour(last_transaction_datetime) - hour(first_transaction_datetime))::BIGINT AS activity_span_hours,
    total_amount,
    {_AVERAGE} AS average_amount,
    min_individual_amount, max_individual_amount, first_transaction_datetime, last_transaction_datetime
  FROM pair_agg
),
structuring AS (
  SELECT
    'STRUCTURING_' || receiver_account || '_' || strftime(period_start, '%Y-%m-%d') || '_'
      || replace(payment_currency, ' ', '_') AS alert_id,
    'STRUCTURING' AS rule_name,
    receiver_account AS alerted_account,
    period_start,
    CAST(period_start + INTERVAL 6 DAY AS DATE) AS period_end,
    payment_currency, transaction_count, distinct_senders, total_amount, average_amount,
    min_individual_amount, max_individual_amount, first_transaction_datetime, last_transaction_datetime,
    'Recebimento semanal fragmentado de múltiplos remetentes' AS alert_reason
  FROM receiver_activity
  WHERE transaction_count >= 3 AND distinct_senders >= 3 AND total_amount >= 10000 AND max_individual_amount <= 10000
),
smurfing AS (
  SELECT
    'SMURFING_' || sender_account || '_' || receiver_account || '_' || strftime(period_start, '%Y-%m-%d') || '_'
      || replace(payment_currency, ' ', '_') AS alert_id,
    'SMURFING' AS rule_name,
    receiver_account AS alerted_account,
    sender_account AS related_account,
    period_start,
    CAST(period_start + INTERVAL 6 DAY AS DATE) AS period_end,
    payment_currency, transaction_count, active_days, activity_span_hours, total_amount, average_amount,
    min_individual_amount, max_individual_amount, first_transaction_datetime, last_transaction_datetime,
    'Operações fragmentadas e recorrentes entre o mesmo par durante a semana' AS alert_reason
  FROM pair_activity
  WHERE transaction_count BETWEEN 3 AND 8 AND active_days >= 3 AND total_amount BETWEEN 6000 AND 25000
    AND average_amount <= 4000 AND max_individual_amount <= 5000 AND activity_span_hours >= 48
),
alerts AS (
  SELECT alert_id, rule_name, alerted_account, NULL::VARCHAR AS related_account, period_start, period_end,
    payment_currency, transaction_count, distinct_senders, NULL::BIGINT AS active_days,
    NULL::BIGINT AS activity_span_hours, total_amount, average_amount, min_individual_amount,
    max_individual_amount, first_transaction_datetime, last_transaction_datetime, alert_reason
  FROM structuring
  UNION ALL
  SELECT alert_id, rule_name, alerted_account, related_account, period_start, period_end,
    payment_currency, transaction_count, NULL::BIGINT, active_days, activity_span_hours, total_amount,
    average_amount, min_individual_amount, max_individual_amount, first_transaction_datetime,
    last_transaction_datetime, alert_reason
  FROM smurfing
),
flags AS (
  SELECT t.sender_account, t.receiver_account, t.transaction_date, t.payment_currency, t.amount,
    t.is_laundering, t.transaction_pattern,
    CASE WHEN EXISTS (SELECT 1 FROM structuring s WHERE s.alerted_account = t.receiver_account
      AND s.period_start = CAST(date_trunc('week', t.transaction_date) AS DATE)
      AND s.payment_currency = t.payment_currency) THEN 1 ELSE 0 END::BIGINT AS structuring_alerted,
    CASE WHEN EXISTS (SELECT 1 FROM smurfing m WHERE m.alerted_account = t.receiver_account
      AND m.related_account = t.sender_account
      AND m.period_start = CAST(date_trunc('week', t.transaction_date) AS DATE)
      AND m.payment_currency = t.payment_currency) THEN 1 ELSE 0 END::BIGINT AS smurfing_alerted
  FROM stg t
),
flags_long AS (
  SELECT 'STRUCTURING' AS rule_name, is_laundering, structuring_alerted AS is_alerted FROM flags
  UNION ALL SELECT 'SMURFING', is_laundering, smurfing_alerted FROM flags
  UNION ALL SELECT 'ALL_RULES', is_laundering, greatest(structuring_alerted, smurfing_alerted) FROM flags
),
confusion AS (
  SELECT rule_name,
    count(*)::BIGINT AS total_transactions,
    count(*) FILTER (WHERE is_alerted = 1)::BIGINT AS alerted_transactions,
    count(*) FILTER (WHERE is_alerted = 1 AND is_laundering = 1)::BIGINT AS true_positives,
    count(*) FILTER (WHERE is_alerted = 1 AND is_laundering = 0)::BIGINT AS false_positives,
    count(*) FILTER (WHERE is_alerted = 0 AND is_laundering = 1)::BIGINT AS false_negatives,
    count(*) FILTER (WHERE is_alerted = 0 AND is_laundering = 0)::BIGINT AS true_negatives
  FROM flags_long GROUP BY rule_name
),
evaluation AS (
  SELECT *,
    true_positives::DOUBLE / nullif(true_positives + false_positives, 0) AS precision,
    true_positives::DOUBLE / nullif(true_positives + false_negatives, 0) AS recall,
    2.0 * true_positives / nullif(2 * true_positives + false_positives + false_negatives, 0) AS f1_score,
    alerted_transactions::DOUBLE / nullif(total_transactions, 0) AS alert_rate
  FROM confusion
),
alert_counts AS (
  SELECT rule_name, count(*)::BIGINT AS total_alerts FROM alerts GROUP BY rule_name
  UNION ALL SELECT 'ALL_RULES', count(*)::BIGINT FROM alerts
),
summary AS (
  SELECT e.rule_name, c.total_alerts, e.total_transactions,
    (e.true_positives + e.false_negatives)::BIGINT AS total_illicit_transactions,
    (e.total_transactions - e.true_positives - e.false_negatives)::BIGINT AS total_normal_transactions,
    e.alerted_transactions, e.true_positives, e.false_positives, e.false_negatives, e.true_negatives,
    e.precision, e.recall, e.f1_score, e.alert_rate,
    (e.true_positives + e.false_negatives)::DOUBLE / nullif(e.total_transactions, 0) AS dataset_laundering_rate,
    e.precision / nullif((e.true_positives + e.false_negatives)::DOUBLE / nullif(e.total_transactions, 0), 0)
      AS precision_lift
  FROM evaluation e LEFT JOIN alert_counts c USING (rule_name)
)"""

_BASE = f"WITH {STAGED_PAYMENTS_CTE},{RECEIVER_ACTIVITY_CTE}\n"

RECEIVER_WEEKLY_ACTIVITY = _BASE + "SELECT * FROM receiver_activity"
PAIR_WEEKLY_ACTIVITY = _BASE + "SELECT * FROM pair_activity"
STRUCTURING_ALERTS = _BASE + "SELECT * FROM structuring"
SMURFING_ALERTS = _BASE + "SELECT * FROM smurfing"
STRUCTURING_ALERT_COUNT = _BASE + "SELECT count(*)::BIGINT AS total_alerts FROM structuring"
SMURFING_ALERT_COUNT = _BASE + "SELECT count(*)::BIGINT AS total_alerts FROM smurfing"
COMBINED_ALERTS = _BASE + "SELECT * FROM alerts"
ALERTS_PER_RULE = _BASE + "SELECT rule_name, count(*)::BIGINT AS total_alerts FROM alerts GROUP BY rule_name ORDER BY rule_name"
ALERT_ID_COLLISIONS = _BASE + (
    "SELECT alert_id, count(*)::BIGINT AS alerts FROM alerts WHERE alert_id IS NOT NULL "
    "GROUP BY alert_id HAVING count(*) > 1"
)
SMURFING_ALERTS_SELECTED = _BASE + "SELECT * FROM alerts WHERE rule_name IN ('SMURFING')"
TRANSACTION_FLAGS = _BASE + "SELECT * FROM flags"
RULE_FLAGS_LONG = _BASE + "SELECT * FROM flags_long"
CONFUSION_MATRIX = _BASE + "SELECT * FROM confusion"
RULE_EVALUATION = _BASE + "SELECT * FROM evaluation"
RULE_EVALUATION_REPORT = _BASE + """SELECT rule_name, total_transactions, alerted_transactions, true_positives,
  false_positives, false_negatives, true_negatives,
  round(precision * 100, 4) AS precision_pct, round(recall * 100, 4) AS recall_pct,
  round(f1_score * 100, 4) AS f1_score_pct, round(alert_rate * 100, 4) AS alert_rate_pct
FROM evaluation"""
PATTERN_RECALL = _BASE + """, per_rule AS (
  SELECT 'STRUCTURING' AS rule_name, transaction_pattern, structuring_alerted AS a FROM flags WHERE is_laundering = 1
  UNION ALL SELECT 'SMURFING', transaction_pattern, smurfing_alerted FROM flags WHERE is_laundering = 1
  UNION ALL SELECT 'ALL_RULES', transaction_pattern, greatest(structuring_alerted, smurfing_alerted)
    FROM flags WHERE is_laundering = 1)
SELECT rule_name, transaction_pattern, count(*)::BIGINT AS illicit_payments,
  count(*) FILTER (WHERE a = 1)::BIGINT AS flagged_payments,
  (count(*) FILTER (WHERE a = 1))::DOUBLE / count(*) AS recall
FROM per_rule GROUP BY rule_name, transaction_pattern"""
PATTERN_RECALL = PATTERN_RECALL.replace(_BASE + ", per_rule", _BASE.rstrip("\n") + ",\nper_rule")
RULE_OVERLAP = _BASE + """SELECT
  count(*) FILTER (WHERE structuring_alerted = 1 AND smurfing_alerted = 0)::BIGINT AS structuring_only,
  count(*) FILTER (WHERE structuring_alerted = 0 AND smurfing_alerted = 1)::BIGINT AS smurfing_only,
  count(*) FILTER (WHERE structuring_alerted = 1 AND smurfing_alerted = 1)::BIGINT AS both,
  count(*) FILTER (WHERE structuring_alerted = 1 OR smurfing_alerted = 1)::BIGINT AS either,
  count(*) FILTER (WHERE structuring_alerted = 0 AND smurfing_alerted = 0)::BIGINT AS neither
FROM flags"""
ALERT_COUNTS = _BASE + "SELECT * FROM alert_counts"
DASHBOARD_SUMMARY = _BASE + "SELECT * FROM summary"
DASHBOARD_SUMMARY_TOTALS = _BASE + "SELECT * EXCLUDE (rule_name) FROM summary WHERE rule_name = 'ALL_RULES'"
DASHBOARD_SUMMARY_BY_RULE = _BASE + "SELECT * FROM summary WHERE rule_name IN ('STRUCTURING', 'SMURFING')"
DASHBOARD_REPORT = _BASE + """SELECT rule_name, total_alerts, total_transactions, total_illicit_transactions,
  alerted_transactions, true_positives, false_positives, false_negatives,
  round(precision * 100, 4) AS precision_pct, round(recall * 100, 4) AS recall_pct,
  round(f1_score * 100, 4) AS f1_score_pct, round(alert_rate * 100, 4) AS alert_rate_pct,
  round(dataset_laundering_rate * 100, 4) AS dataset_laundering_rate_pct,
  round(precision_lift, 2) AS precision_lift
FROM summary"""
KPI_CARDS = _BASE + """SELECT max(total_transactions) AS total_transactions,
  max(total_illicit_transactions) AS total_illicit_transactions, max(total_alerts) AS total_alerts,
  max(alerted_transactions) AS alerted_transactions, max(alert_rate) AS alert_rate,
  max(precision_lift) AS precision_lift, max(precision) AS precision, max(recall) AS recall,
  max(f1_score) AS f1_score
FROM summary WHERE rule_name = 'ALL_RULES'"""
DISTINCT_ALERTS_BY_RULE = _BASE + (
    "SELECT rule_name, count(DISTINCT alert_id)::BIGINT AS distinct_alerts FROM alerts GROUP BY rule_name"
)
TOP_ALERTED_ACCOUNTS = _BASE + """SELECT * FROM (
  SELECT row_number() OVER (ORDER BY count(DISTINCT alert_id) DESC, alerted_account)::BIGINT AS rank,
    alerted_account, count(DISTINCT alert_id)::BIGINT AS alerts
  FROM alerts WHERE alerted_account IS NOT NULL GROUP BY alerted_account) WHERE rank <= 10"""
ALERT_QUEUE = _BASE + """SELECT
  row_number() OVER (ORDER BY total_amount DESC NULLS LAST, rule_name ASC NULLS LAST,
    alerted_account ASC NULLS LAST, related_account ASC NULLS LAST, period_start ASC NULLS LAST,
    payment_currency ASC NULLS LAST)::BIGINT AS queue_position,
  rule_name, alerted_account, related_account, period_start, period_end, payment_currency, alert_reason,
  transaction_count, total_amount, average_amount, max_individual_amount
FROM alerts"""
WEEKLY_ALERT_TREND = _BASE + """SELECT rule_name, period_start, count(*)::BIGINT AS alerts,
  count(DISTINCT alerted_account)::BIGINT AS alerted_accounts FROM alerts GROUP BY rule_name, period_start"""
ACCOUNT_ALERT_PROFILE = _BASE + """SELECT alerted_account,
  count(*) FILTER (WHERE rule_name = 'STRUCTURING')::BIGINT AS structuring_alerts,
  count(*) FILTER (WHERE rule_name = 'SMURFING')::BIGINT AS smurfing_alerts,
  count(DISTINCT period_start)::BIGINT AS weeks, min(period_start) AS first_week, max(period_start) AS last_week,
  count(DISTINCT payment_currency)::BIGINT AS currencies
FROM alerts WHERE alerted_account IS NOT NULL GROUP BY alerted_account"""
WEEKLY_RULE_PERFORMANCE = _BASE + """, weekly AS (
  SELECT CAST(date_trunc('week', transaction_date) AS DATE) AS period_start, is_laundering,
    structuring_alerted, smurfing_alerted FROM flags),
wl AS (
  SELECT 'STRUCTURING' AS rule_name, period_start, is_laundering, structuring_alerted AS a FROM weekly
  UNION ALL SELECT 'SMURFING', period_start, is_laundering, smurfing_alerted FROM weekly
  UNION ALL SELECT 'ALL_RULES', period_start, is_laundering, greatest(structuring_alerted, smurfing_alerted) FROM weekly)
SELECT rule_name, period_start, count(*)::BIGINT AS total_transactions,
  count(*) FILTER (WHERE a = 1)::BIGINT AS alerted_transactions,
  count(*) FILTER (WHERE a = 1 AND is_laundering = 1)::BIGINT AS true_positives,
  count(*) FILTER (WHERE a = 1 AND is_laundering = 0)::BIGINT AS false_positives,
  count(*) FILTER (WHERE a = 0 AND is_laundering = 1)::BIGINT AS false_negatives,
  (count(*) FILTER (WHERE a = 1 AND is_laundering = 1))::DOUBLE
    / nullif(count(*) FILTER (WHERE a = 1 AND is_laundering IN (0, 1)), 0) AS precision,
  (count(*) FILTER (WHERE a = 1 AND is_laundering = 1))::DOUBLE
    / nullif(count(*) FILTER (WHERE is_laundering = 1), 0) AS recall
FROM wl GROUP BY rule_name, period_start"""
WEEKLY_RULE_PERFORMANCE = WEEKLY_RULE_PERFORMANCE.replace(_BASE + ", weekly", _BASE.rstrip("\n") + ",\nweekly")
QUEUE_PRECISION_AT_K = _BASE + """, ranked AS (
  SELECT *, row_number() OVER (ORDER BY total_amount DESC NULLS LAST, rule_name ASC NULLS LAST,
    alerted_account ASC NULLS LAST, related_account ASC NULLS LAST, period_start ASC NULLS LAST,
    payment_currency ASC NULLS LAST) AS r FROM alerts),
ks AS (SELECT * FROM (VALUES (10), (100), (1000)) v(k)),
covered AS (
  SELECT ks.k, t.is_laundering FROM ks, stg t
  WHERE EXISTS (SELECT 1 FROM ranked a WHERE a.r <= ks.k
    AND a.alerted_account = t.receiver_account
    AND a.period_start = CAST(date_trunc('week', t.transaction_date) AS DATE)
    AND a.payment_currency = t.payment_currency
    AND (a.rule_name = 'STRUCTURING' OR a.related_account = t.sender_account)))
SELECT ks.k::BIGINT AS k, least(ks.k, (SELECT count(*) FROM alerts))::BIGINT AS alerts,
  count(c.k)::BIGINT AS payments, count(c.k) FILTER (WHERE c.is_laundering = 1)::BIGINT AS illicit,
  (count(c.k) FILTER (WHERE c.is_laundering = 1))::DOUBLE / nullif(count(c.k), 0) AS precision
FROM ks LEFT JOIN covered c ON c.k = ks.k GROUP BY ks.k"""
QUEUE_PRECISION_AT_K = QUEUE_PRECISION_AT_K.replace(_BASE + ", ranked", _BASE.rstrip("\n") + ",\nranked")

_STG = f"WITH {STAGED_PAYMENTS_CTE}\n"

QUARANTINE_INVALID_PAYMENTS = f"""WITH {STAGED_PAYMENTS_CTE},
full_rows AS (
  SELECT date_raw, time_raw, sender_account_raw, receiver_account_raw, amount_raw, payment_currency_raw,
    received_currency_raw, sender_bank_location_raw, receiver_bank_location_raw, payment_type_raw,
    is_laundering_raw, laundering_type_raw, source_file,
{_STAGED_SELECT}  FROM parts),
checked AS (
  SELECT *, concat_ws(',',
    CASE WHEN transaction_date IS NULL THEN 'bad_date' END,
    CASE WHEN transaction_time IS NULL THEN 'bad_time' END,
    CASE WHEN amount IS NULL THEN 'bad_amount' END,
    CASE WHEN is_laundering IS NULL OR is_laundering NOT IN (0, 1) THEN 'bad_label' END,
    CASE WHEN sender_account IS NULL OR sender_account = '' THEN 'no_sender' END,
    CASE WHEN receiver_account IS NULL OR receiver_account = '' THEN 'no_receiver' END,
    CASE WHEN payment_currency IS NULL OR payment_currency = '' THEN 'no_currency' END) AS reasons
  FROM full_rows)
SELECT date_raw, time_raw, sender_account_raw, receiver_account_raw, amount_raw, payment_currency_raw,
  received_currency_raw, sender_bank_location_raw, receiver_bank_location_raw, payment_type_raw,
  is_laundering_raw, laundering_type_raw, source_file, reasons
FROM checked WHERE reasons <> ''"""

PREVIEW_ROWS = """SELECT * FROM raw_payments
ORDER BY ingested_at NULLS FIRST, source_file NULLS FIRST, date_raw NULLS FIRST, time_raw NULLS FIRST,
  sender_account_raw NULLS FIRST, receiver_account_raw NULLS FIRST, amount_raw NULLS FIRST,
  payment_currency_raw NULLS FIRST, received_currency_raw NULLS FIRST, sender_bank_location_raw NULLS FIRST,
  receiver_bank_location_raw NULLS FIRST, payment_type_raw NULLS FIRST, is_laundering_raw NULLS FIRST,
  laundering_type_raw NULLS FIRST
LIMIT 10000"""

_PROFILE_TYPES = (
    ("transaction_date", "date"), ("transaction_time", "string"), ("transaction_datetime", "timestamp_ntz"),
    ("sender_account", "string"), ("receiver_account", "string"), ("amount", "decimal(38,9)"),
    ("payment_currency", "string"), ("received_currency", "string"), ("sender_bank_location", "string"),
    ("receiver_bank_location", "string"), ("payment_type", "string"), ("is_laundering", "bigint"),
    ("transaction_pattern", "string"),
)

COLUMN_PROFILE = _STG + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, count({c})::BIGINT AS non_null_count, "
    f"(count(*) - count({c}))::BIGINT AS null_count, "
    f"(count(DISTINCT {c}) + CASE WHEN count(*) > count({c}) THEN 1 ELSE 0 END)::BIGINT AS distinct_count FROM stg"
    for c, t in _PROFILE_TYPES
)

TIMESTAMP_PARSE_FAILURES = r"""WITH j AS (
  SELECT date_raw || ' ' || time_raw AS s FROM raw_payments),
p AS (
  SELECT s, regexp_full_match(s, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}') AS shape,
    regexp_extract(s, '(\d+)-(\d+)-(\d+) (\d+):(\d+):(\d+)', ['y', 'mo', 'd', 'h', 'mi', 'se']) AS g FROM j),
v AS (
  SELECT shape AND try_cast(g.h AS INT) <= 23 AND try_cast(g.mi AS INT) <= 59 AND try_cast(g.se AS INT) <= 59
    AND try_cast(printf('%s-%02d-%02d', g.y, try_cast(g.mo AS INT), try_cast(g.d AS INT)) AS DATE) IS NOT NULL AS ok
  FROM p)
SELECT count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE ok IS NOT TRUE)::BIGINT AS parse_failures FROM v"""

ACCOUNT_LENGTH_DISTRIBUTION = _STG + """SELECT side, length(account)::BIGINT AS account_length, count(*)::BIGINT AS payments
FROM (SELECT 'sender' AS side, sender_account AS account FROM stg
      UNION ALL SELECT 'receiver', receiver_account FROM stg)
WHERE account IS NOT NULL GROUP BY side, length(account)"""

AMOUNT_DESCRIBE = _STG + """SELECT count(amount)::BIGINT AS count, avg(amount::DOUBLE) AS mean,
  stddev_samp(amount::DOUBLE) AS std, min(amount::DOUBLE) AS min,
  quantile_cont(amount::DOUBLE, 0.25) AS p25, quantile_cont(amount::DOUBLE, 0.5) AS p50,
  quantile_cont(amount::DOUBLE, 0.75) AS p75, max(amount::DOUBLE) AS max
FROM stg"""

LABEL_DISTRIBUTION = _STG + """SELECT is_laundering, count(*)::BIGINT AS payments FROM stg
WHERE is_laundering IS NOT NULL GROUP BY is_laundering ORDER BY payments DESC, is_laundering"""

PAYMENT_TYPE_DISTRIBUTION = _STG + """SELECT payment_type, count(*)::BIGINT AS payments FROM stg
WHERE payment_type IS NOT NULL GROUP BY payment_type ORDER BY payments DESC, payment_type"""

TOP_PATTERNS = _STG + """SELECT * FROM (
  SELECT row_number() OVER (ORDER BY count(*) DESC, transaction_pattern)::BIGINT AS rank, transaction_pattern,
    count(*)::BIGINT AS payments
  FROM stg WHERE transaction_pattern IS NOT NULL GROUP BY transaction_pattern) WHERE rank <= 20"""

DISTINCT_PAIRS = _STG + """SELECT count(*)::BIGINT AS pair_count
FROM (SELECT DISTINCT sender_account, receiver_account FROM stg)"""

DISTINCT_ACCOUNTS = _STG + """SELECT count(*)::BIGINT AS account_count FROM (
  SELECT sender_account AS a FROM stg UNION SELECT receiver_account FROM stg)"""

DATASET_PROFILE = _STG + """, main AS (
  SELECT count(*)::BIGINT AS total_transactions,
    count(*) FILTER (WHERE is_laundering = 1)::BIGINT AS laundering_transactions,
    min(transaction_date) AS first_transaction_date, max(transaction_date) AS last_transaction_date,
    count(DISTINCT sender_account)::BIGINT AS distinct_sender_accounts,
    count(DISTINCT receiver_account)::BIGINT AS distinct_receiver_accounts,
    count(DISTINCT payment_currency)::BIGINT AS distinct_payment_currencies,
    count(DISTINCT received_currency)::BIGINT AS distinct_received_currencies,
    count(DISTINCT sender_bank_location)::BIGINT AS distinct_sender_locations,
    count(DISTINCT receiver_bank_location)::BIGINT AS distinct_receiver_locations,
    count(DISTINCT payment_type)::BIGINT AS distinct_payment_types,
    count(DISTINCT transaction_pattern)::BIGINT AS distinct_transaction_patterns
  FROM stg),
acc AS (SELECT count(*)::BIGINT AS total_distinct_accounts FROM (
  SELECT sender_account FROM stg UNION SELECT receiver_account FROM stg)),
pairs AS (SELECT count(*)::BIGINT AS distinct_sender_receiver_pairs FROM (
  SELECT DISTINCT sender_account, receiver_account FROM stg))
SELECT total_transactions, laundering_transactions,
  round(CAST(laundering_transactions AS DECIMAL(38,12)) * 100 / nullif(total_transactions, 0), 6)::DOUBLE
    AS laundering_percentage,
  first_transaction_date, last_transaction_date,
  (date_diff('day', first_transaction_date, last_transaction_date) + 1)::BIGINT AS dataset_period_days,
  distinct_sender_accounts, distinct_receiver_accounts, total_distinct_accounts, distinct_sender_receiver_pairs,
  distinct_payment_currencies, distinct_received_currencies, distinct_sender_locations,
  distinct_receiver_locations, distinct_payment_types, distinct_transaction_patterns
FROM main, acc, pairs"""
DATASET_PROFILE = DATASET_PROFILE.replace(_STG + ", main", _STG.rstrip("\n") + ",\nmain")

HOURLY_ACTIVITY = _STG + """SELECT CAST(substr(transaction_time, 1, 2) AS BIGINT) AS hour, count(*)::BIGINT AS payments,
  count(*) FILTER (WHERE is_laundering = 1)::BIGINT AS illicit
FROM stg WHERE transaction_time IS NOT NULL GROUP BY 1"""

TOP_RECEIVERS_BY_COUNT = _STG + """SELECT * FROM (
  SELECT row_number() OVER (ORDER BY count(*) DESC, receiver_account)::BIGINT AS rank, receiver_account,
    count(*)::BIGINT AS payments, count(DISTINCT sender_account)::BIGINT AS distinct_senders
  FROM stg WHERE receiver_account IS NOT NULL GROUP BY receiver_account) WHERE rank <= 20"""

CROSS_CURRENCY_FLOWS = _STG + """SELECT payment_currency, received_currency, count(*)::BIGINT AS payments,
  sum(amount)::DECIMAL(38,9) AS total_amount
FROM stg WHERE payment_currency IS NOT NULL AND received_currency IS NOT NULL
  AND payment_currency <> received_currency
GROUP BY payment_currency, received_currency"""

LOCATION_CORRIDORS = _STG + """SELECT sender_bank_location, receiver_bank_location, count(*)::BIGINT AS payments,
  count(*) FILTER (WHERE is_laundering = 1)::BIGINT AS illicit,
  count(DISTINCT CASE WHEN sender_account IS NOT NULL AND receiver_account IS NOT NULL
    THEN [sender_account, receiver_account] END)::BIGINT AS distinct_pairs,
  (count(*) FILTER (WHERE is_laundering = 1))::DOUBLE / count(*) AS illicit_share
FROM stg GROUP BY sender_bank_location, receiver_bank_location"""

DAILY_PAYMENT_VOLUME = _STG + """SELECT transaction_date, payment_currency, count(*)::BIGINT AS payments,
  count(*) FILTER (WHERE is_laundering = 1)::BIGINT AS illicit, sum(amount)::DECIMAL(38,9) AS total_amount
FROM stg WHERE transaction_date IS NOT NULL GROUP BY transaction_date, payment_currency"""

MANIFEST_RECONCILIATION = """WITH expected AS (
  SELECT source_file, max(expected_rows)::BIGINT AS expected_rows FROM (SELECT DISTINCT * FROM batch_manifest)
  GROUP BY source_file),
landed AS (SELECT source_file, count(*)::BIGINT AS landed_rows FROM raw_payments GROUP BY source_file)
SELECT coalesce(e.source_file, l.source_file) AS source_file, e.expected_rows,
  coalesce(l.landed_rows, 0)::BIGINT AS landed_rows,
  CASE WHEN e.expected_rows IS NULL THEN 'unannounced'
       WHEN coalesce(l.landed_rows, 0) = 0 THEN 'missing'
       WHEN l.landed_rows = e.expected_rows THEN 'ok'
       WHEN l.landed_rows < e.expected_rows THEN 'short' ELSE 'excess' END AS status
FROM expected e FULL OUTER JOIN landed l ON e.source_file = l.source_file"""

LATE_ARRIVAL_PROFILE = f"""WITH {STAGED_PAYMENTS_CTE},
dated AS (SELECT d, source_file, ingested_at FROM parts WHERE d IS NOT NULL)
SELECT date_diff('day', d, CAST(ingested_at AT TIME ZONE 'UTC' AS DATE))::BIGINT AS lateness_days,
  count(*)::BIGINT AS payments, count(DISTINCT source_file)::BIGINT AS files
FROM dated GROUP BY 1"""

FX_LATEST_RATES = """SELECT rate_date, currency,
  arg_max(eur_per_unit, (published_at, eur_per_unit)) AS eur_per_unit, max(published_at) AS published_at,
  count(DISTINCT eur_per_unit) > 1 AS restated
FROM fx_rates GROUP BY rate_date, currency"""

_LATEST = """latest AS (
  SELECT rate_date, currency, arg_max(eur_per_unit, (published_at, eur_per_unit)) AS eur_per_unit
  FROM fx_rates GROUP BY rate_date, currency),
eur AS (
  SELECT t.sender_account, t.receiver_account, t.transaction_date, t.payment_currency, t.amount,
    CASE WHEN t.amount IS NOT NULL THEN r.rate_date END AS rate_date,
    CASE WHEN t.amount IS NOT NULL THEN r.eur_per_unit END AS eur_per_unit,
    round(CAST(t.amount AS DECIMAL(18,9)) * r.eur_per_unit, 9)::DECIMAL(38,9) AS amount_eur
  FROM stg t
  LEFT JOIN LATERAL (
    SELECT l.rate_date, l.eur_per_unit FROM latest l
    WHERE l.currency = t.payment_currency AND l.rate_date <= t.transaction_date
      AND l.rate_date >= t.transaction_date - INTERVAL 7 DAY
    ORDER BY l.rate_date DESC LIMIT 1) r ON TRUE)"""

PAYMENTS_IN_EUR = f"WITH {STAGED_PAYMENTS_CTE},\n{_LATEST}\nSELECT * FROM eur"

FX_RATE_COVERAGE = f"""WITH {STAGED_PAYMENTS_CTE},
{_LATEST}
SELECT payment_currency, count(*)::BIGINT AS payments, count(amount_eur)::BIGINT AS converted,
  (count(*) - count(amount_eur))::BIGINT AS unconverted
FROM eur WHERE amount IS NOT NULL GROUP BY payment_currency"""

STRUCTURING_ALERTS_EUR = f"""WITH {STAGED_PAYMENTS_CTE},
{_LATEST}
SELECT receiver_account AS alerted_account, CAST(date_trunc('week', transaction_date) AS DATE) AS period_start,
  count(*)::BIGINT AS transaction_count, count(DISTINCT sender_account)::BIGINT AS distinct_senders,
  count(DISTINCT payment_currency)::BIGINT AS currencies, sum(amount_eur)::DECIMAL(38,9) AS total_amount_eur,
  max(amount_eur) AS max_individual_amount_eur
FROM eur WHERE amount_eur > 0
GROUP BY 1, 2
HAVING count(*) >= 3 AND count(DISTINCT sender_account) >= 3 AND sum(amount_eur) >= 10000
  AND max(amount_eur) <= 10000"""

_BASELINE = """weekly AS (
  SELECT receiver_account, payment_currency, CAST(date_trunc('week', transaction_date) AS DATE) AS period_start,
    sum(amount)::DECIMAL(38,9) AS weekly_total
  FROM stg WHERE amount > 0 AND receiver_account IS NOT NULL AND payment_currency IS NOT NULL
    AND transaction_date IS NOT NULL
  GROUP BY 1, 2, 3),
firsts AS (SELECT receiver_account, payment_currency, min(period_start) AS first_week FROM weekly GROUP BY 1, 2),
slots AS (
  SELECT w.receiver_account, w.payment_currency, w.period_start, w.weekly_total, f.first_week,
    CAST(w.period_start - INTERVAL (7 * k) DAY AS DATE) AS slot
  FROM weekly w JOIN firsts f USING (receiver_account, payment_currency), range(1, 9) r(k)),
valued AS (
  SELECT s.*, coalesce(p.weekly_total::DOUBLE, 0.0) AS v FROM slots s
  LEFT JOIN weekly p ON p.receiver_account = s.receiver_account AND p.payment_currency = s.payment_currency
    AND p.period_start = s.slot
  WHERE s.slot >= s.first_week),
base AS (
  SELECT w.receiver_account, w.payment_currency, w.period_start, w.weekly_total,
    count(v.v)::BIGINT AS baseline_weeks, avg(v.v) AS baseline_mean, stddev_pop(v.v) AS baseline_std
  FROM weekly w LEFT JOIN valued v USING (receiver_account, payment_currency, period_start)
  GROUP BY 1, 2, 3, 4)"""

ACCOUNT_WEEKLY_BASELINE = f"WITH {STAGED_PAYMENTS_CTE},\n{_BASELINE}\nSELECT * FROM base"

BASELINE_DEVIATION_ALERTS = f"""WITH {STAGED_PAYMENTS_CTE},
{_BASELINE}
SELECT *, weekly_total::DOUBLE / nullif(baseline_mean, 0) AS ratio FROM base
WHERE baseline_weeks >= 4 AND weekly_total >= 10000 AND weekly_total::DOUBLE > baseline_mean + 3 * baseline_std"""

ROUND_TRIP_PAIRS = _STG + """, base AS (
  SELECT sender_account AS s, receiver_account AS r, CAST(date_trunc('week', transaction_date) AS DATE) AS w,
    payment_currency AS c, count(*)::BIGINT AS n, sum(amount)::DECIMAL(38,9) AS total
  FROM stg WHERE amount > 0 AND sender_account IS NOT NULL AND receiver_account IS NOT NULL
    AND transaction_date IS NOT NULL AND payment_currency IS NOT NULL AND sender_account <> receiver_account
  GROUP BY 1, 2, 3, 4)
SELECT x.s AS account_a, x.r AS account_b, x.w AS period_start, x.c AS payment_currency,
  x.n AS a_to_b_count, y.n AS b_to_a_count, x.total AS a_to_b_total, y.total AS b_to_a_total
FROM base x JOIN base y ON x.s = y.r AND x.r = y.s AND x.w = y.w AND x.c = y.c WHERE x.s < x.r"""
ROUND_TRIP_PAIRS = ROUND_TRIP_PAIRS.replace(_STG + ", base", _STG.rstrip("\n") + ",\nbase")

FAN_OUT_SENDERS = _STG + """SELECT sender_account, CAST(date_trunc('week', transaction_date) AS DATE) AS period_start,
  payment_currency, count(*)::BIGINT AS payments, count(DISTINCT receiver_account)::BIGINT AS distinct_receivers,
  sum(amount)::DECIMAL(38,9) AS total_amount
FROM stg WHERE amount > 0 AND sender_account IS NOT NULL AND receiver_account IS NOT NULL
  AND transaction_date IS NOT NULL AND payment_currency IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(DISTINCT receiver_account) >= 10"""

TWO_HOP_CHAINS = _STG + """, p AS (
  SELECT * FROM stg WHERE amount > 0 AND sender_account IS NOT NULL AND receiver_account IS NOT NULL
    AND payment_currency IS NOT NULL AND transaction_datetime IS NOT NULL)
SELECT a.sender_account AS origin_account, a.receiver_account AS middle_account,
  b.receiver_account AS destination_account, a.payment_currency, a.transaction_datetime AS first_datetime,
  b.transaction_datetime AS second_datetime, a.amount AS first_amount, b.amount AS second_amount
FROM p a JOIN p b ON b.sender_account = a.receiver_account AND b.payment_currency = a.payment_currency
  AND b.transaction_datetime > a.transaction_datetime
  AND b.transaction_datetime <= a.transaction_datetime + INTERVAL 72 HOUR
  AND b.amount >= a.amount * 0.9 AND b.amount <= a.amount
WHERE a.sender_account <> a.receiver_account AND a.sender_account <> b.receiver_account
  AND a.receiver_account <> b.receiver_account"""
TWO_HOP_CHAINS = TWO_HOP_CHAINS.replace(_STG + ", p AS", _STG.rstrip("\n") + ",\np AS")

RECURRING_PAIR_ALERTS = _BASE + """, runs AS (
  SELECT *, date_diff('day', DATE '1970-01-05', period_start) // 7
    - row_number() OVER (PARTITION BY related_account, alerted_account, payment_currency ORDER BY period_start) AS g
  FROM smurfing WHERE related_account IS NOT NULL AND alerted_account IS NOT NULL AND period_start IS NOT NULL
    AND payment_currency IS NOT NULL)
SELECT related_account AS sender_account, alerted_account AS receiver_account, payment_currency,
  min(period_start) AS first_week, max(period_start) AS last_week, count(*)::BIGINT AS weeks,
  sum(total_amount)::DECIMAL(38,9) AS total_amount
FROM runs GROUP BY related_account, alerted_account, payment_currency, g HAVING count(*) >= 2"""
RECURRING_PAIR_ALERTS = RECURRING_PAIR_ALERTS.replace(_BASE + ", runs", _BASE.rstrip("\n") + ",\nruns")

ROLLING_WINDOW_STRUCTURING = _STG + """, p AS (
  SELECT * FROM stg WHERE amount > 0 AND receiver_account IS NOT NULL AND payment_currency IS NOT NULL
    AND transaction_datetime IS NOT NULL),
starts AS (SELECT DISTINCT receiver_account, payment_currency, transaction_datetime AS t FROM p)
SELECT s.receiver_account, s.payment_currency, s.t AS window_start, count(*)::BIGINT AS transaction_count,
  count(DISTINCT p.sender_account)::BIGINT AS distinct_senders, sum(p.amount)::DECIMAL(38,9) AS total_amount,
  max(p.amount) AS max_individual_amount
FROM starts s JOIN p ON p.receiver_account = s.receiver_account AND p.payment_currency = s.payment_currency
  AND p.transaction_datetime >= s.t AND p.transaction_datetime < s.t + INTERVAL 7 DAY
GROUP BY 1, 2, 3
HAVING count(*) >= 3 AND count(DISTINCT p.sender_account) >= 3 AND sum(p.amount) >= 10000 AND max(p.amount) <= 10000"""
ROLLING_WINDOW_STRUCTURING = ROLLING_WINDOW_STRUCTURING.replace(_STG + ", p AS", _STG.rstrip("\n") + ",\np AS")

ALERT_PAYMENTS_DRILLDOWN = _BASE + """SELECT a.rule_name, a.alerted_account, a.related_account, a.period_start,
  a.payment_currency, t.transaction_datetime, t.sender_account, t.amount
FROM alerts a JOIN rule_input t ON a.alerted_account IS NOT DISTINCT FROM t.receiver_account
  AND a.period_start IS NOT DISTINCT FROM t.period_start
  AND a.payment_currency IS NOT DISTINCT FROM t.payment_currency
  AND (a.rule_name = 'STRUCTURING' OR a.related_account IS NOT DISTINCT FROM t.sender_account)"""

_SWEEP = """settings AS (SELECT * FROM rule_thresholds),
s_hit AS (
  SELECT s.setting_id, a.receiver_account, a.period_start, a.payment_currency
  FROM settings s JOIN receiver_activity a ON s.rule_name = 'STRUCTURING'
   AND (s.min_count IS NULL OR a.transaction_count >= s.min_count)
   AND (s.max_count IS NULL OR a.transaction_count <= s.max_count)
   AND (s.min_distinct_senders IS NULL OR a.distinct_senders >= s.min_distinct_senders)
   AND s.min_active_days IS NULL AND s.min_span_hours IS NULL
   AND (s.min_total IS NULL OR a.total_amount >= s.min_total)
   AND (s.max_total IS NULL OR a.total_amount <= s.max_total)
   AND (s.max_average IS NULL OR a.average_amount <= s.max_average)
   AND (s.max_single IS NULL OR a.max_individual_amount <= s.max_single)),
m_hit AS (
  SELECT s.setting_id, a.sender_account, a.receiver_account, a.period_start, a.payment_currency
  FROM settings s JOIN pair_activity a ON s.rule_name = 'SMURFING'
   AND (s.min_count IS NULL OR a.transaction_count >= s.min_count)
   AND (s.max_count IS NULL OR a.transaction_count <= s.max_count)
   AND s.min_distinct_senders IS NULL
   AND (s.min_active_days IS NULL OR a.active_days >= s.min_active_days)
   AND (s.min_span_hours IS NULL OR a.activity_span_hours >= s.min_span_hours)
   AND (s.min_total IS NULL OR a.total_amount >= s.min_total)
   AND (s.max_total IS NULL OR a.total_amount <= s.max_total)
   AND (s.max_average IS NULL OR a.average_amount <= s.max_average)
   AND (s.max_single IS NULL OR a.max_individual_amount <= s.max_single)),
pay AS (SELECT *, CAST(date_trunc('week', transaction_date) AS DATE) AS wk FROM stg),
flagged AS (
  SELECT h.setting_id, p.is_laundering FROM s_hit h JOIN pay p ON p.receiver_account = h.receiver_account
    AND p.wk = h.period_start AND p.payment_currency = h.payment_currency
  UNION ALL
  SELECT h.setting_id, p.is_laundering FROM m_hit h JOIN pay p ON p.receiver_account = h.receiver_account
    AND p.sender_account = h.sender_account AND p.wk = h.period_start AND p.payment_currency = h.payment_currency),
fl AS (SELECT setting_id, count(*) AS alerted, count(*) FILTER (WHERE is_laundering = 1) AS tp,
  count(*) FILTER (WHERE is_laundering = 0) AS fp FROM flagged GROUP BY setting_id),
ac AS (SELECT setting_id, count(*) AS alerts FROM (SELECT setting_id FROM s_hit UNION ALL SELECT setting_id FROM m_hit)
  GROUP BY setting_id),
lab AS (SELECT count(*) FILTER (WHERE is_laundering = 1) AS pos, count(*) FILTER (WHERE is_laundering = 0) AS neg
  FROM stg),
sweep AS (
  SELECT s.setting_id, s.rule_name, coalesce(ac.alerts, 0)::BIGINT AS alerts,
    coalesce(fl.alerted, 0)::BIGINT AS alerted_transactions, coalesce(fl.tp, 0)::BIGINT AS true_positives,
    coalesce(fl.fp, 0)::BIGINT AS false_positives, (lab.pos - coalesce(fl.tp, 0))::BIGINT AS false_negatives,
    (lab.neg - coalesce(fl.fp, 0))::BIGINT AS true_negatives
  FROM settings s LEFT JOIN ac USING (setting_id) LEFT JOIN fl USING (setting_id), lab),
scored AS (
  SELECT *, true_positives::DOUBLE / nullif(true_positives + false_positives, 0) AS precision,
    true_positives::DOUBLE / nullif(true_positives + false_negatives, 0) AS recall,
    2.0 * true_positives / nullif(2 * true_positives + false_positives + false_negatives, 0) AS f1_score
  FROM sweep)"""

THRESHOLD_SWEEP = _BASE.rstrip("\n") + ",\n" + _SWEEP + "\nSELECT * FROM scored"

THRESHOLD_TUNING = _BASE.rstrip("\n") + ",\n" + _SWEEP + """
SELECT rule_name, setting_id, alerts, precision, recall, f1_score FROM (
  SELECT *, row_number() OVER (PARTITION BY rule_name ORDER BY f1_score DESC NULLS LAST, setting_id) AS rn
  FROM scored) WHERE rn = 1"""

_RAW_TEXT = ", ".join(_RAW)

LAND_RAW_PAYMENTS = "SELECT " + ", ".join(f"nullif({c}, '') AS {c}" for c in _RAW) + ", source_file FROM raw_payments"

INCREMENTAL_LANDING = f"SELECT {_RAW_TEXT}, source_file, ingested_at FROM raw_payments"

UPSERT_RESENT_FILES = f"""WITH t AS (
  SELECT *, regexp_replace(source_file, '_resend(\\.csv)$', '\\1') AS base FROM raw_payments),
latest AS (SELECT base, max(ingested_at) AS m FROM t GROUP BY base)
SELECT {_RAW_TEXT}, source_file, ingested_at FROM t JOIN latest USING (base) WHERE ingested_at = m"""

_STAGED_WITH_ARRIVAL_CTE = STAGED_PAYMENTS_CTE.replace(
    "    laundering_type AS transaction_pattern\n  FROM parts",
    "    laundering_type AS transaction_pattern, source_file, ingested_at\n  FROM parts",
)

STREAMING_STAGING = f"WITH {_STAGED_WITH_ARRIVAL_CTE}\nSELECT * FROM stg"

STREAMING_MANIFEST_RECONCILIATION = MANIFEST_RECONCILIATION

# Alerts over rows landed at most fourteen days after their week ended.
STREAMING_ALERTS = (
    f"WITH {_STAGED_WITH_ARRIVAL_CTE},{RECEIVER_ACTIVITY_CTE}\nSELECT * FROM alerts"
).replace(
    "SELECT *, CAST(date_trunc('week', transaction_date) AS DATE) AS period_start FROM stg WHERE amount > 0",
    "SELECT *, CAST(date_trunc('week', transaction_date) AS DATE) AS period_start FROM stg WHERE amount > 0\n"
    "    AND transaction_date IS NOT NULL AND CAST(ingested_at AT TIME ZONE 'UTC' AS DATE)\n"
    "      <= CAST(date_trunc('week', transaction_date) AS DATE) + INTERVAL 20 DAY",
)

THRESHOLD_BACKTEST = _BASE.rstrip("\n") + ",\n" + _SWEEP + """,
weeks AS (SELECT wk, count(*) FILTER (WHERE is_laundering = 1) AS pos FROM pay WHERE wk IS NOT NULL GROUP BY wk),
hit AS (SELECT setting_id, period_start AS wk, NULL AS sender_account, receiver_account, payment_currency FROM s_hit
  UNION ALL SELECT setting_id, period_start, sender_account, receiver_account, payment_currency FROM m_hit),
raised AS (SELECT setting_id, wk, count(*) AS alerts FROM hit GROUP BY ALL),
covered AS (SELECT h.setting_id, h.wk, count(*) AS alerted, count(*) FILTER (WHERE is_laundering = 1) AS tp,
    count(*) FILTER (WHERE is_laundering = 0) AS fp
  FROM hit h JOIN settings s USING (setting_id) JOIN pay p ON p.receiver_account = h.receiver_account AND p.wk = h.wk
    AND p.payment_currency = h.payment_currency AND (s.rule_name = 'STRUCTURING' OR p.sender_account = h.sender_account)
  GROUP BY ALL),
grid AS (SELECT s.rule_name, s.setting_id, w.wk, w.pos, coalesce(r.alerts, 0) AS alerts, coalesce(c.alerted, 0) AS alerted,
    coalesce(c.tp, 0) AS tp, coalesce(c.fp, 0) AS fp
  FROM settings s CROSS JOIN weeks w LEFT JOIN raised r ON r.setting_id = s.setting_id AND r.wk = w.wk
    LEFT JOIN covered c ON c.setting_id = s.setting_id AND c.wk = w.wk
  WHERE s.rule_name IN ('STRUCTURING', 'SMURFING')),
past AS (SELECT g.rule_name, g.setting_id, g.wk, 2.0 * sum(e.tp) / nullif(sum(e.tp) + sum(e.fp) + sum(e.pos), 0) AS f1
  FROM grid g JOIN grid e ON e.setting_id = g.setting_id AND e.wk < g.wk GROUP BY ALL),
best AS (SELECT *, row_number() OVER (PARTITION BY rule_name, wk ORDER BY f1 DESC NULLS LAST, setting_id) AS place FROM past)
SELECT g.rule_name, g.wk AS period_start, g.setting_id, g.alerts::BIGINT AS alerts, g.alerted::BIGINT AS alerted_transactions,
  g.tp::BIGINT AS true_positives, g.fp::BIGINT AS false_positives, (g.pos - g.tp)::BIGINT AS false_negatives,
  g.tp::DOUBLE / nullif(g.tp + g.fp, 0) AS precision, g.tp::DOUBLE / nullif(g.pos, 0) AS recall,
  2.0 * g.tp / nullif(g.tp + g.fp + g.pos, 0) AS f1_score
FROM grid g JOIN best b ON b.setting_id = g.setting_id AND b.wk = g.wk AND b.place = 1"""


def _failed(*limits: str) -> str:
    """The names of the measures that fail their limits; a missing measure fails."""
    return "concat_ws(',', " + ", ".join(f"CASE WHEN ({limit}) IS NOT TRUE THEN '{limit.split()[0]}' END" for limit in limits) + ")"


MISSED_LAUNDERING_REASONS = _BASE.rstrip("\n") + f""",
illicit AS (SELECT *, CAST(date_trunc('week', transaction_date) AS DATE) AS wk FROM stg WHERE is_laundering = 1),
reasons AS (
  SELECT 'STRUCTURING' AS rule_name, i.transaction_pattern, CASE WHEN a.receiver_account IS NULL THEN 'no_group'
    ELSE {_failed("transaction_count >= 3", "distinct_senders >= 3", "total_amount >= 10000", "max_individual_amount <= 10000")} END AS failed_conditions
  FROM illicit i LEFT JOIN receiver_activity a ON a.receiver_account = i.receiver_account AND a.period_start = i.wk
    AND a.payment_currency = i.payment_currency
  UNION ALL
  SELECT 'SMURFING', i.transaction_pattern, CASE WHEN a.receiver_account IS NULL THEN 'no_group'
    ELSE {_failed("transaction_count BETWEEN 3 AND 8", "active_days >= 3", "total_amount BETWEEN 6000 AND 25000", "average_amount <= 4000",
                  "max_individual_amount <= 5000", "activity_span_hours >= 48")} END
  FROM illicit i LEFT JOIN pair_activity a ON a.receiver_account = i.receiver_account AND a.sender_account = i.sender_account
    AND a.period_start = i.wk AND a.payment_currency = i.payment_currency)
SELECT rule_name, transaction_pattern, failed_conditions, count(*)::BIGINT AS missed_payments
FROM reasons WHERE failed_conditions <> '' GROUP BY ALL"""

BROKEN_LINE_RECOVERY = f"""WITH lines AS (
  SELECT source_file, unnest(list_distinct(list_filter(string_split(date_raw, ';'), lambda l: l <> ''))) AS line FROM raw_payments
  WHERE contains(date_raw, ',') AND {" AND ".join(f"{c} IS NULL" for c in _RAW[1:])}),
fields AS (SELECT *, string_split(line, ',') AS f FROM lines)
SELECT source_file, line, len(f)::BIGINT AS field_count, len(f) = 12 AS recovered,
  {", ".join(f"CASE WHEN len(f) = 12 THEN nullif(f[{i}], '') END AS {c}" for i, c in enumerate(_RAW, 1))}
FROM fields"""

ALERT_PRIORITY_SCORE = _BASE.replace("WITH ", "WITH RECURSIVE ", 1).rstrip("\n") + f""",
{_LATEST},
alert_keys AS (SELECT row_number() OVER () AS n, rule_name, alerted_account, related_account, period_start, payment_currency FROM alerts),
paid AS (SELECT k.n, e.sender_account, e.amount_eur FROM alert_keys k JOIN eur e ON e.amount > 0
    AND k.alerted_account IS NOT DISTINCT FROM e.receiver_account AND k.payment_currency IS NOT DISTINCT FROM e.payment_currency
    AND k.period_start IS NOT DISTINCT FROM CAST(date_trunc('week', e.transaction_date) AS DATE)
    AND (k.rule_name = 'STRUCTURING' OR k.related_account IS NOT DISTINCT FROM e.sender_account)),
edge AS (SELECT DISTINCT k.alerted_account AS a, p.sender_account AS b FROM alert_keys k JOIN paid p USING (n)
  WHERE k.alerted_account <> p.sender_account),
edges AS (SELECT a, b FROM edge UNION SELECT b, a FROM edge),
reach AS (SELECT DISTINCT a, a AS b FROM edges UNION SELECT r.a, e.b FROM reach r JOIN edges e ON e.a = r.b),
sizes AS (SELECT a, count(*) AS network_size FROM reach GROUP BY a),
euros AS (SELECT n, coalesce(sum(amount_eur), 0)::DECIMAL(38,9) AS total_eur, count(*) FILTER (WHERE amount_eur IS NULL) AS missing FROM paid GROUP BY n),
weeks AS (SELECT alerted_account, greatest(count(DISTINCT period_start), 1) AS repeat_weeks FROM alerts GROUP BY alerted_account),
scored AS (SELECT k.* EXCLUDE (n), total_eur, missing::BIGINT AS unconverted_payments, repeat_weeks::BIGINT AS repeat_weeks,
    coalesce(network_size, 1)::BIGINT AS network_size,
    round(CASE rule_name WHEN 'STRUCTURING' THEN 12.62 ELSE 10.90 END::DOUBLE * (log10(1 + greatest(total_eur::DOUBLE, 0))
      + log10(repeat_weeks) + log10(coalesce(network_size, 1))), 6) AS priority_score
  FROM alert_keys k JOIN euros USING (n) JOIN weeks w ON w.alerted_account IS NOT DISTINCT FROM k.alerted_account
    LEFT JOIN sizes s ON s.a = k.alerted_account)
SELECT row_number() OVER (ORDER BY priority_score DESC, rule_name, alerted_account NULLS LAST, related_account NULLS LAST,
  period_start NULLS LAST, payment_currency NULLS LAST)::BIGINT AS queue_position, * FROM scored"""
