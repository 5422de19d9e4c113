"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state.

Each constant computes, over the tables registered as views under their own
names, what the query of the same name returns.  The SQL restates every
parsing policy independently of the Spark code (DuckDB's JSON functions,
not Spark's VARIANT), so comparing the two checks both.
"""

from __future__ import annotations

# ---------------------------------------------------------------- shared fragments

# One row per log position; copies are identical.
_RECORDS = """records AS (SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp" FROM txn_log)"""

# Payload text with bare NaN / Infinity literals quoted behind a NUL marker.
_PAYLOADS = r"""payloads AS (
  SELECT *, CASE WHEN fixed = s AND json_valid(s) THEN s WHEN json_valid(fixed) THEN fixed END AS js
  FROM (SELECT *, decode(value) AS s,
               regexp_replace(decode(value), '([:\[,]\s*)(-?Infinity|NaN)(\s*[,\]}])', '\1"\\u0000\2"\3', 'g') AS fixed
        FROM records)),
typed AS (
  SELECT *, coalesce(json_valid(js) AND json_type(js) = 'OBJECT', false) AS is_obj,
         json_type(js, '$.account') AS acc_t, json_type(js, '$.amount') AS amt_t,
         json_type(js, '$.type') AS type_t, json_type(js, '$.transaction_id') AS tid_t,
         TRY_CAST(json_extract_string(js, '$.account') AS INTEGER) AS acc_i
  FROM payloads)"""

_INT = "('BIGINT', 'UBIGINT')"
_NUM = "('BIGINT', 'UBIGINT', 'DOUBLE')"

_ACCOUNT_AMOUNT = f"""account_amount AS (
  SELECT "partition", "offset", "timestamp" AS ts, acc_i AS account,
         CAST(json_extract(js, '$.amount') AS DOUBLE) AS amount
  FROM typed
  WHERE is_obj AND acc_t IN {_INT} AND acc_i IS NOT NULL AND amt_t IN {_NUM})"""

_ACTIVITY = f"""activity AS (
  SELECT "partition", "offset", "timestamp" AS ts, acc_i AS account,
         abs(CASE WHEN amt_t IS NULL THEN 0.0
                  WHEN amt_t IN {_NUM} THEN CAST(json_extract(js, '$.amount') AS DOUBLE)
                  ELSE TRY_CAST(json_extract_string(js, '$.amount') AS DOUBLE) END) AS activity
  FROM typed
  WHERE is_obj AND (acc_t IS NULL OR acc_t = 'NULL' OR (acc_t IN {_INT} AND acc_i IS NOT NULL))
    AND (amt_t IS NULL OR amt_t IN {_NUM}
         OR (amt_t = 'VARCHAR' AND regexp_full_match(json_extract_string(js, '$.amount'),
                                                     '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'))))"""

_ACCEPTED = f"""judged AS (
  SELECT *, is_obj AND (acc_t IS NULL OR acc_t = 'NULL' OR (acc_t IN {_INT} AND acc_i IS NOT NULL))
            AND (amt_t IS NULL OR amt_t IN {_NUM}) AS accepted
  FROM typed),
accepted AS (
  SELECT "partition", "offset", "timestamp" AS ts, acc_i AS account,
         CASE WHEN amt_t IS NULL THEN 0.0 ELSE CAST(json_extract(js, '$.amount') AS DOUBLE) END AS amount,
         CASE WHEN type_t IS NULL OR type_t = 'NULL' THEN 'unknown' ELSE json_extract_string(js, '$.type') END AS type,
         CASE WHEN tid_t IS NULL THEN 'N/A' ELSE json_extract_string(js, '$.transaction_id') END AS transaction_id
  FROM judged WHERE accepted)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


def _cents_sum(col: str) -> str:
    return f"CAST(sum(CAST(round({col} * 100) AS BIGINT)) AS DOUBLE) / 100"


def _late(size_ms: int) -> str:
    """Every record with its window end and late flag for windows of ``size_ms``."""
    return f"""late AS (
  SELECT "partition", "offset", ms - ms % {size_ms} + {size_ms} AS window_end,
         coalesce(ms - ms % {size_ms} + {size_ms} <= max(ms) OVER (
             PARTITION BY topic, "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           false) AS late
  FROM (SELECT topic, "partition", "offset", epoch_ms("timestamp") AS ms FROM records))"""


# ---------------------------------------------------------------- the transaction topic

TOPIC_SCAN = _with(_RECORDS) + """
SELECT "partition", "offset", "timestamp" AS ts, decode(key) AS key, decode(value) AS value
FROM records WHERE topic = 'transactions'"""

RESUME_SCAN = _with(_RECORDS, """positions AS (
  SELECT "partition", arg_max(committed, (ts, committed)) AS position FROM group_commits
  WHERE consumer_group = 'stats-reporter' AND topic = 'transactions' GROUP BY "partition")""") + """
SELECT r."partition", r."offset", r."timestamp" AS ts, decode(r.key) AS key, decode(r.value) AS value
FROM records r LEFT JOIN positions p USING ("partition")
WHERE r.topic = 'transactions' AND (p.position IS NULL OR r."offset" >= p.position)"""

PARSE_ACCOUNT_AMOUNT = _with(_RECORDS, _PAYLOADS, _ACCOUNT_AMOUNT) + """
SELECT "partition", "offset", ts, CAST(account AS VARCHAR) AS key, account, amount FROM account_amount"""

PARSE_ACTIVITY = _with(_RECORDS, _PAYLOADS, _ACTIVITY) + """
SELECT "partition", "offset", ts, account, activity FROM activity"""

PARSE_TRANSACTIONS_ACCEPTED = _with(_RECORDS, _PAYLOADS, _ACCEPTED) + """
SELECT "partition", "offset", ts, account, amount, type, transaction_id, true AS accepted FROM accepted"""

TRANSACTION_TOTALS = _with(_RECORDS, _PAYLOADS, _ACCEPTED) + f"""
SELECT count(*) AS total, coalesce({_cents_sum('amount')}, 0.0) AS total_amount,
       count(*) FILTER (WHERE amount > 0) AS deposits, count(*) FILTER (WHERE NOT amount > 0) AS withdrawals
FROM accepted"""

COUNT_BY_TYPE = _with(_RECORDS, _PAYLOADS, _ACCEPTED) + """
SELECT type, count(*) AS records FROM accepted GROUP BY type"""

COUNT_BY_ACCOUNT = _with(_RECORDS, _PAYLOADS, _ACCEPTED) + """
SELECT account, count(*) AS records FROM accepted GROUP BY account"""

ACTIVE_ACCOUNTS = _with(_RECORDS, _PAYLOADS, _ACCEPTED) + """
SELECT count(*) AS accounts FROM (SELECT DISTINCT account FROM accepted)"""

LARGE_TRANSACTIONS = _with(_RECORDS, _PAYLOADS, _ACCEPTED) + """
SELECT "partition", "offset", ts, account, amount, type FROM accepted WHERE abs(amount) > 5000.0"""

DEAD_LETTER_POSITIONS = _with(_RECORDS, _PAYLOADS, _ACCEPTED) + """
SELECT "partition", "offset", "timestamp" AS ts, decode(key) AS key, decode(value) AS value
FROM judged WHERE NOT accepted"""

ACCOUNT_BALANCES = _with(_RECORDS, _PAYLOADS, _ACCOUNT_AMOUNT) + f"""
SELECT account, {_cents_sum('amount')} AS balance, count(*) AS records FROM account_amount GROUP BY account"""

WINDOWED_BALANCE = _with(_RECORDS, _PAYLOADS, _ACCOUNT_AMOUNT) + f"""
SELECT account, ws AS window_start, ws + 10000 AS window_end, {_cents_sum('amount')} AS balance, count(*) AS records
FROM (SELECT *, epoch_ms(ts) - epoch_ms(ts) % 10000 AS ws FROM account_amount) GROUP BY account, ws"""

WINDOWED_ACTIVITY = _with(_RECORDS, _PAYLOADS, _ACTIVITY) + f"""
SELECT account, ws AS window_start, ws + 60000 AS window_end, {_cents_sum('activity')} AS total_activity,
       count(*) AS records
FROM (SELECT *, epoch_ms(ts) - epoch_ms(ts) % 60000 AS ws FROM activity) GROUP BY account, ws"""

HIGH_ACTIVITY_ALERTS = f"""SELECT account, window_start, window_end, total_activity
FROM ({WINDOWED_ACTIVITY}) WHERE total_activity > 5000.0"""

CLOSED_WINDOWS = f"""SELECT * FROM ({WINDOWED_ACTIVITY})
WHERE window_end <= (SELECT max(epoch_ms("timestamp")) FROM txn_log)"""

LATE_RECORDS = _with(_RECORDS, _late(10_000)) + """
SELECT "partition", "offset", window_end, late FROM late"""

LATE_AWARE_BALANCES = _with(_RECORDS, _PAYLOADS, _ACCOUNT_AMOUNT, _late(10_000)) + f"""
SELECT account, ws AS window_start, ws + 10000 AS window_end, {_cents_sum('amount')} AS balance, count(*) AS records
FROM (SELECT a.*, epoch_ms(a.ts) - epoch_ms(a.ts) % 10000 AS ws
      FROM account_amount a JOIN late l USING ("partition", "offset") WHERE NOT l.late)
GROUP BY account, ws"""

ACTIVITY_ALERT_JOB = _with(_RECORDS, _PAYLOADS, _ACTIVITY, _late(60_000)) + f"""
SELECT account, window_start, window_start + 60000 AS window_end, total_activity, 5000.0 AS threshold,
       'HIGH_ACTIVITY' AS alert_type,
       printf('Account %s has $%.2f activity in 1 minute (threshold: $5000.0)',
              coalesce(CAST(account AS VARCHAR), 'None'), total_activity) AS message
FROM (SELECT account, ws AS window_start, {_cents_sum('activity')} AS total_activity
      FROM (SELECT a.*, epoch_ms(a.ts) - epoch_ms(a.ts) % 60000 AS ws
            FROM activity a JOIN late l USING ("partition", "offset") WHERE NOT l.late)
      GROUP BY account, ws)
WHERE total_activity > 5000.0
  AND window_start + 60000 <= (SELECT max(epoch_ms("timestamp")) FROM txn_log)"""

PARTITION_DISTRIBUTION = _with(_RECORDS) + """
SELECT topic, "partition", count(*) AS records, count(DISTINCT key) AS keys, min("offset") AS min_offset,
       max("offset") AS max_offset, count(*) / sum(count(*)) OVER (PARTITION BY topic) AS share
FROM records GROUP BY topic, "partition" """

NUMBER_RECORDS = _with(_RECORDS) + """
SELECT "partition", "offset", row_number() OVER (ORDER BY "timestamp", "partition", "offset") AS n FROM records"""

DEDUPE_REDELIVERY = """SELECT topic, "partition", "offset", count(*) AS copies FROM txn_log
GROUP BY topic, "partition", "offset" """

PRODUCER_RETRY_COPIES = _with(_RECORDS) + """
SELECT "partition", "offset", first_offset, ts FROM (
  SELECT "partition", "offset", "timestamp" AS ts,
         min("offset") OVER (PARTITION BY topic, "partition", key, value) AS first_offset FROM records)
WHERE "offset" > first_offset"""

# ---------------------------------------------------------------- ledger and changes

TABLE_SCAN = "SELECT id, account, amount, ts FROM ledger"

CDC_SNAPSHOT = "SELECT id, account, amount, ts, 'r' AS __op, 'false' AS __deleted FROM ledger"

_CHANGE_EVENTS = """events AS (
  SELECT coalesce(CAST(json_extract(v, '$.after.id') AS BIGINT), CAST(json_extract(v, '$.before.id') AS BIGINT))
           AS id,
         json_extract_string(v, '$.op') AS op, CAST(json_extract(v, '$.source.lsn') AS BIGINT) AS lsn,
         CAST(json_extract(v, '$.source.ts_ms') AS BIGINT) AS source_ts_ms,
         TRY_CAST(json_extract(v, '$.after.account') AS INTEGER) AS account,
         TRY_CAST(json_extract(v, '$.after.amount') AS DOUBLE) AS amount,
         make_timestamp(TRY_CAST(json_extract(v, '$.after.ts') AS BIGINT)) AS ts
  FROM (SELECT decode(value) AS v FROM ledger_changes
        WHERE topic = 'corebank.public.transactions' AND value IS NOT NULL))"""

CDC_CURRENT_STATE = _with(_CHANGE_EVENTS) + """
, latest AS (SELECT id, arg_max(op, lsn) AS op, arg_max(account, lsn) AS account, arg_max(amount, lsn) AS amount,
                    arg_max(ts, lsn) AS ts FROM events GROUP BY id)
SELECT id, account, amount, CAST(ts AS TIMESTAMP) AS ts FROM latest WHERE op <> 'd'
UNION ALL
SELECT id, account, amount, ts FROM ledger WHERE id NOT IN (SELECT id FROM events)"""

LIMITS_CURRENT_STATE = """WITH ev AS (
  SELECT coalesce(CAST(json_extract(v, '$.after.id') AS BIGINT), CAST(json_extract(v, '$.before.id') AS BIGINT))
           AS id,
         json_extract_string(v, '$.op') AS op, CAST(json_extract(v, '$.source.lsn') AS BIGINT) AS lsn,
         CAST(json_extract(v, '$.after.account') AS BIGINT) AS account,
         CAST(json_extract(v, '$.after.daily_limit') AS DOUBLE) AS daily_limit,
         make_timestamp(CAST(json_extract(v, '$.after.updated_at') AS BIGINT)) AS updated_at
  FROM (SELECT decode(value) AS v FROM ledger_changes
        WHERE topic = 'corebank.public.account_limits' AND value IS NOT NULL))
SELECT id, account, daily_limit, updated_at FROM (
  SELECT id, arg_max(op, lsn) AS op, arg_max(account, lsn) AS account, arg_max(daily_limit, lsn) AS daily_limit,
         arg_max(updated_at, lsn) AS updated_at FROM ev GROUP BY id)
WHERE op <> 'd'"""

CDC_REPLAY_COPIES = """SELECT topic, "partition", "offset", first_offset FROM (
  SELECT topic, "partition", "offset",
         min("offset") OVER (PARTITION BY topic, "partition", key, value) AS first_offset
  FROM ledger_changes WHERE value IS NOT NULL)
WHERE "offset" > first_offset"""

# ---------------------------------------------------------------- positions and checks

CONSUMER_LAG = """WITH ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM txn_log
                  GROUP BY topic, "partition"),
latest AS (SELECT consumer_group, topic, "partition", arg_max(committed, (ts, committed)) AS committed
           FROM group_commits GROUP BY consumer_group, topic, "partition")
SELECT consumer_group, topic, "partition", end_offset, committed, end_offset - committed AS lag
FROM latest JOIN ends USING (topic, "partition")"""

MATCH_REPLIES = """SELECT q.request_id, q.account, q.channel, q.sent_at, min(p.replied_at) AS replied_at,
       arg_min(p.decision, (p.replied_at, p.decision)) AS decision,
       epoch_ms(min(p.replied_at)) - epoch_ms(q.sent_at) AS latency_ms
FROM check_requests q LEFT JOIN check_replies p
  ON p.request_id = q.request_id AND p.replied_at >= q.sent_at
 AND epoch_ms(p.replied_at) <= epoch_ms(q.sent_at) + 30000
GROUP BY q.request_id, q.account, q.channel, q.sent_at"""

REPLY_OUTCOMES = f"""SELECT channel, count(*) AS requests, count(*) FILTER (WHERE decision = 'approve') AS approved,
       count(*) FILTER (WHERE decision = 'review') AS reviewed,
       count(*) FILTER (WHERE decision = 'decline') AS declined,
       count(*) FILTER (WHERE replied_at IS NULL) AS unanswered
FROM ({MATCH_REPLIES}) GROUP BY channel"""

ENRICH_TRANSACTIONS = _with(_RECORDS, _PAYLOADS, _ACCEPTED) + """
SELECT t."partition", t."offset", t.account, t.amount, t.type, a.holder, a.branch, a.currency, a.status
FROM accepted t LEFT JOIN accounts a ON a.account = t.account"""

# ---------------------------------------------------------------- ordered queries

_ORDER = 'ORDER BY ts, "partition", "offset"'

RUNNING_BALANCE = _with(_RECORDS, _PAYLOADS, _ACCOUNT_AMOUNT) + f"""
SELECT "partition", "offset", account, amount,
       CAST(sum(CAST(round(amount * 100) AS BIGINT)) OVER (PARTITION BY account {_ORDER}
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) / 100 AS balance
FROM account_amount"""

BALANCE_CHANGELOG = _with(_RECORDS, _PAYLOADS, _ACCOUNT_AMOUNT) + f"""
SELECT "partition", "offset", account, ws AS window_start,
       CAST(sum(CAST(round(amount * 100) AS BIGINT)) OVER (PARTITION BY account, ws {_ORDER}
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) / 100 AS balance
FROM (SELECT *, epoch_ms(ts) - epoch_ms(ts) % 10000 AS ws FROM account_amount)"""

COUNT_WINDOW_STATS = _with(_RECORDS, _PAYLOADS, _ACCOUNT_AMOUNT) + f"""
SELECT account, run, min(ts) AS first_ts, max(ts) AS last_ts, {_cents_sum('amount')} AS total
FROM (SELECT *, (row_number() OVER (PARTITION BY account {_ORDER}) - 1) // 5 AS run FROM account_amount)
GROUP BY account, run HAVING count(*) = 5"""

SESSION_STATS = _with(_RECORDS, _PAYLOADS, _ACCOUNT_AMOUNT) + f"""
SELECT account, min(ts) AS session_start, max(ts) + INTERVAL 30 SECOND AS session_end, count(*) AS records,
       {_cents_sum('amount')} AS total
FROM (SELECT *, sum(start) OVER (PARTITION BY account {_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                AS session
      FROM (SELECT *, CASE WHEN epoch_ms(ts) - epoch_ms(lag(ts) OVER (PARTITION BY account {_ORDER})) <= 30000
                           THEN 0 ELSE 1 END AS start
            FROM account_amount))
GROUP BY account, session"""

SLIDING_STATS = _with(_RECORDS, _PAYLOADS, _ACCOUNT_AMOUNT) + f"""
SELECT account, window_start, window_start + 300000 AS window_end, count(*) AS records,
       {_cents_sum('amount')} AS total, {_cents_sum('amount')} / count(*) AS average
FROM (SELECT *, unnest(generate_series(epoch_ms(ts) - epoch_ms(ts) % 60000 - 240000,
                                       epoch_ms(ts) - epoch_ms(ts) % 60000, 60000)) AS window_start
      FROM account_amount)
GROUP BY account, window_start"""

_NUMBERED = f"""numbered AS (SELECT *, row_number() OVER ({_ORDER}) AS n FROM accepted),
firsts AS (SELECT account, min(n) AS first_n FROM numbered GROUP BY account),
flagged AS (SELECT nb.*, CASE WHEN nb.n = f.first_n THEN 1 ELSE 0 END AS is_first
            FROM numbered nb JOIN firsts f ON nb.account IS NOT DISTINCT FROM f.account)"""

STATS_EVERY_N = _with(_RECORDS, _PAYLOADS, _ACCEPTED, _NUMBERED) + """
SELECT k, CAST(c AS DOUBLE) / 100 AS total_amount, deposits, withdrawals, active_accounts FROM (
  SELECT n AS k,
         sum(CAST(round(amount * 100) AS BIGINT)) OVER w AS c,
         sum(CASE WHEN amount > 0 THEN 1 ELSE 0 END) OVER w AS deposits,
         sum(CASE WHEN amount > 0 THEN 0 ELSE 1 END) OVER w AS withdrawals,
         sum(is_first) OVER w AS active_accounts
  FROM flagged WINDOW w AS (ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
WHERE k % 10 = 0"""

FIRST_N_STATS = _with(_RECORDS, _PAYLOADS, _ACCEPTED, _NUMBERED) + f"""
SELECT count(*) AS total, coalesce({_cents_sum('amount')}, 0.0) AS total_amount,
       count(*) FILTER (WHERE amount > 0) AS deposits, count(*) FILTER (WHERE NOT amount > 0) AS withdrawals,
       count(DISTINCT account) + max(CASE WHEN account IS NULL THEN 1 ELSE 0 END) AS active_accounts
FROM numbered WHERE n <= 1000"""

LATENESS_PROFILE = _with(_RECORDS) + """
, marked AS (
  SELECT "partition", ms, to_timestamp((ms // 3600000) * 3600) AS hour,
         max(ms) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM (SELECT *, epoch_ms("timestamp") AS ms FROM records))
SELECT "partition", hour, count(*) AS records,
       count(*) FILTER (WHERE prev_max - ms > 0) AS out_of_order,
       count(*) FILTER (WHERE ms - ms % 10000 + 10000 <= prev_max) AS late_10s,
       count(*) FILTER (WHERE ms - ms % 60000 + 60000 <= prev_max) AS late_60s,
       coalesce(max(prev_max - ms) FILTER (WHERE prev_max - ms > 0), 0) AS max_delay_ms
FROM marked GROUP BY "partition", hour"""

CDC_AUDIT = _with(_CHANGE_EVENTS) + """
, ev AS (SELECT DISTINCT id, lsn, op, account, amount, source_ts_ms FROM events)
SELECT e.id, e.lsn, e.op, e.account, e.amount,
       CASE WHEN lag(e.lsn) OVER w IS NULL THEN l.account ELSE lag(e.account) OVER w END AS prev_account,
       CASE WHEN lag(e.lsn) OVER w IS NULL THEN l.amount ELSE lag(e.amount) OVER w END AS prev_amount,
       make_timestamptz(e.source_ts_ms * 1000) AS changed_at,
       lead(e.source_ts_ms) OVER w - e.source_ts_ms AS held_ms
FROM ev e LEFT JOIN ledger l ON l.id = e.id
WINDOW w AS (PARTITION BY e.id ORDER BY e.lsn)"""


# ---------------------------------------------------------------- metrics

# Dashboard grid: 15 s steps over the last two hours of the day of the latest sample.
_GRID = """grid AS (
  SELECT unnest(generate_series(day_end - INTERVAL 2 HOUR + INTERVAL 15 SECOND, day_end, INTERVAL 15 SECOND)) AS step
  FROM (SELECT date_trunc('day', max(ts) AT TIME ZONE 'UTC') + INTERVAL 1 DAY AS day_end FROM metric_samples))"""

_SERIES = """series AS (
  SELECT DISTINCT metric, labels_id, metric || '{' || labels_id || '}' AS series_id,
         json_extract_string(labels, '$.topic') AS topic, json_extract_string(labels, '$.consumer_group') AS grp,
         ts AT TIME ZONE 'UTC' AS ts, value
  FROM (SELECT metric, ts, value, labels,
               array_to_string(list_transform(list_sort(json_keys(labels)),
                                lambda k: k || '="' || json_extract_string(labels, '$."' || k || '"') || '"'), ',')
                 AS labels_id
        FROM metric_samples))"""


def _gauge(metric: str) -> str:
    return f"""gauge AS (
  SELECT series_id, any_value(topic) AS topic, any_value(grp) AS grp, step, arg_max(value, ts) AS value
  FROM series JOIN grid ON ts <= step AND ts > step - INTERVAL 5 MINUTE
  WHERE metric = '{metric}'
  GROUP BY series_id, step
  HAVING NOT isnan(arg_max(value, ts)))"""


def _rates(metrics: str, range_s: int) -> str:
    return f"""paired AS (
  SELECT *, lag(ts) OVER w AS prev_ts, lag(value) OVER w AS prev_value
  FROM series WHERE metric IN ({metrics}) AND isfinite(value) WINDOW w AS (PARTITION BY series_id ORDER BY ts)),
win AS (
  SELECT p.metric, p.series_id, p.labels_id, any_value(p.topic) AS topic, g.step, count(*) AS n,
         epoch_ms(g.step) AS t_ms, min(epoch_ms(p.ts)) AS first_ms, max(epoch_ms(p.ts)) AS last_ms,
         arg_min(p.value, p.ts) AS v_first,
         coalesce(sum(CASE WHEN p.prev_ts > g.step - INTERVAL {range_s} SECOND
                           THEN CASE WHEN p.value >= p.prev_value THEN p.value - p.prev_value ELSE p.value END END),
                  0) AS delta
  FROM paired p JOIN grid g ON p.ts <= g.step AND p.ts > g.step - INTERVAL {range_s} SECOND
  GROUP BY p.metric, p.series_id, p.labels_id, g.step HAVING count(*) >= 2),
shaped AS (
  SELECT *, CAST(last_ms - first_ms AS DOUBLE) / 1000 AS span, CAST(last_ms - first_ms AS DOUBLE) / 1000 / (n - 1)
           AS avg_gap,
         CAST(first_ms - (t_ms - {range_s * 1000}) AS DOUBLE) / 1000 AS head0,
         CAST(t_ms - last_ms AS DOUBLE) / 1000 AS tail0 FROM win),
rates AS (
  SELECT metric, series_id, labels_id, topic, step,
         delta * (span + head + tail) / span / {range_s} AS rate
  FROM (SELECT *, CASE WHEN delta > 0 AND v_first >= 0 THEN least(head1, span * v_first / delta) ELSE head1 END AS head
        FROM (SELECT *, CASE WHEN head0 >= 1.1 * avg_gap THEN avg_gap / 2 ELSE head0 END AS head1,
                        CASE WHEN tail0 >= 1.1 * avg_gap THEN avg_gap / 2 ELSE tail0 END AS tail
              FROM shaped)))"""


_MESSAGES = "'kafka_server_brokertopicmetrics_messagesin_total'"

GAUGE_AT = _with(_GRID, _SERIES, _gauge("kafka_consumer_lag_sum")) + """
SELECT series_id, step, value FROM gauge"""

TOTAL_LAG = _with(_GRID, _SERIES, _gauge("kafka_consumer_lag_sum")) + """
SELECT step, sum(value) AS lag, count(*) AS series FROM gauge GROUP BY step"""

LAG_BY_GROUP = _with(_GRID, _SERIES, _gauge("kafka_consumer_lag_sum")) + """
SELECT grp AS consumer_group, step, sum(value) AS lag FROM gauge GROUP BY 1, step"""

SERIES_COUNT = _with(_GRID, _SERIES, _gauge("kafka_consumer_lag_sum")) + """
SELECT step, CAST(NULL AS VARCHAR) AS label_value, count(*) AS series FROM gauge GROUP BY step"""

BROKER_HEALTH = _with(_GRID, _SERIES, _gauge("kafka_server_kafkaserver_brokerstate")) + """
SELECT series_id, step, value AS state,
       CASE value WHEN 3 THEN 'healthy' WHEN 2 THEN 'warning' WHEN 0 THEN 'critical' ELSE 'unknown' END AS health
FROM gauge"""

BROKER_DOWN_ALERTS = _with(_GRID, _SERIES, _gauge("kafka_server_kafkaserver_brokerstate")) + """
SELECT series_id, step FROM gauge WHERE value = 0"""

COUNTER_RATE = _with(_GRID, _SERIES, _rates(_MESSAGES, 60)) + """
SELECT series_id, step, rate FROM rates"""

RATE_BY_TOPIC = _with(_GRID, _SERIES, _rates(_MESSAGES, 60)) + """
SELECT topic, step, sum(rate) AS rate FROM rates GROUP BY 1, step"""

TOTAL_RATE = _with(_GRID, _SERIES, _rates(_MESSAGES, 300)) + """
SELECT step, sum(rate) AS rate FROM rates GROUP BY step"""

BYTE_RATES = _with(_GRID, _SERIES, _rates("'kafka_server_brokertopicmetrics_bytesin_total', "
                                          "'kafka_server_brokertopicmetrics_bytesout_total'", 60)) + """
SELECT labels_id, step,
       max(rate) FILTER (WHERE metric = 'kafka_server_brokertopicmetrics_bytesin_total') AS bytes_in,
       max(rate) FILTER (WHERE metric = 'kafka_server_brokertopicmetrics_bytesout_total') AS bytes_out
FROM rates GROUP BY labels_id, step"""

# ---------------------------------------------------------------- the log's own counters

_DAY = """day AS (SELECT date_trunc('day', min("timestamp") AT TIME ZONE 'UTC') AS day_start FROM txn_log)"""

TOPIC_COUNTERS = _with(_RECORDS, _DAY) + """
, ticks AS (SELECT unnest(generate_series(day_start + INTERVAL 10 SECOND, day_start + INTERVAL 1 DAY,
                                          INTERVAL 10 SECOND)) AS tick FROM day),
parts AS (SELECT DISTINCT topic, "partition" FROM records)
SELECT p.topic, p."partition", t.tick,
       (SELECT count(*) FROM records r WHERE r.topic = p.topic AND r."partition" = p."partition"
          AND r."timestamp" AT TIME ZONE 'UTC' < t.tick) AS messages,
       (SELECT coalesce(sum(coalesce(octet_length(r.key), 0) + coalesce(octet_length(r.value), 0)), 0) FROM records r
        WHERE r.topic = p.topic AND r."partition" = p."partition" AND r."timestamp" AT TIME ZONE 'UTC' < t.tick) AS bytes
FROM parts p, ticks t"""

CONSUMER_LAG_TIMELINE = _with(_DAY) + """
, ticks AS (SELECT unnest(generate_series(day_start + INTERVAL 1 MINUTE, day_start + INTERVAL 1 DAY,
                                          INTERVAL 1 MINUTE)) AS tick FROM day),
ends AS (SELECT "partition", tick, max("offset") + 1 AS end_offset
         FROM txn_log JOIN ticks ON "timestamp" AT TIME ZONE 'UTC' <= tick WHERE topic = 'transactions'
         GROUP BY "partition", tick),
positions AS (SELECT consumer_group, "partition", tick, arg_max(committed, (ts, committed)) AS committed
              FROM group_commits JOIN ticks ON ts AT TIME ZONE 'UTC' <= tick WHERE topic = 'transactions'
              GROUP BY consumer_group, "partition", tick)
SELECT consumer_group, "partition", tick, end_offset, committed, end_offset - committed AS lag
FROM positions JOIN ends USING ("partition", tick)"""

# ---------------------------------------------------------------- flat change views

_FLAT = """flat AS (
  SELECT "partition", "offset", json_extract_string(v, '$.op') AS op,
         CAST(json_extract(v, '$.source.ts_ms') AS BIGINT) AS source_ts_ms,
         CAST(json_extract(v, img || '.id') AS BIGINT) AS id,
         TRY_CAST(json_extract(v, img || '.account') AS INTEGER) AS account,
         TRY_CAST(json_extract(v, img || '.amount') AS DOUBLE) AS amount,
         make_timestamp(TRY_CAST(json_extract(v, img || '.ts') AS BIGINT)) AS ts
  FROM (SELECT "partition", "offset", decode(value) AS v,
               CASE WHEN json_extract_string(decode(value), '$.op') = 'd' THEN '$.before' ELSE '$.after' END AS img
        FROM ledger_changes WHERE topic = 'corebank.public.transactions' AND value IS NOT NULL))"""

CDC_UNWRAP = _with(_FLAT) + """
SELECT "partition", "offset", id, account, amount, ts, op AS __op, source_ts_ms AS __source_ts_ms
FROM flat WHERE op IN ('c', 'u')"""

CDC_REWRITE_DELETES = _with(_FLAT) + """
SELECT "partition", "offset", id, account, amount, ts, op AS __op, source_ts_ms AS __source_ts_ms,
       CASE WHEN op = 'd' THEN 'true' ELSE 'false' END AS __deleted
FROM flat"""

CDC_TOMBSTONES = """WITH marks AS (
  SELECT topic, "partition", "offset", value IS NULL AS tomb,
         coalesce(CAST(json_extract(decode(key), '$.id') AS BIGINT),
                  CAST(json_extract(decode(value), '$.before.id') AS BIGINT)) AS id,
         coalesce(json_extract_string(decode(value), '$.op') = 'd', false) AS del
  FROM ledger_changes)
SELECT t.topic, t."partition", t."offset", t.id,
       (SELECT max(d."offset") FROM marks d WHERE d.del AND d.topic = t.topic AND d."partition" = t."partition"
          AND d.id = t.id AND d."offset" < t."offset") AS delete_offset
FROM marks t WHERE t.tomb"""

CDC_ROUTE = """SELECT topic AS source_topic, "partition", "offset", tbl AS "table", 'corebank.' || tbl AS topic
FROM (SELECT *, CASE WHEN value IS NULL THEN regexp_extract(topic, '^[^.]*\\.(.*)$', 1)
                     ELSE json_extract_string(decode(value), '$.source.schema') || '.'
                          || json_extract_string(decode(value), '$.source.table') END AS tbl
      FROM ledger_changes)
WHERE tbl = 'public.transactions'"""


# ---------------------------------------------------------------- derived panels, jobs and reports

TOP_TOPICS = _with(_GRID, _SERIES, _rates(_MESSAGES, 60)) + """
, by_topic AS (SELECT topic, step, sum(rate) AS rate FROM rates GROUP BY topic, step)
SELECT step, rank, topic, rate FROM (
  SELECT *, row_number() OVER (PARTITION BY step ORDER BY round(rate, 6) DESC, topic ASC NULLS LAST) AS rank
  FROM by_topic)
WHERE rank <= 5"""

THRESHOLD_BANDS = _with(_GRID, _SERIES, _gauge("kafka_consumer_lag_sum"), _rates(_MESSAGES, 300)) + """
SELECT 'throughput' AS panel, step, sum(rate) AS value,
       CASE WHEN sum(rate) >= 5000 THEN 'red' WHEN sum(rate) >= 1000 THEN 'yellow' ELSE 'green' END AS band
FROM rates GROUP BY step
UNION ALL
SELECT 'lag', step, sum(value), CASE WHEN sum(value) >= 1000 THEN 'red' WHEN sum(value) >= 100 THEN 'yellow'
                                     ELSE 'green' END
FROM gauge GROUP BY step"""

THROUGHPUT_HEALTH = _with(_GRID, _SERIES, _rates(_MESSAGES, 60)) + """
SELECT series_id, step, rate,
       CASE WHEN rate = 0 THEN 'critical'
            WHEN lag(step) OVER w = step - INTERVAL 15 SECOND AND rate < 0.5 * lag(rate) OVER w THEN 'warning'
            ELSE 'ok' END AS health
FROM rates WINDOW w AS (PARTITION BY series_id ORDER BY step)"""

SUSTAINED_LAG_ALERTS = _with(_GRID, _SERIES, _gauge("kafka_consumer_lag_sum")) + """
, total AS (SELECT step, sum(value) AS lag FROM gauge GROUP BY step),
breach AS (SELECT step, lag, (epoch_ms(step) // 15000) - row_number() OVER (ORDER BY step) AS island
           FROM total WHERE lag > 1000),
runs AS (SELECT *, min(step) OVER (PARTITION BY island) AS pending_since FROM breach)
SELECT step, lag, pending_since FROM runs WHERE step - pending_since >= INTERVAL 5 MINUTE"""

MONITORING_ALERT_JOB = f"""SELECT 'high_consumer_lag' AS rule, step, CAST(NULL AS VARCHAR) AS series, lag AS value
FROM ({SUSTAINED_LAG_ALERTS})
UNION ALL
SELECT 'broker_down', step, series_id, 0.0 FROM ({BROKER_DOWN_ALERTS})"""

REPLICA_SYNC_JOB = CDC_CURRENT_STATE

CONSUMER_STATS_JOB = _with(_RECORDS.replace("FROM txn_log", """FROM txn_log t LEFT JOIN (
    SELECT "partition" AS p, arg_max(committed, (ts, committed)) AS position FROM group_commits
    WHERE consumer_group = 'stats-reporter' AND topic = 'transactions' GROUP BY "partition") c ON c.p = t."partition"
  WHERE t.topic = 'transactions' AND (c.position IS NULL OR t."offset" >= c.position)"""), _PAYLOADS, _ACCEPTED) + f"""
SELECT count(*) AS total, coalesce({_cents_sum('amount')}, 0.0) AS total_amount,
       count(*) FILTER (WHERE amount > 0) AS deposits, count(*) FILTER (WHERE NOT amount > 0) AS withdrawals,
       count(DISTINCT account) + coalesce(max(CASE WHEN account IS NULL THEN 1 ELSE 0 END), 0) AS active_accounts,
       (SELECT count(*) FROM judged WHERE NOT accepted) AS rejected
FROM accepted"""

DEAD_LETTERS = DEAD_LETTER_POSITIONS

DETECT_VERSION = """SELECT outbox_id,
       CASE WHEN json_exists(payload, '$.merchant') OR json_exists(payload, '$.location') THEN 2 ELSE 1 END AS version,
       schema_id AS declared,
       CASE WHEN schema_id IS NULL THEN NULL
            ELSE (CASE WHEN json_exists(payload, '$.merchant') OR json_exists(payload, '$.location') THEN 2 ELSE 1 END)
                 = schema_id END AS agrees
FROM contract_outbox WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'"""

ENRICHED_ALERTS = f"""SELECT a.account, a.window_start, a.total_activity, c.holder, c.branch, c.risk_tier, c.daily_limit,
       c.status
FROM ({ACTIVITY_ALERT_JOB}) a LEFT JOIN accounts c ON c.account = a.account"""

BALANCE_RECORDS = f"""SELECT account || '-' || window_start AS key,
       printf('{{"account":%d,"balance":%.2f,"window_start":%d,"window_end":%d}}', account, balance, window_start,
              window_end) AS value
FROM ({WINDOWED_BALANCE})"""

BALANCE_UPDATE_JOB = f"""SELECT account || '-' || window_start AS key, account, balance, window_start, window_end,
       printf('{{"account":%d,"balance":%.2f,"window_start":%d,"window_end":%d}}', account, balance, window_start,
              window_end) AS value
FROM ({LATE_AWARE_BALANCES})"""


# ---------------------------------------------------------------- data contracts

_JUDGED = """parsed AS (
  SELECT *, coalesce(json_valid(payload) AND starts_with(ltrim(payload), '{'), false) AS obj,
         schema_id IS NULL OR schema_id NOT IN (1, 2) AS unknown_schema, coalesce(schema_id = 1, false) AS v1
  FROM contract_outbox),
typed AS (
  SELECT *, json_type(payload, '$.id') AS id_t, json_type(payload, '$.account') AS account_t,
         json_type(payload, '$.amount') AS amount_t, json_type(payload, '$.timestamp') AS timestamp_t,
         json_type(payload, '$.type') AS type_t, json_type(payload, '$.description') AS description_t,
         json_type(payload, '$.merchant') AS merchant_t, json_type(payload, '$.location') AS location_t,
         json_extract_string(payload, '$.type') AS type_v
  FROM parsed WHERE obj),
coded AS (
  SELECT outbox_id, schema_id, list_sort(list_distinct(list_filter([
      CASE WHEN unknown_schema THEN 'no_schema' END,
      CASE WHEN coalesce(id_t, 'NULL') = 'NULL' THEN 'missing:id' END,
      CASE WHEN coalesce(account_t, 'NULL') = 'NULL' THEN 'missing:account' END,
      CASE WHEN coalesce(amount_t, 'NULL') = 'NULL' THEN 'missing:amount' END,
      CASE WHEN coalesce(timestamp_t, 'NULL') = 'NULL' THEN 'missing:timestamp' END,
      CASE WHEN coalesce(type_t, 'NULL') = 'NULL' THEN 'missing:type' END,
      CASE WHEN id_t NOT IN ('VARCHAR', 'NULL') THEN 'type:id' END,
      CASE WHEN type_t NOT IN ('VARCHAR', 'NULL') THEN 'type:type' END,
      CASE WHEN description_t NOT IN ('VARCHAR', 'NULL') THEN 'type:description' END,
      CASE WHEN NOT v1 AND merchant_t NOT IN ('VARCHAR', 'NULL') THEN 'type:merchant' END,
      CASE WHEN NOT v1 AND location_t NOT IN ('VARCHAR', 'NULL') THEN 'type:location' END,
      CASE WHEN account_t NOT IN ('BIGINT', 'UBIGINT', 'NULL') THEN 'type:account' END,
      CASE WHEN timestamp_t NOT IN ('BIGINT', 'UBIGINT', 'NULL') THEN 'type:timestamp' END,
      CASE WHEN amount_t NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL') THEN 'type:amount' END,
      CASE WHEN account_t IN ('BIGINT', 'UBIGINT')
                AND TRY_CAST(json_extract_string(payload, '$.account') AS INTEGER) IS NULL THEN 'range:account' END,
      CASE WHEN type_t = 'VARCHAR' AND NOT (type_v IN ('deposit', 'withdrawal', 'transfer', 'payment')
                OR (NOT v1 AND type_v = 'refund')) THEN 'symbol:type' END
    ], lambda c: c IS NOT NULL))) AS violations
  FROM typed
  UNION ALL
  SELECT outbox_id, schema_id, ['unparsable'] FROM parsed WHERE NOT obj),
valid AS (
  SELECT o.outbox_id, o.schema_id AS schema_version, json_extract_string(o.payload, '$.id') AS id,
         CAST(json_extract(o.payload, '$.account') AS INTEGER) AS account,
         CAST(json_extract(o.payload, '$.amount') AS DOUBLE) AS amount,
         CAST(json_extract(o.payload, '$.timestamp') AS BIGINT) AS "timestamp",
         json_extract_string(o.payload, '$.type') AS type,
         json_extract_string(o.payload, '$.description') AS description,
         CASE WHEN o.schema_id = 2 THEN json_extract_string(o.payload, '$.merchant') END AS merchant,
         CASE WHEN o.schema_id = 2 THEN json_extract_string(o.payload, '$.location') END AS location
  FROM contract_outbox o JOIN coded c USING (outbox_id) WHERE len(c.violations) = 0)"""

CONTRACT_VALIDATE = _with(_JUDGED) + """
SELECT outbox_id, schema_id, len(violations) = 0 AS valid, violations FROM coded"""

UPGRADE_RECORDS = _with(_JUDGED) + """
SELECT * FROM valid"""

DOWNGRADE_RECORDS = _with(_JUDGED) + """
SELECT outbox_id, schema_version, id, account, amount, "timestamp", type, description FROM valid
WHERE type IN ('deposit', 'withdrawal', 'transfer', 'payment')"""

COMPATIBILITY_AUDIT = _with(_JUDGED) + """
SELECT schema_version AS writer, reader,
       CASE WHEN type IN ('deposit', 'withdrawal', 'transfer', 'payment') OR (reader = 2 AND type = 'refund')
            THEN 'readable' ELSE 'unknown_symbol:type' END AS outcome,
       count(*) AS records
FROM valid, (SELECT unnest([1, 2]) AS reader)
GROUP BY ALL"""

SCHEMA_ROLLOUT = _with(_JUDGED) + """
SELECT p.producer, to_timestamp((epoch(p.produced_at)::BIGINT // 3600) * 3600) AS hour,
       CASE WHEN p.obj THEN CASE WHEN json_exists(p.payload, '$.merchant') OR json_exists(p.payload, '$.location')
                                 THEN 2 ELSE 1 END END AS version,
       count(*) AS records, count(*) FILTER (WHERE len(c.violations) > 0) AS invalid,
       count(*) FILTER (WHERE p.obj AND p.schema_id IS NOT NULL AND
                        (CASE WHEN json_exists(p.payload, '$.merchant') OR json_exists(p.payload, '$.location')
                              THEN 2 ELSE 1 END) <> p.schema_id) AS mismatched
FROM parsed p JOIN coded c USING (outbox_id)
GROUP BY ALL"""

CONTRACT_PUBLISH_JOB = UPGRADE_RECORDS

CONTRACT_CONSUME_JOB = _with(_JUDGED) + """
SELECT outbox_id, schema_version,
       printf('[%3d] ', row_number() OVER (ORDER BY "timestamp", outbox_id))
       || printf('Account: %4d | Amount: %10s | Type: %-12s | Description: %s', account, printf('$%+.2f', amount),
                 type, coalesce(description, 'None')) AS line
FROM valid"""


# ---------------------------------------------------------------- remaining transaction and change views

PARSE_TRANSACTIONS = _with(_RECORDS, _PAYLOADS, _ACCEPTED) + """
SELECT j."partition", j."offset", j."timestamp" AS ts, a.account, a.amount, a.type, a.transaction_id, j.accepted
FROM judged j LEFT JOIN accepted a USING ("partition", "offset")"""

CONTRACT_RECORDS = _with(_RECORDS, _PAYLOADS, _ACCEPTED) + """
SELECT "partition", "offset", 'TXN-' || epoch_ms(ts) AS id, account, amount, epoch_ms(ts) AS "timestamp", type,
       CAST(NULL AS VARCHAR) AS description
FROM accepted WHERE account IS NOT NULL AND type IN ('deposit', 'withdrawal', 'transfer', 'payment')"""

TRANSACTION_LINES = _with(_RECORDS, _PAYLOADS, _ACCEPTED) + f"""
SELECT n, printf('[%4d] Account %4s | %10s | %-12s | %s', n, coalesce(CAST(account AS VARCHAR), 'None'),
                 printf('$%+.2f', amount), type, coalesce(transaction_id, 'None')) AS line
FROM (SELECT *, row_number() OVER ({_ORDER}) AS n FROM accepted)"""

CDC_PARSE = """SELECT "partition", "offset", json_extract_string(v, '$.op') AS op,
       CASE WHEN json_type(v, '$.before') = 'OBJECT' THEN {'id': CAST(json_extract(v, '$.before.id') AS BIGINT),
            'account': TRY_CAST(json_extract(v, '$.before.account') AS INTEGER),
            'amount': TRY_CAST(json_extract(v, '$.before.amount') AS DOUBLE),
            'ts': make_timestamp(TRY_CAST(json_extract(v, '$.before.ts') AS BIGINT))} END AS before,
       CASE WHEN json_type(v, '$.after') = 'OBJECT' THEN {'id': CAST(json_extract(v, '$.after.id') AS BIGINT),
            'account': TRY_CAST(json_extract(v, '$.after.account') AS INTEGER),
            'amount': TRY_CAST(json_extract(v, '$.after.amount') AS DOUBLE),
            'ts': make_timestamp(TRY_CAST(json_extract(v, '$.after.ts') AS BIGINT))} END AS after,
       CAST(json_extract(v, '$.source.ts_ms') AS BIGINT) AS source_ts_ms,
       CAST(json_extract(v, '$.source.lsn') AS BIGINT) AS lsn,
       CAST(json_extract(v, '$.source.txId') AS BIGINT) AS tx_id,
       CAST(json_extract(v, '$.ts_ms') AS BIGINT) AS ts_ms
FROM (SELECT "partition", "offset", decode(value) AS v FROM ledger_changes
      WHERE topic = 'corebank.public.transactions' AND value IS NOT NULL)"""

CDC_DIFF = f"""WITH new AS ({CDC_CURRENT_STATE}), old AS (SELECT id, account, amount, ts FROM ledger)
SELECT coalesce(n.id, o.id) AS id,
       CASE WHEN o.id IS NULL THEN 'c' WHEN n.id IS NULL THEN 'd' ELSE 'u' END AS op,
       CASE WHEN n.id IS NULL THEN o.account ELSE n.account END AS account,
       CASE WHEN n.id IS NULL THEN o.amount ELSE n.amount END AS amount,
       CASE WHEN n.id IS NULL THEN o.ts ELSE n.ts END AS ts
FROM new n FULL OUTER JOIN old o ON n.id = o.id
WHERE o.id IS NULL OR n.id IS NULL OR n.account IS DISTINCT FROM o.account OR n.amount IS DISTINCT FROM o.amount
   OR n.ts IS DISTINCT FROM o.ts"""

CHANGE_CAPTURE_JOB = """SELECT id, account, amount, ts, 'r' AS op, CAST(NULL AS BIGINT) AS source_ts_ms, 'false' AS deleted,
       CAST(NULL AS INTEGER) AS "partition", CAST(NULL AS BIGINT) AS "offset"
FROM ledger
UNION ALL
SELECT CASE WHEN v IS NULL THEN CAST(json_extract(k, '$.id') AS BIGINT)
            ELSE CAST(json_extract(v, img || '.id') AS BIGINT) END,
       TRY_CAST(json_extract(v, img || '.account') AS INTEGER), TRY_CAST(json_extract(v, img || '.amount') AS DOUBLE),
       make_timestamp(TRY_CAST(json_extract(v, img || '.ts') AS BIGINT)), json_extract_string(v, '$.op'),
       CAST(json_extract(v, '$.source.ts_ms') AS BIGINT),
       CASE WHEN v IS NULL THEN NULL WHEN json_extract_string(v, '$.op') = 'd' THEN 'true' ELSE 'false' END,
       "partition", "offset"
FROM (SELECT DISTINCT "partition", "offset", decode(key) AS k, decode(value) AS v,
             CASE WHEN json_extract_string(decode(value), '$.op') = 'd' THEN '$.before' ELSE '$.after' END AS img
      FROM ledger_changes WHERE topic = 'corebank.public.transactions')"""


NORMALIZE_TIME = _with(_RECORDS, _PAYLOADS) + """
, t AS (SELECT "partition", "offset", "timestamp", coalesce(json_valid(js) AND json_type(js) = 'OBJECT', false) AS obj,
               json_type(js, '$.timestamp') AS tt, json_extract_string(js, '$.timestamp') AS tv FROM payloads),
p AS (SELECT *, CASE
        WHEN NOT obj THEN NULL
        WHEN tt IN ('BIGINT', 'UBIGINT') OR (tt = 'VARCHAR' AND regexp_full_match(tv, '[0-9]+')) THEN
             CASE WHEN TRY_CAST(tv AS BIGINT) < 100000000000 THEN to_timestamp(TRY_CAST(tv AS BIGINT))
                  ELSE make_timestamptz(TRY_CAST(tv AS BIGINT) * 1000) END
        WHEN tt = 'VARCHAR' THEN TRY_CAST(CASE WHEN tv LIKE '%Z' OR tv LIKE '%z' THEN tv ELSE tv || 'Z' END
                                          AS TIMESTAMPTZ)
      END AS payload_ts FROM t)
SELECT "partition", "offset", payload_ts,
       CAST(trunc((epoch_us("timestamp") - epoch_us(payload_ts)) / 1000.0) AS BIGINT) AS skew_ms
FROM p"""


STATS_REPORT = _with(_RECORDS, _PAYLOADS, _ACCEPTED) + f"""
, s AS (SELECT count(*) AS total, coalesce({_cents_sum('amount')}, 0.0) AS amt,
               count(*) FILTER (WHERE amount > 0) AS deposits, count(*) FILTER (WHERE NOT amount > 0) AS withdrawals,
               count(DISTINCT account) + coalesce(max(CASE WHEN account IS NULL THEN 1 ELSE 0 END), 0) AS accounts
        FROM accepted),
types AS (SELECT type, count(*) AS c, row_number() OVER (ORDER BY type) AS r FROM accepted GROUP BY type)
SELECT 1 AS n, 'Total Transactions: ' || total AS line FROM s
UNION ALL SELECT 2, 'Total Amount: $' || format('{{:,.2f}}', amt) FROM s
UNION ALL SELECT 3, 'Deposits: ' || deposits || ' | Withdrawals: ' || withdrawals FROM s
UNION ALL SELECT 4, 'Transactions by Type:'
UNION ALL SELECT 4 + r, '   ' || upper(substr(type, 1, 1)) || lower(substr(type, 2)) || ': ' || c FROM types
UNION ALL SELECT 5 + (SELECT count(*) FROM types), 'Active Accounts: ' || accounts FROM s"""


PARTITION_WATERMARKS = _with(_DAY) + """
, ticks AS (SELECT unnest(generate_series(day_start + INTERVAL 1 MINUTE, day_start + INTERVAL 1 DAY,
                                          INTERVAL 1 MINUTE)) AS tick FROM day),
marks AS (SELECT topic, "partition", tick, max(epoch_ms("timestamp")) AS wm
          FROM txn_log JOIN ticks ON "timestamp" AT TIME ZONE 'UTC' <= tick GROUP BY topic, "partition", tick)
SELECT topic, "partition", tick, make_timestamptz(wm * 1000) AS watermark, epoch_ms(tick) - wm AS behind_ms,
       wm = min(wm) OVER (PARTITION BY topic, tick) AS slowest
FROM marks"""


TOPIC_MIGRATION_JOB = f"""SELECT "partition" AS source_partition, "offset" AS source_offset, CAST(account AS VARCHAR) AS key, account, amount, type
FROM ({CONTRACT_RECORDS})"""

TOPIC_ARCHIVE_JOB = _with(_RECORDS) + """
SELECT date_trunc('hour', "timestamp") AS hour, "partition", count(*) AS records, min("offset") AS first_offset,
       max("offset") AS last_offset, sum(octet_length(value)) AS value_bytes
FROM records GROUP BY ALL"""

WAREHOUSE_REPORT_JOB = f"""SELECT branch, CAST(ts AS DATE) AS day, count(*) AS transactions,
       coalesce(CAST(sum(CAST(round(amount * 100) AS BIGINT)) FILTER (WHERE amount > 0) AS DOUBLE) / 100, 0.0) AS money_in,
       coalesce(CAST(-sum(CAST(round(amount * 100) AS BIGINT)) FILTER (WHERE amount < 0) AS DOUBLE) / 100, 0.0) AS money_out
FROM ({CDC_CURRENT_STATE}) LEFT JOIN accounts USING (account) GROUP BY ALL"""

GROUP_RESET_JOB = _with(_RECORDS, """ends AS (
  SELECT "partition", min("offset") AS first, max("offset") + 1 AS next,
         min("offset") FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2026-03-02 12:00:00+00') AS since
  FROM records WHERE topic = 'transactions' GROUP BY "partition"),
positions AS (
  SELECT "partition", arg_max(committed, (ts, committed)) AS position FROM group_commits
  WHERE consumer_group = 'stats-reporter' AND topic = 'transactions' GROUP BY "partition"),
moves AS (
  SELECT "partition", coalesce(position, first) AS old_position, coalesce(since, next) AS new_position
  FROM ends LEFT JOIN positions USING ("partition"))""") + """
SELECT "partition", old_position, new_position,
       count(*) FILTER (WHERE "offset" >= new_position AND "offset" < old_position) AS replayed,
       count(*) FILTER (WHERE "offset" >= old_position AND "offset" < new_position) AS skipped
FROM moves JOIN (SELECT * FROM records WHERE topic = 'transactions') USING ("partition") GROUP BY ALL"""

BALANCE_CORRECTION_JOB = _with(_RECORDS, _PAYLOADS, _ACCOUNT_AMOUNT, _late(10_000)) + """
SELECT account, epoch_ms(ts) - epoch_ms(ts) % 10000 AS window_start, count(*) FILTER (WHERE late) AS late_records,
       CAST(sum(CAST(round(amount * 100) AS BIGINT)) FILTER (WHERE NOT late) AS DOUBLE) / 100 AS published,
       CAST(sum(CAST(round(amount * 100) AS BIGINT)) AS DOUBLE) / 100 AS complete,
       coalesce(CAST(sum(CAST(round(amount * 100) AS BIGINT)) FILTER (WHERE late) AS DOUBLE) / 100, 0.0) AS adjustment
FROM account_amount JOIN late USING ("partition", "offset") GROUP BY ALL HAVING count(*) FILTER (WHERE late) > 0"""

DEAD_LETTER_REPLAY_JOB = _with(_RECORDS, _PAYLOADS, _ACCEPTED, r"""mended AS (
  SELECT *, CASE WHEN acc_t = 'VARCHAR' AND regexp_full_match(json_extract_string(js, '$.account'), '-?[0-9]+')
                 THEN TRY_CAST(json_extract_string(js, '$.account') AS INTEGER)
                 WHEN acc_t IN ('BIGINT', 'UBIGINT') THEN acc_i END AS new_account,
         CASE WHEN amt_t = 'VARCHAR' AND regexp_full_match(json_extract_string(js, '$.amount'), '-?[0-9]+(\.[0-9]+)?')
              THEN TRY_CAST(json_extract_string(js, '$.amount') AS DOUBLE)
              WHEN amt_t IS NULL THEN 0.0
              WHEN amt_t IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(js, '$.amount') AS DOUBLE) END AS new_amount
  FROM judged WHERE NOT accepted),
again AS (
  SELECT *, is_obj AND new_amount IS NOT NULL AND (new_account IS NOT NULL OR acc_t IS NULL OR acc_t = 'NULL') AS repaired
  FROM mended)""") + """
SELECT "partition", "offset", repaired, CASE WHEN repaired THEN new_account END AS account,
       CASE WHEN repaired THEN new_amount END AS amount,
       CASE WHEN repaired THEN coalesce(json_extract_string(js, '$.type'), 'unknown') END AS type
FROM again"""

LIMIT_WATCH_JOB = _with(_RECORDS, _PAYLOADS, _ACCEPTED, """changes AS (
  SELECT CAST(json_extract(v, '$.source.lsn') AS BIGINT) AS lsn, CAST(json_extract(v, '$.source.ts_ms') AS BIGINT) AS ms,
         json_extract_string(v, '$.op') AS op,
         CAST(coalesce(json_extract(v, '$.after.id'), json_extract(v, '$.before.id')) AS BIGINT) AS id,
         TRY_CAST(json_extract_string(v, '$.after.account') AS INTEGER) AS account,
         TRY_CAST(json_extract_string(v, '$.after.daily_limit') AS DOUBLE) AS daily_limit
  FROM (SELECT decode(value) AS v FROM ledger_changes
        WHERE topic = 'corebank.public.account_limits' AND value IS NOT NULL)),
moments AS (SELECT DISTINCT account, epoch_ms(ts) AS held FROM accepted WHERE account IN (SELECT account FROM changes)),
states AS (
  SELECT m.account, m.held, c.id, arg_max({'op': c.op, 'account': c.account, 'limit': c.daily_limit}, c.lsn) AS s
  FROM moments m JOIN changes c ON c.ms <= m.held AND c.id IN (SELECT id FROM changes x WHERE x.account = m.account)
  GROUP BY ALL),
limits AS (
  SELECT account, held, min(s['limit']) AS daily_limit FROM states
  WHERE s['op'] <> 'd' AND s['account'] = account GROUP BY ALL),
summed AS (
  SELECT *, coalesce(sum(CASE WHEN amount < 0 THEN CAST(round(-amount * 100) AS BIGINT) ELSE 0 END) OVER (
      PARTITION BY account, CAST(timezone('UTC', ts) AS DATE) ORDER BY ts, "partition", "offset"), 0) / 100.0 AS spent
  FROM accepted WHERE account IS NOT NULL)""") + """
SELECT "partition", "offset", account, amount, holder, coalesce(l.daily_limit, a.daily_limit) AS daily_limit,
       CAST(spent AS DOUBLE) AS spent, coalesce(amount < 0 AND spent > coalesce(l.daily_limit, a.daily_limit), false) AS over_limit
FROM summed s LEFT JOIN accounts a USING (account) LEFT JOIN limits l ON l.account = s.account AND l.held = epoch_ms(s.ts)"""

BY_QUERY = {
    "limit_watch_job": LIMIT_WATCH_JOB,
    "dead_letter_replay_job": DEAD_LETTER_REPLAY_JOB,
    "group_reset_job": GROUP_RESET_JOB,
    "balance_correction_job": BALANCE_CORRECTION_JOB,
    "topic_migration_job": TOPIC_MIGRATION_JOB,
    "topic_archive_job": TOPIC_ARCHIVE_JOB,
    "warehouse_report_job": WAREHOUSE_REPORT_JOB,
    "topic_scan": TOPIC_SCAN,
    "resume_scan": RESUME_SCAN,
    "parse_account_amount": PARSE_ACCOUNT_AMOUNT,
    "parse_activity": PARSE_ACTIVITY,
    "transaction_totals": TRANSACTION_TOTALS,
    "count_by_type": COUNT_BY_TYPE,
    "count_by_account": COUNT_BY_ACCOUNT,
    "active_accounts": ACTIVE_ACCOUNTS,
    "large_transactions": LARGE_TRANSACTIONS,
    "account_balances": ACCOUNT_BALANCES,
    "windowed_balance": WINDOWED_BALANCE,
    "windowed_activity": WINDOWED_ACTIVITY,
    "high_activity_alerts": HIGH_ACTIVITY_ALERTS,
    "closed_windows": CLOSED_WINDOWS,
    "late_records": LATE_RECORDS,
    "late_aware_balances": LATE_AWARE_BALANCES,
    "activity_alert_job": ACTIVITY_ALERT_JOB,
    "partition_distribution": PARTITION_DISTRIBUTION,
    "number_records": NUMBER_RECORDS,
    "dedupe_redelivery": DEDUPE_REDELIVERY,
    "producer_retry_copies": PRODUCER_RETRY_COPIES,
    "table_scan": TABLE_SCAN,
    "cdc_snapshot": CDC_SNAPSHOT,
    "cdc_current_state": CDC_CURRENT_STATE,
    "limits_current_state": LIMITS_CURRENT_STATE,
    "cdc_replay_copies": CDC_REPLAY_COPIES,
    "consumer_lag": CONSUMER_LAG,
    "running_balance": RUNNING_BALANCE,
    "balance_changelog": BALANCE_CHANGELOG,
    "count_window_stats": COUNT_WINDOW_STATS,
    "session_stats": SESSION_STATS,
    "sliding_stats": SLIDING_STATS,
    "stats_every_n": STATS_EVERY_N,
    "first_n_stats": FIRST_N_STATS,
    "lateness_profile": LATENESS_PROFILE,
    "cdc_audit": CDC_AUDIT,
    "gauge_at": GAUGE_AT,
    "total_lag": TOTAL_LAG,
    "lag_by_group": LAG_BY_GROUP,
    "series_count": SERIES_COUNT,
    "broker_health": BROKER_HEALTH,
    "broker_down_alerts": BROKER_DOWN_ALERTS,
    "counter_rate": COUNTER_RATE,
    "rate_by_topic": RATE_BY_TOPIC,
    "total_rate": TOTAL_RATE,
    "byte_rates": BYTE_RATES,
    "topic_counters": TOPIC_COUNTERS,
    "consumer_lag_timeline": CONSUMER_LAG_TIMELINE,
    "cdc_unwrap": CDC_UNWRAP,
    "cdc_rewrite_deletes": CDC_REWRITE_DELETES,
    "cdc_tombstones": CDC_TOMBSTONES,
    "cdc_route": CDC_ROUTE,
    "top_topics": TOP_TOPICS,
    "threshold_bands": THRESHOLD_BANDS,
    "throughput_health": THROUGHPUT_HEALTH,
    "sustained_lag_alerts": SUSTAINED_LAG_ALERTS,
    "monitoring_alert_job": MONITORING_ALERT_JOB,
    "replica_sync_job": REPLICA_SYNC_JOB,
    "consumer_stats_job": CONSUMER_STATS_JOB,
    "dead_letters": DEAD_LETTERS,
    "balance_records": BALANCE_RECORDS,
    "balance_update_job": BALANCE_UPDATE_JOB,
    "contract_publish_job": CONTRACT_PUBLISH_JOB,
    "contract_consume_job": CONTRACT_CONSUME_JOB,
    "parse_transactions": PARSE_TRANSACTIONS,
    "transaction_lines": TRANSACTION_LINES,
    "cdc_parse": CDC_PARSE,
    "cdc_diff": CDC_DIFF,
    "change_capture_job": CHANGE_CAPTURE_JOB,
    "normalize_time": NORMALIZE_TIME,
    "stats_report": STATS_REPORT,
    "partition_watermarks": PARTITION_WATERMARKS,
}
