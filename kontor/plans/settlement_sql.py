"""The settlement rules restated as plain SQL (DuckDB dialect), for cross-checks.

``LEDGER_CTE`` expresses the per-account fold as a recursive query that
advances every account by one row per step, in exact integer arithmetic
(millionths and cents). It is an independent statement of the same rules,
used by the tests to check the Spark jobs over the same tables; it is far too
slow to replace them. Each constant below computes what the job of the same
name in :mod:`kontor.plans.settlement` returns.
"""

# Settled rows of account_txns: one per valid input row, state after the row.
_LEDGER_TEMPLATE = """
WITH RECURSIVE valid AS (
  SELECT seq, account_id, transaction_id, transaction_type, value, processed_timestamp, record_ts,
         CAST(CAST(coalesce(value, 0) AS DECIMAL(38, 6)) * 1000000 AS BIGINT) AS micros,
         row_number() OVER (PARTITION BY account_id ORDER BY seq) AS n
  FROM account_txns
  WHERE account_id IS NOT NULL AND processed_timestamp IS NOT NULL
    AND NOT (coalesce(transaction_type IN ('CREDIT', 'DEBIT'), false) AND value IS NULL)
), fold(account_id, n, cents, mark, upd, outcome) AS (
  {start}
  UNION ALL
  SELECT account_id, n,
         CASE WHEN o IN ('credit', 'debit') THEN
              CASE WHEN x >= 0 THEN x // 10000 + CASE WHEN x % 10000 > 5000 THEN 1 ELSE 0 END
                   ELSE -((-x) // 10000 + CASE WHEN (-x) % 10000 > 5000 THEN 1 ELSE 0 END) END
              ELSE cents END,
         CASE WHEN o IN ('credit', 'debit') THEN processed_timestamp ELSE mark END,
         CASE WHEN o IN ('credit', 'debit') THEN record_ts ELSE upd END,
         o
  FROM (
    SELECT v.account_id, v.n, v.processed_timestamp, v.record_ts, f.cents, f.mark, f.upd,
           CASE WHEN v.transaction_type = 'DEBIT' THEN f.cents * 10000 - v.micros
                ELSE f.cents * 10000 + v.micros END AS x,
           CASE WHEN f.mark > v.processed_timestamp THEN 'stale'
                WHEN v.transaction_type = 'DEBIT' AND f.cents * 10000 < v.micros THEN 'insufficient'
                WHEN v.transaction_type = 'DEBIT' THEN 'debit'
                WHEN v.transaction_type = 'CREDIT' THEN 'credit'
                ELSE 'unmatched' END AS o
    FROM fold f JOIN valid v ON v.account_id = f.account_id AND v.n = f.n + 1
  ) step
), ledger AS (
  SELECT v.account_id, v.seq, v.transaction_id, v.transaction_type, v.value,
         CASE WHEN f.outcome IN ('credit', 'debit') THEN 'COMPLETED'
              WHEN f.outcome IN ('stale', 'insufficient') THEN 'REJECTED' ELSE 'FAILED' END AS status,
         CASE f.outcome WHEN 'credit' THEN 'Credit successful.'
              WHEN 'debit' THEN 'Transaction successful.'
              WHEN 'insufficient' THEN 'Insufficient funds.'
              WHEN 'stale' THEN 'Transaction ID is older than the last processed transaction.'
              ELSE 'Failed to process transaction because no situation was matched.' END AS reason,
         v.record_ts AS processed_timestamp,
         CAST(CAST(f.cents AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(18, 2)) AS current_balance,
         f.upd AS last_update_timestamp,
         f.mark AS last_transaction_update_id,
         f.outcome, v.processed_timestamp AS input_timestamp, v.record_ts
  FROM fold f JOIN valid v USING (account_id, n)
)
"""

# Every account starts at zero.
_ZERO_START = """SELECT DISTINCT account_id, CAST(0 AS BIGINT), CAST(0 AS BIGINT), CAST(0 AS BIGINT),
         CAST(0 AS BIGINT), CAST(NULL AS VARCHAR)
  FROM valid"""

# Accounts with a stored balance row start from it (nulls count as 0).
_STORED_START = """SELECT DISTINCT v.account_id, CAST(0 AS BIGINT),
         CAST(coalesce(o.current_balance, 0) * 100 AS BIGINT),
         coalesce(o.last_transaction_update_id, 0), coalesce(o.last_update_timestamp, 0), CAST(NULL AS VARCHAR)
  FROM valid v LEFT JOIN opening_balances o ON o.account_id = v.account_id"""

LEDGER_CTE = _LEDGER_TEMPLATE.replace("{start}", _ZERO_START)
STORED_LEDGER_CTE = _LEDGER_TEMPLATE.replace("{start}", _STORED_START)

LEDGER_COLUMNS_SQL = (
    "account_id, seq, transaction_id, transaction_type, value, status, reason, processed_timestamp, "
    "current_balance, last_update_timestamp, last_transaction_update_id"
)

SETTLE_BATCH_SQL = LEDGER_CTE + f"SELECT {LEDGER_COLUMNS_SQL} FROM ledger"

STATUS_COUNTS_SQL = LEDGER_CTE + "SELECT status, count(*) AS n FROM ledger GROUP BY status"

CURRENT_BALANCES_SQL = LEDGER_CTE + """
SELECT account_id, arg_max(current_balance, seq) AS current_balance,
       arg_max(last_update_timestamp, seq) AS last_update_timestamp,
       arg_max(last_transaction_update_id, seq) AS last_transaction_update_id
FROM ledger GROUP BY account_id
"""

ACCOUNT_SUMMARY_SQL = LEDGER_CTE + f"""
SELECT {LEDGER_COLUMNS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY seq DESC) AS rk FROM ledger
) WHERE rk = 1
"""

COALESCED_UPDATES_SQL = LEDGER_CTE + f"""
SELECT flush_day, {LEDGER_COLUMNS_SQL} FROM (
  SELECT *, CAST(to_timestamp(processed_timestamp / 1000.0) AT TIME ZONE 'UTC' AS DATE) AS flush_day,
         row_number() OVER (PARTITION BY account_id,
                            CAST(to_timestamp(processed_timestamp / 1000.0) AT TIME ZONE 'UTC' AS DATE)
                            ORDER BY seq DESC) AS rk
  FROM ledger
) WHERE rk = 1
"""

FILTER_BY_STATUS_SQL = LEDGER_CTE + f"SELECT {LEDGER_COLUMNS_SQL} FROM ledger WHERE status = 'REJECTED'"

BALANCE_HISTORY_SQL = LEDGER_CTE + """
SELECT account_id, seq, current_balance, last_update_timestamp, last_transaction_update_id FROM ledger
"""

TRANSACTION_DECISIONS_SQL = LEDGER_CTE + """
SELECT account_id, seq, transaction_id, transaction_type, value, status, reason, processed_timestamp
FROM ledger
"""

ACCEPTED_TOTALS_SQL = LEDGER_CTE + """
SELECT account_id,
       count(*) FILTER (WHERE status = 'COMPLETED' AND transaction_type = 'CREDIT') AS accepted_credits,
       CAST(coalesce(sum(value) FILTER (WHERE status = 'COMPLETED' AND transaction_type = 'CREDIT'), 0)
            AS DECIMAL(38, 6)) AS credit_amount,
       count(*) FILTER (WHERE status = 'COMPLETED' AND transaction_type = 'DEBIT') AS accepted_debits,
       CAST(coalesce(sum(value) FILTER (WHERE status = 'COMPLETED' AND transaction_type = 'DEBIT'), 0)
            AS DECIMAL(38, 6)) AS debit_amount,
       count(*) FILTER (WHERE status = 'REJECTED') AS rejected,
       count(*) FILTER (WHERE status = 'FAILED') AS failed
FROM ledger GROUP BY account_id
"""

STALE_REJECTIONS_SQL = LEDGER_CTE + """
SELECT account_id, seq, transaction_id, input_timestamp, last_transaction_update_id AS mark,
       last_transaction_update_id - input_timestamp AS lateness_ms
FROM ledger WHERE outcome = 'stale'
"""

OVERDRAFT_REJECTIONS_SQL = LEDGER_CTE + """
SELECT account_id, seq, transaction_id, value, current_balance AS balance_before,
       CAST(value - current_balance AS DECIMAL(38, 6)) AS shortfall
FROM ledger WHERE outcome = 'insufficient'
"""

UNMATCHED_TYPES_SQL = LEDGER_CTE + """
SELECT transaction_type, count(*) AS n FROM ledger WHERE status = 'FAILED' GROUP BY transaction_type
"""

OVERDRAFT_LEADERS_SQL = LEDGER_CTE + """
SELECT CAST(row_number() OVER (ORDER BY rejections DESC, account_id) AS INTEGER) AS rank,
       account_id, rejections
FROM (SELECT account_id, count(*) AS rejections FROM ledger WHERE outcome = 'insufficient'
      GROUP BY account_id)
ORDER BY rejections DESC, account_id LIMIT 20
"""

DAILY_ACCOUNT_ACTIVITY_SQL = LEDGER_CTE + """
SELECT account_id, CAST(to_timestamp(processed_timestamp / 1000.0) AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS n,
       count(*) FILTER (WHERE status = 'COMPLETED') AS completed,
       count(*) FILTER (WHERE status = 'REJECTED') AS rejected,
       count(*) FILTER (WHERE status = 'FAILED') AS failed,
       CAST(coalesce(sum(CASE WHEN status = 'COMPLETED' AND transaction_type = 'CREDIT' THEN value
                              WHEN status = 'COMPLETED' AND transaction_type = 'DEBIT' THEN -value END), 0)
            AS DECIMAL(38, 6)) AS net_amount,
       arg_max(current_balance, seq) AS closing_balance
FROM ledger GROUP BY ALL
"""

DAILY_OUTCOME_COUNTS_SQL = LEDGER_CTE + """
SELECT CAST(to_timestamp(processed_timestamp / 1000.0) AT TIME ZONE 'UTC' AS DATE) AS day, status,
       count(*) AS n
FROM ledger GROUP BY ALL
"""

HOURLY_NET_FLOW_SQL = LEDGER_CTE + """
SELECT to_timestamp((processed_timestamp // 3600000) * 3600) AT TIME ZONE 'UTC' AS hour, count(*) AS n,
       CAST(coalesce(sum(value) FILTER (WHERE transaction_type = 'CREDIT'), 0) AS DECIMAL(38, 6)) AS credits,
       CAST(coalesce(sum(value) FILTER (WHERE transaction_type = 'DEBIT'), 0) AS DECIMAL(38, 6)) AS debits,
       CAST(coalesce(sum(value) FILTER (WHERE transaction_type = 'CREDIT'), 0)
            - coalesce(sum(value) FILTER (WHERE transaction_type = 'DEBIT'), 0) AS DECIMAL(38, 6)) AS net
FROM ledger WHERE status = 'COMPLETED' GROUP BY 1
"""

BALANCE_AS_OF_SQL = LEDGER_CTE + """
SELECT account_id, arg_max(current_balance, seq) AS current_balance,
       arg_max(last_update_timestamp, seq) AS last_update_timestamp,
       arg_max(last_transaction_update_id, seq) AS last_transaction_update_id,
       max(seq) AS as_of_seq
FROM ledger WHERE processed_timestamp <= 1769904000000 GROUP BY account_id
"""

NEGATIVE_BALANCES_SQL = LEDGER_CTE + """
SELECT account_id, current_balance, first_negative_seq FROM (
  SELECT account_id, arg_max(current_balance, seq) AS current_balance,
         min(seq) FILTER (WHERE current_balance < 0) AS first_negative_seq
  FROM ledger GROUP BY account_id
) WHERE current_balance < 0
"""

NEW_ACCOUNTS_SQL = LEDGER_CTE + """
SELECT account_id, seq AS first_seq, record_ts AS opened_ts, status AS first_status FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY seq) AS rk FROM ledger
) WHERE rk = 1 AND account_id NOT IN (SELECT account_id FROM opening_balances)
"""

DORMANT_ACCOUNTS_SQL = """
SELECT o.account_id, o.current_balance, o.last_update_timestamp, o.last_transaction_update_id
FROM opening_balances o
WHERE NOT EXISTS (SELECT 1 FROM account_txns t WHERE t.account_id = o.account_id)
"""

OUT_OF_ORDER_ARRIVALS_SQL = """
SELECT account_id, seq, processed_timestamp, prior_max, prior_max - processed_timestamp AS gap_ms FROM (
  SELECT account_id, seq, processed_timestamp,
         max(processed_timestamp) OVER (PARTITION BY account_id ORDER BY seq
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM account_txns
  WHERE account_id IS NOT NULL AND processed_timestamp IS NOT NULL
    AND NOT (coalesce(transaction_type IN ('CREDIT', 'DEBIT'), false) AND value IS NULL)
) WHERE processed_timestamp < prior_max
"""

DUPLICATE_TRANSACTIONS_SQL = """
SELECT account_id, transaction_id, count(*) AS copies, min(seq) AS first_seq, max(seq) AS last_seq,
       count(DISTINCT (transaction_type, value, processed_timestamp)) = 1 AS identical
FROM account_txns
WHERE account_id IS NOT NULL AND transaction_id IS NOT NULL
GROUP BY account_id, transaction_id HAVING count(*) > 1
"""

SUSPICIOUS_AMOUNTS_SQL = """
SELECT seq, account_id, value,
       CASE WHEN value < 0 THEN 'negative' WHEN value = 0 THEN 'zero' ELSE 'sub_cent' END AS kind
FROM account_txns
WHERE value IS NOT NULL AND (value <= 0 OR value <> round(value, 2))
"""

ROUND_AMOUNTS_SQL = """
SELECT seq, value, CAST(round(value, 2) AS DECIMAL(18, 2)) AS rounded FROM account_txns
"""

ROUND_BALANCES_SQL = """
SELECT seq, value,
       CAST(CASE WHEN value >= 0 THEN ceil((value - 0.005) * 100) ELSE floor((value + 0.005) * 100) END
            * 0.01 AS DECIMAL(18, 2)) AS rounded
FROM account_txns
"""

PENDING_TRANSACTIONS_SQL = """
SELECT seq, account_id, transaction_id,
       CASE WHEN transaction_type IN ('CREDIT', 'DEBIT') THEN transaction_type END AS transaction_type,
       value, 'PENDING' AS status, 'PENDING' AS reason, record_ts AS processed_timestamp
FROM account_txns
"""

# The shared events table mapped to transactions and settled in whole cents. Rows that
# settlement would quarantine (no account, no time, a credit or debit without amount)
# are left out; repeated event ids are ordered by the remaining columns, nulls first.
SETTLE_EVENTS_SQL = """
WITH RECURSIVE mapped AS (
  SELECT 'ACC_' || CAST(user_id AS VARCHAR) AS account_id,
         'TXN_' || lpad(CAST(event_id AS VARCHAR), CAST(greatest(10, length(CAST(event_id AS VARCHAR))) AS INTEGER), '0') AS transaction_id,
         CASE WHEN event_type IN ('signup', 'click') THEN 'CREDIT'
              WHEN event_type IN ('purchase', 'view') THEN 'DEBIT' END AS transaction_type,
         CAST(round(value * 100) AS BIGINT) AS cents,
         epoch_us(ts) // 1000 - CASE WHEN event_id % 17 = 0 THEN 172800000 ELSE 0 END AS processed_timestamp,
         event_id AS seq,
         epoch_us(ts) // 1000 AS record_ts
  FROM events
), txns AS (
  SELECT *, row_number() OVER (PARTITION BY account_id
                               ORDER BY seq NULLS FIRST, record_ts NULLS FIRST,
                                        transaction_type NULLS FIRST, cents NULLS FIRST) AS n
  FROM mapped
  WHERE account_id IS NOT NULL AND processed_timestamp IS NOT NULL
    AND NOT (transaction_type IS NOT NULL AND cents IS NULL)
), fold(account_id, n, balance_cents, mark, updated, outcome) AS (
  SELECT DISTINCT account_id, CAST(0 AS BIGINT), CAST(0 AS BIGINT), CAST(0 AS BIGINT), CAST(0 AS BIGINT),
         CAST(NULL AS VARCHAR)
  FROM txns
  UNION ALL
  SELECT account_id, n,
         balance_cents + CASE o WHEN 'credit' THEN cents WHEN 'debit' THEN -cents ELSE 0 END,
         CASE WHEN o IN ('credit', 'debit') THEN processed_timestamp ELSE mark END,
         CASE WHEN o IN ('credit', 'debit') THEN record_ts ELSE updated END,
         o
  FROM (SELECT t.*, f.balance_cents, f.mark, f.updated,
               CASE WHEN f.mark > t.processed_timestamp THEN 'stale'
                    WHEN t.transaction_type = 'DEBIT' AND f.balance_cents < t.cents THEN 'insufficient'
                    WHEN t.transaction_type = 'DEBIT' THEN 'debit'
                    WHEN t.transaction_type = 'CREDIT' THEN 'credit'
                    ELSE 'unmatched' END AS o
        FROM fold f JOIN txns t ON t.account_id = f.account_id AND t.n = f.n + 1)
)
SELECT account_id, seq, transaction_id, transaction_type, cents, record_ts,
       outcome, balance_cents, mark, updated
FROM fold JOIN txns USING (account_id, n)
"""

STAMP_TIMES_SQL = """
SELECT "partition", "offset", epoch_us("timestamp") // 1000 AS record_ts FROM txn_log
"""

RETAIN_RECENT_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS "timestamp" FROM txn_log
WHERE "timestamp" >= TIMESTAMPTZ '2026-02-23 00:00:00+00' AND "timestamp" <= TIMESTAMPTZ '2026-03-02 00:00:00+00'
"""

SETTLE_FROM_BALANCES_SQL = STORED_LEDGER_CTE + f"SELECT {LEDGER_COLUMNS_SQL} FROM ledger"

# Balance table after the batch: settled accounts take their final state, the
# stored rows of untouched accounts stay as they are.
MERGE_BALANCES_SQL = STORED_LEDGER_CTE + """
SELECT account_id, arg_max(current_balance, seq) AS current_balance,
       arg_max(last_update_timestamp, seq) AS last_update_timestamp,
       arg_max(last_transaction_update_id, seq) AS last_transaction_update_id
FROM ledger GROUP BY account_id
UNION ALL
SELECT o.account_id, o.current_balance, o.last_update_timestamp, o.last_transaction_update_id
FROM opening_balances o WHERE o.account_id NOT IN (SELECT account_id FROM valid)
"""

AUDIT_TAP_SQL = LEDGER_CTE + """
SELECT stage, n FROM (
  SELECT 1 AS k, 'received' AS stage, (SELECT count(*) FROM account_txns) AS n
  UNION ALL SELECT 2, 'quarantined', (SELECT count(*) FROM account_txns) - (SELECT count(*) FROM valid)
  UNION ALL SELECT 3, 'completed', (SELECT count(*) FROM ledger WHERE status = 'COMPLETED')
  UNION ALL SELECT 4, 'rejected', (SELECT count(*) FROM ledger WHERE status = 'REJECTED')
  UNION ALL SELECT 5, 'failed', (SELECT count(*) FROM ledger WHERE status = 'FAILED')
  UNION ALL SELECT 6, 'balance_updates', (SELECT count(*) FROM ledger)
) ORDER BY k
"""

# Default lookups: the busiest and the quietest account (ties by smallest id).
_LOOKUP_ACCOUNTS = """
, counts AS (
  SELECT account_id, count(*) AS c FROM account_txns WHERE account_id IS NOT NULL GROUP BY account_id
), wanted AS (
  (SELECT account_id FROM counts ORDER BY c DESC, account_id LIMIT 1)
  UNION (SELECT account_id FROM counts ORDER BY c, account_id LIMIT 1)
)
"""

BALANCE_LOOKUP_SQL = LEDGER_CTE + _LOOKUP_ACCOUNTS + """
SELECT account_id, arg_max(current_balance, seq) AS current_balance,
       arg_max(last_update_timestamp, seq) AS last_update_timestamp,
       arg_max(last_transaction_update_id, seq) AS last_transaction_update_id
FROM ledger WHERE account_id IN (SELECT account_id FROM wanted) GROUP BY account_id
"""

ACCOUNT_STATEMENT_SQL = LEDGER_CTE + """
, busiest AS (
  SELECT account_id FROM account_txns WHERE account_id IS NOT NULL
  GROUP BY account_id ORDER BY count(*) DESC, account_id LIMIT 1
)
SELECT row_number() OVER (ORDER BY seq) AS line, """ + LEDGER_COLUMNS_SQL + """
FROM ledger WHERE account_id = (SELECT account_id FROM busiest)
"""

TRANSACTION_STATUS_LOOKUP_SQL = LEDGER_CTE + """
, repeated AS (
  SELECT transaction_id FROM account_txns WHERE transaction_id IS NOT NULL
  GROUP BY transaction_id HAVING count(*) > 1 ORDER BY transaction_id LIMIT 3
)
SELECT """ + LEDGER_COLUMNS_SQL + """ FROM ledger WHERE transaction_id IN (SELECT transaction_id FROM repeated)
"""
