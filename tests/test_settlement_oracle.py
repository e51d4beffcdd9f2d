"""Settlement jobs against the SQL restatement of the rules, on real and odd tables."""

import os

import pytest

from oracle import assert_same

from kontor.plans import settlement as S
from kontor.plans import settlement_sql as Q

CASES = [
    (S.settle_batch, Q.SETTLE_BATCH_SQL),
    (S.status_counts, Q.STATUS_COUNTS_SQL),
    (S.current_balances, Q.CURRENT_BALANCES_SQL),
    (S.account_summary, Q.ACCOUNT_SUMMARY_SQL),
    (S.coalesced_updates, Q.COALESCED_UPDATES_SQL),
    (S.filter_by_status, Q.FILTER_BY_STATUS_SQL),
    (S.balance_history, Q.BALANCE_HISTORY_SQL),
    (S.transaction_decisions, Q.TRANSACTION_DECISIONS_SQL),
    (S.accepted_totals, Q.ACCEPTED_TOTALS_SQL),
    (S.stale_rejections, Q.STALE_REJECTIONS_SQL),
    (S.overdraft_rejections, Q.OVERDRAFT_REJECTIONS_SQL),
    (S.unmatched_types, Q.UNMATCHED_TYPES_SQL),
    (S.overdraft_leaders, Q.OVERDRAFT_LEADERS_SQL),
    (S.daily_account_activity, Q.DAILY_ACCOUNT_ACTIVITY_SQL),
    (S.daily_outcome_counts, Q.DAILY_OUTCOME_COUNTS_SQL),
    (S.hourly_net_flow, Q.HOURLY_NET_FLOW_SQL),
    (S.balance_as_of, Q.BALANCE_AS_OF_SQL),
    (S.negative_balances, Q.NEGATIVE_BALANCES_SQL),
    (S.new_accounts, Q.NEW_ACCOUNTS_SQL),
    (S.dormant_accounts, Q.DORMANT_ACCOUNTS_SQL),
    (S.out_of_order_arrivals, Q.OUT_OF_ORDER_ARRIVALS_SQL),
    (S.duplicate_transactions, Q.DUPLICATE_TRANSACTIONS_SQL),
    (S.suspicious_amounts, Q.SUSPICIOUS_AMOUNTS_SQL),
    (S.round_amounts, Q.ROUND_AMOUNTS_SQL),
    (S.round_balances, Q.ROUND_BALANCES_SQL),
    (S.pending_transactions, Q.PENDING_TRANSACTIONS_SQL),
    (S.settle_events, Q.SETTLE_EVENTS_SQL),
    (S.settle_from_balances, Q.SETTLE_FROM_BALANCES_SQL),
    (S.merge_balances, Q.MERGE_BALANCES_SQL),
    (S.audit_tap, Q.AUDIT_TAP_SQL),
    (S.balance_lookup, Q.BALANCE_LOOKUP_SQL),
    (S.account_statement, Q.ACCOUNT_STATEMENT_SQL),
    (S.transaction_status_lookup, Q.TRANSACTION_STATUS_LOOKUP_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, tables, job, sql):
    d = os.path.join(data_dir, tables)
    assert_same(job(spark, d), d, sql)
