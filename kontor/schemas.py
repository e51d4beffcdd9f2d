"""Record layouts, status values and the fixed reason texts of decisions."""

from pyspark.sql import types as T

CREDIT = "CREDIT"
DEBIT = "DEBIT"
TRANSACTION_TYPES = (CREDIT, DEBIT)

PENDING = "PENDING"
COMPLETED = "COMPLETED"
FAILED = "FAILED"
REJECTED = "REJECTED"
STATUSES = (PENDING, COMPLETED, FAILED, REJECTED)

# Reason texts written on decisions; they must match the wire format verbatim.
REASON_STALE = "Transaction ID is older than the last processed transaction."
REASON_INSUFFICIENT = "Insufficient funds."
REASON_DEBIT = "Transaction successful."
REASON_CREDIT = "Credit successful."
REASON_UNMATCHED = "Failed to process transaction because no situation was matched."

# Outcome codes produced by the settlement step, in the order the rules are tried.
OUTCOME_CREDIT = 1
OUTCOME_DEBIT = 2
OUTCOME_INSUFFICIENT = 3
OUTCOME_STALE = 4
OUTCOME_UNMATCHED = 5
OUTCOME_NAMES = {
    OUTCOME_CREDIT: "credit",
    OUTCOME_DEBIT: "debit",
    OUTCOME_INSUFFICIENT: "insufficient",
    OUTCOME_STALE: "stale",
    OUTCOME_UNMATCHED: "unmatched",
}
OUTCOME_STATUS = {
    OUTCOME_CREDIT: COMPLETED,
    OUTCOME_DEBIT: COMPLETED,
    OUTCOME_INSUFFICIENT: REJECTED,
    OUTCOME_STALE: REJECTED,
    OUTCOME_UNMATCHED: FAILED,
}
OUTCOME_REASON = {
    OUTCOME_CREDIT: REASON_CREDIT,
    OUTCOME_DEBIT: REASON_DEBIT,
    OUTCOME_INSUFFICIENT: REASON_INSUFFICIENT,
    OUTCOME_STALE: REASON_STALE,
    OUTCOME_UNMATCHED: REASON_UNMATCHED,
}

VALUE_TYPE = T.DecimalType(18, 6)
BALANCE_TYPE = T.DecimalType(18, 2)
SUM_TYPE = T.DecimalType(38, 6)

TRANSACTION = T.StructType([
    T.StructField("account_id", T.StringType()),
    T.StructField("transaction_id", T.StringType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("value", VALUE_TYPE),
    T.StructField("status", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("processed_timestamp", T.LongType()),
])
TRANSACTION_FIELDS = [f.name for f in TRANSACTION.fields]

BALANCE = T.StructType([
    T.StructField("account_id", T.StringType()),
    T.StructField("current_balance", BALANCE_TYPE),
    T.StructField("last_update_timestamp", T.LongType()),
    T.StructField("last_transaction_update_id", T.LongType()),
])
BALANCE_FIELDS = [f.name for f in BALANCE.fields]
STATE_FIELDS = BALANCE_FIELDS[1:]

# Settlement input: a transaction plus its arrival order and arrival time.
FOLD_INPUT = T.StructType(
    [T.StructField("seq", T.LongType())] + list(TRANSACTION.fields)
    + [T.StructField("record_ts", T.LongType())]
)

# One decision per settled transaction with the account state after it.
LEDGER_COLUMNS = [
    "account_id", "seq", "transaction_id", "transaction_type", "value", "status", "reason",
    "processed_timestamp", "current_balance", "last_update_timestamp", "last_transaction_update_id",
]

# Columns of a message-log reader (the layout Spark's Kafka source produces).
KEYED_LOG = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

# Topic names used by the settlement service.
TOPIC_TRANSACTIONS = "account-transactions"
TOPIC_BY_ACCOUNT = "account-transactions-by-account"
TOPIC_LEDGER = "processed-account-transactions"
TOPIC_BALANCES = "account-balance"
TOPIC_PARTITIONS = 10
RETENTION_MS = 604_800_000
