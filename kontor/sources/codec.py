"""JSON wire format of transactions, balances and ledger records.

Decoding reads fields by their exact snake_case names with a fixed schema,
ignores unknown fields, accepts single quotes, unquoted names and numbers
written as strings, and never raises: every record that cannot be used gets a
``cause`` and goes to quarantine instead. Encoding writes snake_case JSON with
null fields left out. Everything is a column expression (``from_json``,
``to_json``), so decoding runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kontor.functions.ids import ulid_millis
from kontor.functions.times import epoch_millis
from kontor.schemas import BALANCE_TYPE, STATUSES, TRANSACTION_TYPES, VALUE_TYPE

JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "true",
    "allowUnquotedFieldNames": "true",
}

# JSON number grammar; a quoted amount must also look like this to be accepted.
PLAIN_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
VALUE_LIMIT = 10 ** 12
#: An amount with commas between groups of three digits.
GROUPED_NUMBER = r"^-?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]+)?$"
#: Field names that some producers write in camel case.
CAMEL_NAMES = {"account_id": "accountId", "transaction_id": "transactionId", "transaction_type": "transactionType",
               "processed_timestamp": "processedTimestamp"}

_EXACT = "decimal(38,10)"
#: Follows the payload in its array; text after the payload's object breaks the array or moves the marker.
_MARKER = "_end"


def _fields(*names: str, amount: str) -> T.StructType:
    """Text fields, and an amount that keeps its exact digits."""
    return T.StructType([T.StructField(n, T.VariantType() if n == amount else T.StringType()) for n in names])


TXN_JSON = _fields("account_id", "transaction_id", "transaction_type", "value", "status", "reason",
                   "processed_timestamp", amount="value")
BALANCE_JSON = _fields("account_id", "current_balance", "last_update_timestamp", "last_transaction_update_id",
                       amount="current_balance")
LEDGER_JSON = T.StructType([T.StructField("transaction", TXN_JSON), T.StructField("balance", BALANCE_JSON)])


def payload_text(value: str = "value") -> Column:
    return F.col(value).cast("string")


def _parse_once(log: DataFrame, carried: list[str], schema: T.StructType) -> DataFrame:
    """Parse each payload once into ``_txt``, with the cause ``_env`` if it is no JSON object.

    The payload is read as the first element of an array that a marker ends, so that
    anything but white space around its object is noticed. 'empty' is a null or
    zero-length payload or a JSON ``null``; 'malformed' is invalid UTF-8, broken JSON,
    another kind of value, or text beside the object.

    The parsed array comes out of a one-element ``inline`` (a generator), and
    Catalyst never pushes a filter on generated columns below the generator,
    so a filter on the decode ``cause`` cannot copy ``from_json`` into itself.
    """
    element = T.StructType([*schema.fields, T.StructField(_MARKER, T.StringType())])
    array = F.concat(F.lit("["), payload_text(), F.lit(f',{{"{_MARKER}":"1"}}]'))
    parsed = F.from_json(array, T.ArrayType(element), JSON_OPTIONS)
    raw, items = F.col("payload"), F.col("_items")
    whole = (F.size(items) == 2) & (F.get(items, F.lit(1))[_MARKER] == "1")
    cause = (F.when(raw.isNull() | (F.length(raw) == 0), F.lit("empty"))
             .when(~F.is_valid_utf8(raw) | ~F.coalesce(whole, F.lit(False)), F.lit("malformed"))
             .when(F.get(items, F.lit(0)).isNull(), F.lit("empty")))
    return (log.select(*carried, F.col("value").alias("payload"), F.inline(F.array(F.struct(parsed.alias("_items")))))
            .select(*carried, "payload", F.get("_items", F.lit(0)).alias("_txt"), cause.alias("_env")))


def _amount(c: str) -> Column:
    """An amount sent as a number or as text, exactly; null if it is neither."""
    return F.try_variant_get(F.col(c), "$", _EXACT)


def _try_long(c: Column) -> Column:
    return c.try_cast("bigint")


def _enum(c: Column, allowed) -> Column:
    return F.when(c.isin(*allowed), c)


def _repaired() -> Column:
    """The parsed transaction with its fields mended where a usual fault of producers is plain."""
    text = {name: F.coalesce(F.col(f"_txt.{name}"), F.col(f"_txt.{camel}")) for name, camel in CAMEL_NAMES.items()}
    stamp = text["processed_timestamp"]
    text["processed_timestamp"] = F.when(_try_long(stamp).isNotNull(), stamp).otherwise(
        ulid_millis(text["transaction_id"]).cast("string"))
    amount = F.try_variant_get(F.col("_txt.value"), "$", "string")
    text["value"] = F.when(amount.rlike(GROUPED_NUMBER), F.parse_json(F.concat(F.lit('"'), F.replace(amount, F.lit(","), F.lit("")), F.lit('"')))
                           ).otherwise(F.col("_txt.value"))
    return F.when(F.col("_txt").isNotNull(), F.struct(*[text.get(f.name, F.col(f"_txt.{f.name}")).alias(f.name) for f in TXN_JSON.fields]))


def decode_transactions(log: DataFrame, repair: bool = False) -> DataFrame:
    """Decode a transaction log into typed transactions with a quarantine ``cause``.

    With ``repair``, fields in camel case count where the proper one is missing, amounts
    lose the commas between groups of digits, and a missing time is taken from the
    transaction id.

    Keeps the log's columns, with the raw ``value`` renamed ``payload``, and
    adds the transaction fields, ``record_ts`` (record time in epoch ms) and
    ``cause``: null for a usable record, else the first of 'empty',
    'malformed', 'no_account', 'no_timestamp', 'no_value', 'bad_value'.
    """
    carried = [c for c in log.columns if c != "value"]
    if repair:
        camel = [T.StructField(name, T.StringType()) for name in CAMEL_NAMES.values()]
        staged = _parse_once(log, carried, T.StructType([*TXN_JSON.fields, *camel])).withColumn("_txt", _repaired())
    else:
        staged = _parse_once(log, carried, TXN_JSON)
    raw_value = F.try_variant_get(F.col("_txt.value"), "$", "string")
    exact = _amount("_txt.value")
    typed_value = exact.try_cast(VALUE_TYPE)
    stamp = _try_long(F.col("_txt.processed_timestamp"))
    ttype = F.col("_txt.transaction_type")
    cause = (F.when(F.col("_env").isNotNull(), F.col("_env"))
             .when(F.col("_txt.account_id").isNull(), F.lit("no_account"))
             .when(stamp.isNull(), F.lit("no_timestamp"))
             .when(ttype.isin(*TRANSACTION_TYPES) & raw_value.isNull(), F.lit("no_value"))
             .when(raw_value.isNotNull()
                   & (~raw_value.rlike(PLAIN_NUMBER) | exact.isNull()
                      | (F.abs(exact) >= F.lit(VALUE_LIMIT)) | typed_value.isNull()),
                   F.lit("bad_value")))
    return staged.select(
        *carried, "payload",
        F.col("_txt.account_id").alias("account_id"),
        F.col("_txt.transaction_id").alias("transaction_id"),
        _enum(ttype, TRANSACTION_TYPES).alias("transaction_type"),
        typed_value.alias("value"),
        _enum(F.col("_txt.status"), STATUSES).alias("status"),
        F.col("_txt.reason").alias("reason"),
        stamp.alias("processed_timestamp"),
        epoch_millis("timestamp").alias("record_ts"),
        cause.alias("cause"),
    )


def decode_balances(log: DataFrame) -> DataFrame:
    """Decode a balance log; adds ``tombstone``, balance fields and ``cause``.

    A null payload is a tombstone (fields null, cause null). Empty, invalid,
    truncated or non-object payloads get cause 'empty' or 'malformed'.
    """
    staged = _parse_once(log, list(log.columns), BALANCE_JSON).drop("payload")
    tomb = F.col("value").isNull()
    cause = (F.when(tomb, F.lit(None).cast("string"))
             .when(F.col("_env").isNotNull(), F.col("_env")))

    def field(c: Column) -> Column:
        return F.when(~tomb, c)

    return staged.select(
        *log.columns,
        F.col("key").cast("string").alias("key_text"),
        tomb.alias("tombstone"),
        field(F.col("_txt.account_id")).alias("account_id"),
        field(_amount("_txt.current_balance").try_cast(BALANCE_TYPE)).alias("current_balance"),
        field(_try_long(F.col("_txt.last_update_timestamp"))).alias("last_update_timestamp"),
        field(_try_long(F.col("_txt.last_transaction_update_id"))).alias("last_transaction_update_id"),
        cause.alias("cause"),
    )


def decode_ledger(log: DataFrame) -> DataFrame:
    """Decode ledger records ``{"transaction": {...}, "balance": {...}}`` into flat columns."""
    carried = [c for c in log.columns if c != "value"]
    staged = _parse_once(log, carried, LEDGER_JSON)
    cause = F.col("_env")
    t = "_txt.transaction."
    return staged.select(
        *carried, "payload",
        F.col(t + "account_id").alias("account_id"),
        F.col(t + "transaction_id").alias("transaction_id"),
        _enum(F.col(t + "transaction_type"), TRANSACTION_TYPES).alias("transaction_type"),
        _amount("_txt.transaction.value").try_cast(VALUE_TYPE).alias("value"),
        _enum(F.col(t + "status"), STATUSES).alias("status"),
        F.col(t + "reason").alias("reason"),
        _try_long(F.col(t + "processed_timestamp")).alias("processed_timestamp"),
        _amount("_txt.balance.current_balance").try_cast(BALANCE_TYPE).alias("current_balance"),
        _try_long(F.col("_txt.balance.last_update_timestamp")).alias("last_update_timestamp"),
        _try_long(F.col("_txt.balance.last_transaction_update_id")).alias("last_transaction_update_id"),
        cause.alias("cause"),
    )


def utf8(c: Column | str) -> Column:
    """Text as UTF-8 bytes (null stays null)."""
    return F.encode(F.col(c) if isinstance(c, str) else c, "UTF-8")


def json_bytes(*cols: Column | str) -> Column:
    """UTF-8 JSON object of the given columns, null fields left out."""
    return utf8(F.to_json(F.struct(*cols)))


def transaction_json(prefix: str = "") -> Column:
    return json_bytes(*[F.col(prefix + c).alias(c) for c in (
        "account_id", "transaction_id", "transaction_type", "value", "status", "reason",
        "processed_timestamp")])


def balance_json(prefix: str = "") -> Column:
    return json_bytes(*[F.col(prefix + c).alias(c) for c in (
        "account_id", "current_balance", "last_update_timestamp", "last_transaction_update_id")])


def ledger_json() -> Column:
    """Ledger record: the decided transaction and the balance after it."""
    tx = F.struct(*[F.col(c) for c in ("account_id", "transaction_id", "transaction_type", "value",
                                       "status", "reason", "processed_timestamp")]).alias("transaction")
    bal = F.struct(*[F.col(c) for c in ("account_id", "current_balance", "last_update_timestamp",
                                        "last_transaction_update_id")]).alias("balance")
    return utf8(F.to_json(F.struct(tx, bal)))
