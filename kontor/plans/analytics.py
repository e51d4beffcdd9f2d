"""Approximate monitoring reports and the overdraft risk model.

The estimates use Spark's mergeable sketches (HyperLogLog++ for distinct
counts, Greenwald-Khanna summaries for quantiles), which aggregate
partially on each partition and merge after the shuffle. A busy account or
day therefore costs no more than any other group, and the shuffled state is
a few kilobytes per group whatever the data size.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kontor.functions.times import utc_day
from kontor.operators.settle import settle_with_internals
from kontor.plans.settlement import _ledger, _opening, _txns, final_states
from kontor.schemas import CREDIT, DEBIT, OUTCOME_INSUFFICIENT, OUTCOME_STALE
from kontor.session import checkpoint_root

# Rank accuracy of the quantile summaries: 1/10000 of the rows, well inside 1%.
QUANTILE_ACCURACY = 10_000
DISTINCT_RSD = 0.01


def _quantiles(col: str, probs: list[float]):
    return F.percentile_approx(F.col(col).cast("double"), probs, QUANTILE_ACCURACY)


def daily_active_accounts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct accounts per UTC day of arrival (HyperLogLog++, 1% rsd)."""
    t = _txns(spark, data_dir)
    return (t.groupBy(utc_day("record_ts").alias("day"))
            .agg(F.approx_count_distinct("account_id", DISTINCT_RSD).cast("double").alias("accounts_est")))


def value_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of amounts for credits and debits."""
    t = _txns(spark, data_dir).filter(F.col("transaction_type").isin(CREDIT, DEBIT) & F.col("value").isNotNull())
    q = t.groupBy("transaction_type").agg(_quantiles("value", [0.5, 0.9, 0.99]).alias("q"))
    return q.select("transaction_type", *[F.col("q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def arrival_lag_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, 95th and 99th percentile of arrival lag per UTC day."""
    t = (_txns(spark, data_dir).filter(F.col("processed_timestamp").isNotNull())
         .withColumn("lag", F.col("record_ts") - F.col("processed_timestamp")))
    q = t.groupBy(utc_day("record_ts").alias("day")).agg(_quantiles("lag", [0.5, 0.95, 0.99]).alias("q"))
    return q.select("day", *[F.col("q")[i].alias(n) for i, n in enumerate(("p50", "p95", "p99"))])


def heavy_hitter_accounts_approx(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Accounts carrying at least ``share`` of all rows, with their counts.

    One pass with map-side partial counting: each partition emits one count
    per account it holds, so a hot account adds one row per partition to the
    shuffle. The total comes from the same counts as a scalar subquery.
    """
    t = _txns(spark, data_dir).filter(F.col("account_id").isNotNull())
    counts = t.groupBy("account_id").agg(F.count(F.lit(1)).alias("n"))
    total = counts.select(F.sum("n")).scalar()
    return (counts.filter(F.col("n") >= total * F.lit(share))
            .select("account_id", F.col("n").cast("double").alias("rows_est")))


def balance_distribution_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated deciles of the final account balances after settlement."""
    probs = [round(0.1 * i, 1) for i in range(1, 10)]
    finals = final_states(_ledger(spark, data_dir))
    q = finals.agg(_quantiles("current_balance", probs).alias("q"))
    return q.select(F.posexplode("q").alias("i", "balance")).select(
        F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("i") + 1).alias("q"), "balance")


# ---------------------------------------------------------------- overdraft risk


def debit_features(settled: DataFrame, opening: DataFrame) -> DataFrame:
    """Incoming debits with what was known before their day, and whether they bounced.

    Features: the amount, the account's closing balance at the end of the
    previous active day, the amount relative to that balance, and the
    account's earlier share of bounced debits. Before its first active day an
    account's balance is its stored one. The label is the decision the
    debit received (insufficient funds or not); stale debits are left out.
    """
    day = utc_day("processed_timestamp")
    daily = (settled.groupBy("account_id", day.alias("day")).agg(
        F.max_by("current_balance", "seq").alias("close"),
        F.count(F.when(F.col("transaction_type") == F.lit(DEBIT), 1)).alias("debits"),
        F.count(F.when(F.col("outcome") == F.lit(OUTCOME_INSUFFICIENT), 1)).alias("bounced")))
    w = Window.partitionBy("account_id").orderBy("day")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    stored = opening.select("account_id", F.col("current_balance").alias("stored"))
    history = daily.join(stored, "account_id", "left").select(
        "account_id", "day",
        F.coalesce(F.lag("close").over(w), "stored", F.lit(0)).cast("double").alias("prev_close"),
        F.coalesce(F.sum("debits").over(before), F.lit(0)).alias("prior_debits"),
        F.coalesce(F.sum("bounced").over(before), F.lit(0)).alias("prior_bounced"))
    debits = settled.filter((F.col("transaction_type") == F.lit(DEBIT))
                            & (F.col("outcome") != F.lit(OUTCOME_STALE)))
    joined = debits.withColumn("day", day).join(history, ["account_id", "day"])
    amount = F.col("value").cast("double")
    return joined.select(
        "account_id", "seq", "day", "value",
        F.log1p(F.greatest(amount, F.lit(0.0))).alias("log_amount"),
        F.col("prev_close"),
        (amount / (F.abs(F.col("prev_close")) + F.lit(1.0))).alias("amount_to_balance"),
        (F.col("prior_bounced") / (F.col("prior_debits") + F.lit(1.0))).alias("bounce_rate"),
        (F.col("outcome") == F.lit(OUTCOME_INSUFFICIENT)).cast("double").alias("label"))


FEATURES = ["log_amount", "prev_close", "amount_to_balance", "bounce_rate"]


def overdraft_risk_model(spark: SparkSession, data_dir: str, train_share: float = 0.75) -> DataFrame:
    """Learn which debits bounce from settled history; score the later, held-out debits.

    Accounts start from their stored balances. Debits of the first
    ``train_share`` of the days train a logistic regression; the rest are
    scored. Returns every scored debit with its risk, the predicted and the
    actual outcome.
    """
    checkpoint_root(spark)
    opening = _opening(spark, data_dir)
    # read twice: for the debits and for what came before them
    settled = settle_with_internals(_txns(spark, data_dir), opening=opening).checkpoint(eager=True)
    # Training reads the features many times: materialise them once in the
    # checkpoint folder, which also cuts the lineage back to the settlement.
    feats = debit_features(settled, opening).checkpoint(eager=True)
    days = feats.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).first()
    span = (days.hi - days.lo).days
    cutoff = F.date_add(F.lit(days.lo), int(span * train_share))
    train = feats.filter(F.col("day") < cutoff)
    test = feats.filter(F.col("day") >= cutoff)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(labelCol="label", featuresCol="features", maxIter=50, regParam=0.01),
    ]).fit(train)
    return score_debits(test, model.stages[-1])


def score_debits(feats: DataFrame, model) -> DataFrame:
    """Risk of each debit from a fitted logistic regression, as a column expression.

    The linear score and its logistic run inside whole-stage code generation;
    the default 0.5 threshold gives the predicted outcome.
    """
    linear = F.lit(float(model.intercept))
    for name, weight in zip(FEATURES, model.coefficients.toArray().tolist()):
        linear = linear + F.col(name) * F.lit(float(weight))
    risk = F.lit(1.0) / (F.lit(1.0) + F.exp(-linear))
    return feats.select(
        "account_id", "seq", "day", "value", risk.alias("risk"),
        (risk > F.lit(0.5)).alias("predicted_rejection"),
        (F.col("label") == 1.0).alias("rejected"))
