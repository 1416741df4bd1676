"""Common purchase points: merchants where accounts paid shortly before they were defrauded elsewhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.columns import event_date, is_true, safe_ratio
from ledgerlake.operators.risk import epoch_micros

TS = "transaction_timestamp"


def visits_before_fraud(fact: DataFrame, hours: int = 168) -> DataFrame:
    """(account_id, merchant_id, week, defrauded): every visit, and whether fraud at another merchant follows in time.

    Only the nearest later fraud can decide, or, if that is at the visited merchant, the nearest one at a merchant
    other than that. Both are found by running aggregates from the newest row backwards. They run per account and
    stretch of ``hours``, to which the frauds of the next stretch are copied, so a very active account is split by time.
    """
    span = hours * 3_600_000_000
    rows = fact.where(f"account_id is not null and merchant_id is not null and {TS} is not null").select(
        "account_id", "merchant_id", F.date_trunc("week", event_date(TS)).cast("date").alias("week"),
        epoch_micros(TS).alias("t"), is_true("is_fraud").alias("fraud"),
    ).withColumn("stretch", F.floor(F.col("t") / span))
    spread = rows.withColumn("copy", F.explode(F.when(F.col("fraud"), F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))))
    spread = spread.withColumn("stretch", F.col("stretch") - F.col("copy")).withColumn("back", -F.col("t"))

    part = Window.partitionBy("account_id", "stretch")
    # Among frauds in order of time, the next one of another merchant begins a new run of equal merchants.
    newest_first = part.orderBy("back", F.desc("merchant_id"))
    frauds = spread.where("fraud")
    begins = ~F.col("merchant_id").eqNullSafe(F.lead("merchant_id").over(newest_first))
    frauds = frauds.withColumn("begins", begins).withColumn(
        "run", F.count_if("begins").over(newest_first.rowsBetween(Window.unboundedPreceding, -1)))
    start = frauds.where("begins").select(
        "account_id", "stretch", (F.col("run") + 1).alias("run"), F.col("t").alias("other_t"))
    frauds = frauds.join(start, ["account_id", "stretch", "run"], "left")

    columns = ["account_id", "stretch", "merchant_id", "week", "t", "back", "fraud"]
    both = spread.where("not fraud").select(*columns, F.lit(None).cast("long").alias("other_t")).union(
        frauds.select(*columns, "other_t"))
    later = part.orderBy("back").rangeBetween(Window.unboundedPreceding, -1)
    nearest = F.min(F.when(F.col("fraud"), F.struct("t", "merchant_id", "other_t"))).over(later)
    decides = F.when(F.col("next.merchant_id") != F.col("merchant_id"), F.col("next.t")).otherwise(F.col("next.other_t"))
    return both.withColumn("next", nearest).where("not fraud").select(
        "account_id", "merchant_id", "week", is_true(decides - F.col("t") <= span).alias("defrauded"))


def common_purchase_points(fact: DataFrame, hours: int = 168) -> DataFrame:
    """Per merchant and week: accounts that visited, those defrauded elsewhere soon after, and how unusual that share is."""
    accounts = visits_before_fraud(fact, hours).groupBy("merchant_id", "week", "account_id").agg(
        F.max("defrauded").alias("defrauded"))
    counts = accounts.groupBy("merchant_id", "week").agg(
        F.count(F.lit(1)).alias("accounts"), F.count_if("defrauded").alias("defrauded_accounts"))
    weeks = counts.groupBy("week").agg(safe_ratio(F.sum("defrauded_accounts"), F.sum("accounts")).alias("usual"))
    return counts.join(weeks, "week").select(
        "merchant_id", "week", "accounts", "defrauded_accounts",
        safe_ratio(safe_ratio("defrauded_accounts", "accounts"), "usual").alias("lift"))
