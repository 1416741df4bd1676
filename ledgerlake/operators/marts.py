"""Gold star schema: staging views, the enriched transactions, dimensions,
the transaction fact and the daily fraud summary."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.columns import (
    cents,
    count_true,
    event_date,
    is_true,
    money_from_cents,
    safe_ratio,
)
from ledgerlake.schemas import FACT_COLUMNS

CUSTOMER_COLUMNS = (
    "customer_id", "first_name", "last_name", "email", "phone", "signup_date", "risk_segment",
)
MERCHANT_COLUMNS = ("merchant_id", "category", "mcc_code", "risk_score", "is_foreign")


def staging_transactions(silver_txn: DataFrame, keep=()) -> DataFrame:
    """Silver transactions under gold names; flags and lineage dropped
    (``keep`` names extra columns to carry along)."""
    return silver_txn.select(
        "transaction_id", "account_id", "merchant_id",
        F.col("type").alias("transaction_type"),
        "amount", "channel",
        F.col("timestamp").alias("transaction_timestamp"),
        "status", "is_fraud", *keep,
    )


def transactions_enriched(staged_txn: DataFrame, silver_merch: DataFrame, keep=()) -> DataFrame:
    """Attach merchant category, risk score and foreign flag by exact id match
    (``keep`` names extra columns to carry along).

    A left join: unknown or NULL merchant ids keep their row with NULL
    attributes. The merchant side is one row per id, so no row is repeated.
    Spark chooses broadcast or sort-merge from the measured size of the
    merchant side, and adaptive execution splits the partition of a hot
    merchant id when it is a sort-merge join.
    """
    merchants = silver_merch.select(
        "merchant_id",
        F.col("category").alias("merchant_category"),
        F.col("risk_score").alias("merchant_risk_score"),
        F.col("is_foreign").alias("merchant_is_foreign"),
    )
    return staged_txn.join(merchants, "merchant_id", "left").select(*FACT_COLUMNS, *keep)


def fact_transactions(enriched: DataFrame) -> DataFrame:
    return enriched.select(*FACT_COLUMNS)


def dim_customers(silver_cust: DataFrame) -> DataFrame:
    return silver_cust.select(*CUSTOMER_COLUMNS)


def dim_merchant(silver_merch: DataFrame) -> DataFrame:
    return silver_merch.select(*MERCHANT_COLUMNS)


def dim_accounts(history: DataFrame) -> DataFrame:
    """Every version of every account with its validity interval."""
    return history.select(
        "account_id", "customer_id", "account_type",
        F.col("status").alias("account_status"),
        "open_date", "close_date",
        "effective_start_date", "effective_end_date", "is_current",
    )


DATE_SPINE_START = dt.date(2023, 1, 1)
DATE_SPINE_END = dt.date(2027, 1, 1)  # exclusive


def date_spine(
    spark: SparkSession,
    start: dt.date = DATE_SPINE_START,
    end: dt.date = DATE_SPINE_END,
) -> DataFrame:
    """One ``date_day`` per day in ``[start, end)``, generated in parallel."""
    days = (end - start).days
    return spark.range(days).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_day")
    )


def dim_date(spine: DataFrame) -> DataFrame:
    d = F.col("date_day")
    return spine.select(
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.monthname(d).alias("monthname"),
        F.dayofmonth(d).alias("day"),
        F.dayofweek(d).alias("dayofweek"),
    )


def fraud_measures(
    amount: str = "amount",
    is_fraud: str = "is_fraud",
    count_name: str = "transaction_count",
) -> list[Column]:
    """Count, volume, fraud count, fraud exposure and fraud rate of a group.

    Money is summed in integer cents. Exposure adds 0 for rows that are not
    fraud, so it is NULL only when every row is fraud without an amount.
    """
    fraud_cents = F.sum(F.when(is_true(is_fraud), cents(amount)).otherwise(F.lit(0)))
    n = F.count(F.lit(1))
    frauds = count_true(is_fraud)
    return [
        n.alias(count_name),
        money_from_cents(F.sum(cents(amount))).alias("transaction_volume"),
        frauds.alias("fraudulent_transactions"),
        money_from_cents(fraud_cents).alias("fraud_exposure"),
        safe_ratio(frauds, n).alias("fraud_rate"),
    ]


def fraud_summary(fact: DataFrame) -> DataFrame:
    """Daily fraud metrics per merchant category and channel.

    Every row counts whatever its type or status; NULLs form their own
    groups. A partial aggregate runs before the shuffle, so the shuffle
    carries one row per group and input partition.
    """
    return (
        fact.groupBy(
            event_date("transaction_timestamp").alias("transaction_date"),
            "merchant_category",
            "channel",
        )
        .agg(*fraud_measures())
    )
