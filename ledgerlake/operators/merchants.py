"""Merchant reference data over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.columns import differs
from ledgerlake.operators.dedupe import dedupe_latest
from ledgerlake.operators.standardize import standardize_merchants
from ledgerlake.schemas import INGESTED_AT

ATTRIBUTES = ("category", "risk_score", "is_foreign")


def merchant_attribute_changes(bronze_merchants: DataFrame) -> DataFrame:
    """Per merchant and load, the attributes that differ from the merchant's
    previous load (NULLs equal); a load missing the merchant is skipped."""
    per_load = standardize_merchants(dedupe_latest(bronze_merchants, ["merchant_id", INGESTED_AT]))
    w = Window.partitionBy("merchant_id").orderBy(INGESTED_AT)
    seq = per_load.select(
        "merchant_id", INGESTED_AT, *ATTRIBUTES,
        *[F.lag(a).over(w).alias(f"old_{a}") for a in ATTRIBUTES],
        F.lag(INGESTED_AT).over(w).alias("__prev"),
    )
    changed = None
    for a in ATTRIBUTES:
        t = differs(f"old_{a}", a)
        changed = t if changed is None else changed | t
    return seq.where(F.col("__prev").isNotNull() & changed).select(
        "merchant_id",
        F.col(INGESTED_AT).alias("changed_at"),
        "old_category", F.col("category").alias("new_category"),
        "old_risk_score", F.col("risk_score").alias("new_risk_score"),
        "old_is_foreign", F.col("is_foreign").alias("new_is_foreign"),
    )


def stale_merchant_attributes(fact: DataFrame, merchants: DataFrame) -> DataFrame:
    """Fact rows whose stored merchant attributes differ from the current
    merchant data (NULL on one side only counts as a difference)."""
    current = merchants.select(
        "merchant_id",
        F.col("category").alias("current_category"),
        F.col("risk_score").alias("current_risk_score"),
        F.col("is_foreign").alias("current_is_foreign"),
    )
    joined = fact.where(F.col("merchant_id").isNotNull()).join(current, "merchant_id", "left")
    stale = (
        differs("merchant_category", "current_category")
        | differs("merchant_risk_score", "current_risk_score")
        | differs("merchant_is_foreign", "current_is_foreign")
    )
    return joined.where(stale).select(
        "transaction_id", "merchant_id",
        F.col("merchant_category").alias("stored_category"), "current_category",
        F.col("merchant_risk_score").alias("stored_risk_score"), "current_risk_score",
        F.col("merchant_is_foreign").alias("stored_is_foreign"), "current_is_foreign",
    )
