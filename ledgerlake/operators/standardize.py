"""Silver cleaning: deduplicate each entity, then standardize its text values.

Flags label values outside the allowed lists but never drop a row; the
values themselves stay as they landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import (
    digits_only,
    domain_flag,
    normalize_code,
    normalize_email,
    title_case,
)
from ledgerlake.operators.dedupe import dedupe_latest
from ledgerlake.schemas import (
    ACCOUNT_STATUSES,
    TRANSACTION_STATUSES,
    TRANSACTION_TYPES,
    UNEXPECTED_STATUS,
    UNEXPECTED_TYPE,
)


def standardize_transactions(df: DataFrame) -> DataFrame:
    """Normalize ``channel``; add ``_type_flag`` and ``_status_flag``."""
    return df.withColumns({
        "channel": normalize_code("channel"),
        "_type_flag": domain_flag("type", TRANSACTION_TYPES, UNEXPECTED_TYPE),
        "_status_flag": domain_flag("status", TRANSACTION_STATUSES, UNEXPECTED_STATUS),
    })


def standardize_customers(df: DataFrame) -> DataFrame:
    """Title-case names, trim and lower-case the email, keep only phone digits."""
    return df.withColumns({
        "first_name": title_case("first_name"),
        "last_name": title_case("last_name"),
        "email": normalize_email("email"),
        "phone": digits_only("phone"),
    })


def standardize_accounts(df: DataFrame) -> DataFrame:
    """Normalize ``account_type``; flag statuses outside active/closed/frozen."""
    return df.withColumns({
        "account_type": normalize_code("account_type"),
        "_status_flag": domain_flag("status", ACCOUNT_STATUSES, UNEXPECTED_STATUS),
    })


def standardize_merchants(df: DataFrame) -> DataFrame:
    """Normalize ``category``; unknown categories are kept unflagged."""
    return df.withColumn("category", normalize_code("category"))


def silver_transactions(bronze: DataFrame) -> DataFrame:
    return standardize_transactions(dedupe_latest(bronze, ["transaction_id"]))


def silver_customers(bronze: DataFrame) -> DataFrame:
    return standardize_customers(dedupe_latest(bronze, ["customer_id"]))


def silver_merchants(bronze: DataFrame) -> DataFrame:
    return standardize_merchants(dedupe_latest(bronze, ["merchant_id"]))


def silver_accounts_latest(bronze: DataFrame) -> DataFrame:
    return standardize_accounts(dedupe_latest(bronze, ["account_id"]))


def unexpected_values(df: DataFrame, column: str, allowed, flag: str) -> DataFrame:
    """Distinct raw values of ``column`` outside ``allowed`` with their row counts."""
    c = F.col(column)
    return (
        df.where(c.isNotNull() & ~c.isin(list(allowed)))
        .groupBy(c.alias("raw_value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .withColumn("flag", F.lit(flag))
    )
