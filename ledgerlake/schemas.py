"""Entity schemas, keys and allowed value lists of the payment data model."""

from __future__ import annotations

from pyspark.sql import types as T

# Allowed values, as the cleaning rules test them (exact, case-sensitive).
TRANSACTION_TYPES = ("purchase", "withdrawal", "transfer", "deposit")
TRANSACTION_STATUSES = ("approved", "declined", "reversed")
ACCOUNT_STATUSES = ("active", "closed", "frozen")
CHANNELS = ("in_person", "web", "mobile", "atm")

UNEXPECTED_TYPE = "unexpected_type"
UNEXPECTED_STATUS = "unexpected_status"

SOURCE_FILE = "_source_file"
INGESTED_AT = "_ingested_at"
LINEAGE = (SOURCE_FILE, INGESTED_AT)

# Landed (business) columns of each entity, in file order.
TRANSACTIONS = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("merchant_id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("channel", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("is_fraud", T.BooleanType()),
])

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("signup_date", T.DateType()),
    T.StructField("risk_segment", T.StringType()),
])

ACCOUNTS = T.StructType([
    T.StructField("account_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("account_type", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("open_date", T.DateType()),
    T.StructField("close_date", T.DateType()),
])

MERCHANTS = T.StructType([
    T.StructField("merchant_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("mcc_code", T.IntegerType()),
    T.StructField("risk_score", T.DoubleType()),
    T.StructField("is_foreign", T.BooleanType()),
])

ENTITY_SCHEMAS = {
    "transactions": TRANSACTIONS,
    "customers": CUSTOMERS,
    "accounts": ACCOUNTS,
    "merchants": MERCHANTS,
}

ENTITY_KEYS = {
    "transactions": "transaction_id",
    "accounts": "account_id",
    "customers": "customer_id",
    "merchants": "merchant_id",
}

ENTITIES = ("customers", "accounts", "merchants", "transactions")

TRANSACTION_COLUMNS = tuple(f.name for f in TRANSACTIONS.fields)

FACT_COLUMNS = (
    "transaction_id", "account_id", "merchant_id", "transaction_type", "amount",
    "channel", "transaction_timestamp", "status", "is_fraud",
    "merchant_category", "merchant_risk_score", "merchant_is_foreign",
)

HISTORY_COLUMNS = (
    "account_id", "customer_id", "account_type", "status", "open_date", "close_date",
    SOURCE_FILE, INGESTED_AT, "_status_flag",
    "effective_start_date", "effective_end_date", "is_current",
)

# Columns whose change opens a new account version.
TRACKED_ACCOUNT_COLUMNS = ("account_type", "status")
