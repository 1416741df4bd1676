"""The gold layer job: staging and enriched views, four dimensions, the
incrementally loaded transaction fact and the daily fraud summary.

The views are queries over silver tables that the lake's catalog keeps. They store no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlake.operators import marts
from ledgerlake.operators.activity import fraud_dashboard
from ledgerlake.operators.incremental import FactTable
from ledgerlake.operators.quality import row_counts
from ledgerlake.plans.catalog import FOLDER, LOADS, Catalog, view_rows
from ledgerlake.sources.tables import TableStore

GOLD_TABLES = ("dim_customers", "dim_accounts", "dim_merchant", "dim_date", "fact_transactions", "fraud_summary")

# Queries over the silver tables, which they name in braces.
VIEWS = {
    "stg_transactions": """
        SELECT transaction_id, account_id, merchant_id, type AS transaction_type, amount, channel,
               timestamp AS transaction_timestamp, status, is_fraud
        FROM {transactions}""",
    "stg_customers": f"""
        SELECT {', '.join(marts.CUSTOMER_COLUMNS)}, _source_file, _ingested_at
        FROM {{customers}}""",
    "stg_accounts": """
        SELECT account_id, customer_id, account_type, status AS account_status, open_date, close_date,
               _source_file, _ingested_at, _status_flag, effective_start_date, effective_end_date, is_current
        FROM {accounts}""",
    "stg_merchants": f"""
        SELECT {', '.join(marts.MERCHANT_COLUMNS)}, _source_file, _ingested_at
        FROM {{merchants}}""",
    "int_transactions_enriched": """
        SELECT t.*, m.category AS merchant_category, m.risk_score AS merchant_risk_score,
               m.is_foreign AS merchant_is_foreign
        FROM {stg_transactions} AS t LEFT JOIN {merchants} AS m ON t.merchant_id = m.merchant_id""",
}

# Incremental loads that the stored fact gathers before they are folded into one.
MAX_LOADS = 30


def fact_table(store: TableStore) -> FactTable:
    return FactTable(store.spark, store.path("gold", "fact_transactions"))


def gold_build(store: TableStore, silver: dict[str, DataFrame]) -> DataFrame:
    """Build gold from the silver tables; returns the row count of each
    written table. The fact is built in full on a first run and loaded
    incrementally above its watermark afterwards."""
    spark = store.spark

    def rows(name: str) -> DataFrame:
        return silver[name] if name in silver else view_rows(spark, VIEWS[name], rows)

    written = {
        "dim_customers": store.overwrite(marts.dim_customers(silver["customers"]), "gold", "dim_customers"),
        "dim_accounts": store.overwrite(marts.dim_accounts(silver["accounts"]), "gold", "dim_accounts"),
        "dim_merchant": store.overwrite(marts.dim_merchant(silver["merchants"]), "gold", "dim_merchant"),
        "dim_date": store.overwrite(marts.dim_date(marts.date_spine(spark)), "gold", "dim_date"),
    }
    stored = fact_table(store)
    stored.load_incremental(marts.fact_transactions(rows("int_transactions_enriched")))
    fact = stored.compact(min_loads=MAX_LOADS)
    if store.register:
        store.register_query("gold", "fact_transactions", stored.sql())
    written["fact_transactions"] = fact
    written["fraud_summary"] = store.overwrite(marts.fraud_summary(fact), "gold", "fraud_summary")
    catalog = Catalog(spark, store.root)
    catalog.publish("silver", {}, VIEWS)
    catalog.publish("gold", {name: LOADS if name == "fact_transactions" else FOLDER for name in written})
    return row_counts(written)


def refresh_fraud_dashboard(store: TableStore) -> DataFrame:
    """Replace the dashboard's table, reading nothing but stored gold tables."""
    report = fraud_dashboard(
        fact_table(store).read(), store.read("gold", "dim_accounts"), store.read("gold", "dim_customers"))
    return store.overwrite(report, "gold", "fraud_dashboard")
