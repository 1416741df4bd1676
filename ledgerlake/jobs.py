"""Runnable jobs: one function per report or pipeline step.

Each takes a SparkSession and the folder holding the four bronze tables
(``bronze_customers``, ``bronze_accounts``, ``bronze_merchants`` and
``bronze_transactions`` as Parquet) and returns a DataFrame. Jobs that must
store tables write them in a fresh run folder under the cluster's shared
``spark.checkpoint.dir`` and return what they read back; read-only reports
return a lazy plan over the bronze tables.
"""

from __future__ import annotations

import datetime as dt
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.columns import event_date, micros, utc_date
from ledgerlake.operators import (
    activity, deliveries, exposure, fraud_model, history as hist, marts, merchants as merch, quality, risk,
)
from ledgerlake.operators.dedupe import dedupe_latest as newest_per_key
from ledgerlake.operators.incremental import FactTable, fact_differences, high_watermark_filter as keep_newer
from ledgerlake.plans import gold, silver
from ledgerlake.plans.layers import Layers
from ledgerlake.plans.nightly import score_new_nights
from ledgerlake.plans.replay import replay_batches
from ledgerlake.schemas import INGESTED_AT
from ledgerlake.sources.tables import TableStore, new_run_folder, stored

# The existing fact of the incremental-load reports: bronze rows loaded
# before this instant.
INCREMENT_CUTOFF = datetime(2024, 3, 1, tzinfo=timezone.utc)
LOOKBACK = dt.timedelta(days=3)
STATE_DAY = dt.date(2024, 3, 15)
# The fraud model learns from transactions before this wall-clock time.
MODEL_START = datetime(2024, 4, 1)


def _layers(spark: SparkSession, base_dir: str) -> Layers:
    return Layers.from_folder(spark, base_dir)


def _store(spark: SparkSession, purpose: str) -> TableStore:
    return TableStore(spark, new_run_folder(spark, purpose))


# Silver ------------------------------------------------------------------

def dedupe_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest delivered row per transaction id, deterministic among ties."""
    return newest_per_key(_layers(spark, base_dir).bronze["transactions"], ["transaction_id"])


def silver_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deduplicated raw transactions with the channel normalized and unexpected types and statuses
    flagged; written as the silver table."""
    store = _store(spark, "silver-transactions")
    return store.overwrite(_layers(spark, base_dir).silver_transactions, "silver", "transactions")


def silver_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers from their newest load with names, emails and phones standardized; written as the
    silver table."""
    store = _store(spark, "silver-customers")
    return store.overwrite(_layers(spark, base_dir).silver_customers, "silver", "customers")


def silver_merchants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merchants from their newest load with the category normalized; written as the silver table."""
    store = _store(spark, "silver-merchants")
    return store.overwrite(_layers(spark, base_dir).silver_merchants, "silver", "merchants")


def silver_accounts_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each account's newest snapshot row with the type normalized and unexpected statuses flagged."""
    return _layers(spark, base_dir).silver_accounts_latest


def silver_accounts_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type-2 account history built by applying every snapshot in load order; written with a record
    of applied snapshots."""
    store = _store(spark, "silver-accounts-history")
    return silver.extend_account_history(store, _layers(spark, base_dir).bronze["accounts"])


def silver_accounts_history_null_safe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type-2 account history in which a change to or from NULL also opens a new version."""
    store = _store(spark, "silver-accounts-history-null-safe")
    return silver.extend_account_history(
        store, _layers(spark, base_dir).bronze["accounts"], name="accounts_null_safe", null_safe=True
    )


def scd2_initial_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The versions the first account snapshot opens."""
    return hist.initial_load(_layers(spark, base_dir).prepared_snapshots)


def scd2_snapshot_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each account of the newest snapshot classified against the history of the earlier ones."""
    return hist.snapshot_diff(_layers(spark, base_dir).prepared_snapshots)


def account_history_backfill(spark: SparkSession, base_dir: str, late: int = 1) -> DataFrame:
    """Which account versions change when a snapshot is worked in after all others; by default the second-earliest."""
    store = _store(spark, "history-backfill")
    accounts = _layers(spark, base_dir).bronze["accounts"]
    loads = sorted(r[0] for r in accounts.select(micros(INGESTED_AT)).distinct().collect())
    in_time = accounts.where(~micros(INGESTED_AT).isin(loads[late:late + 1])) if len(loads) > late else accounts
    before = silver.extend_account_history(store, in_time)
    return hist.history_changes(before, silver.extend_account_history(store, accounts))


def scd2_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every recorded account change with the type and status before and after."""
    return hist.change_log(_layers(spark, base_dir).account_history)


def current_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each account's current version."""
    return hist.current_versions(_layers(spark, base_dir).account_history)


def account_state_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each account's recorded version on a given day."""
    return hist.state_as_of(_layers(spark, base_dir).account_history, STATE_DAY)


def account_status_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts per recorded status on each snapshot date."""
    layers = _layers(spark, base_dir)
    dates = layers.bronze["accounts"].select(utc_date(INGESTED_AT).alias("as_of_date")).distinct()
    return hist.status_trend(layers.account_history, dates)


def silver_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """The silver layer job: writes all four silver tables, gates on empty ones, returns row
    counts."""
    store = _store(spark, "silver-refresh")
    return silver.silver_refresh(store, _layers(spark, base_dir).bronze)


# Gold --------------------------------------------------------------------

def staging_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver transactions under gold names, published as a view."""
    store = _store(spark, "staging")
    return store.publish_view(_layers(spark, base_dir).staging_transactions, "gold", "stg_transactions")


def transactions_enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged transactions with merchant attributes, published as a view."""
    store = _store(spark, "enriched")
    return store.publish_view(_layers(spark, base_dir).transactions_enriched, "gold", "int_transactions_enriched")


def fact_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The transaction fact built in full and stored."""
    store = _store(spark, "fact")
    return gold.fact_table(store).full_load(_layers(spark, base_dir).fact)


def dim_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The customer dimension, stored."""
    store = _store(spark, "dim-customers")
    return store.overwrite(_layers(spark, base_dir).dim_customers, "gold", "dim_customers")


def dim_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The account dimension with every version, stored."""
    store = _store(spark, "dim-accounts")
    return store.overwrite(_layers(spark, base_dir).dim_accounts, "gold", "dim_accounts")


def dim_merchant(spark: SparkSession, base_dir: str) -> DataFrame:
    """The merchant dimension, stored."""
    store = _store(spark, "dim-merchant")
    return store.overwrite(_layers(spark, base_dir).dim_merchant, "gold", "dim_merchant")


def fraud_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily fraud metrics per merchant category and channel, stored."""
    store = _store(spark, "fraud-summary")
    return store.overwrite(_layers(spark, base_dir).fraud_summary, "gold", "fraud_summary")


def gold_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """The silver and gold layer jobs in order; returns the row count of each gold table."""
    store = _store(spark, "gold-build")
    layers = _layers(spark, base_dir)
    silver.silver_refresh(store, layers.bronze)
    return gold.gold_build(store, silver.read_silver(store))


def fraud_dashboard_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the layers, then the dashboard's measures with every subtotal from the stored gold tables."""
    store = _store(spark, "fraud-dashboard")
    silver.silver_refresh(store, _layers(spark, base_dir).bronze)
    gold.gold_build(store, silver.read_silver(store))
    return gold.refresh_fraud_dashboard(store)


# Incremental fact ----------------------------------------------------------

def _before_cutoff(layers: Layers) -> Layers:
    return layers.where(F.col(INGESTED_AT) < F.lit(INCREMENT_CUTOFF), entities=("transactions", "merchants"))


def high_watermark_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source fact rows later than the newest row of the fact loaded before the cut-off."""
    layers = _layers(spark, base_dir)
    return keep_newer(layers.fact, _before_cutoff(layers).fact)


def _incremental(spark: SparkSession, base_dir: str, lookback) -> DataFrame:
    store = _store(spark, "fact-incremental")
    layers = _layers(spark, base_dir)
    fact = gold.fact_table(store)
    fact.full_load(_before_cutoff(layers).fact)
    return fact.incremental_load(layers.fact, lookback=lookback)


def fact_incremental_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact loaded before the cut-off, then updated by key above its watermark."""
    return _incremental(spark, base_dir, None)


def fact_incremental_lookback(spark: SparkSession, base_dir: str) -> DataFrame:
    """As the incremental upsert, re-reading a lookback window before the watermark."""
    return _incremental(spark, base_dir, LOOKBACK)


def _replayed(spark: SparkSession, base_dir: str) -> tuple[Layers, FactTable]:
    store = _store(spark, "fact-replay")
    layers = _layers(spark, base_dir)
    fact = gold.fact_table(store)
    replay_batches(store, layers.bronze["transactions"], layers.bronze["merchants"], fact)
    return layers, fact


def fact_daily_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact left by one incremental load per landing batch, in arrival order."""
    return _replayed(spark, base_dir)[1].read()


def fact_compaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """The replayed fact with all its loads folded into one, so that later reads scan each row once."""
    return _replayed(spark, base_dir)[1].compact()


def fact_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """What incremental loading missed or left outdated, which is then repaired in the stored fact."""
    layers, fact = _replayed(spark, base_dir)
    found = stored(fact_differences(fact.read(), layers.fact), "fact-differences")
    fact.replace_rows(found)
    return found.select(
        "transaction_id", event_date("transaction_timestamp").alias("transaction_date"), "difference", "changed_columns"
    )


def stale_merchant_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replayed fact rows whose stored merchant attributes differ from the current merchant data."""
    layers, fact = _replayed(spark, base_dir)
    return merch.stale_merchant_attributes(fact.read(), layers.silver_merchants)


# Fraud analytics -------------------------------------------------------------

def fraud_by_risk_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fraud metrics per risk segment of each transaction's current account owner."""
    layers = _layers(spark, base_dir)
    return activity.fraud_by_risk_segment(layers.fact, layers.account_history, layers.dim_customers)


def fraud_by_account_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fraud metrics per current account type."""
    layers = _layers(spark, base_dir)
    return activity.fraud_by_account_type(layers.fact, layers.account_history)


def transactions_account_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each transaction with the account version valid on its date."""
    layers = _layers(spark, base_dir)
    return activity.transactions_account_as_of(layers.fact, layers.account_history).select(
        "transaction_id", "account_id", "transaction_date", "account_type", "status", "effective_start_date"
    )


def transactions_on_inactive_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions made while the account was recorded as closed or frozen."""
    layers = _layers(spark, base_dir)
    return activity.transactions_on_inactive_accounts(
        activity.transactions_account_as_of(layers.fact, layers.account_history)
    )


def merchant_fraud_top(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 merchants with the largest fraud exposure."""
    layers = _layers(spark, base_dir)
    return activity.merchant_fraud_top(layers.fact, layers.silver_merchants)


def daily_fraud_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily fraud rate with a trailing seven-day rate over consecutive days."""
    return activity.daily_fraud_trend(_layers(spark, base_dir).fact)


def fraud_calendar_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily fraud summary rolled up to calendar months."""
    layers = _layers(spark, base_dir)
    return activity.fraud_calendar_summary(layers.fraud_summary, marts.dim_date(marts.date_spine(spark)))


def fraud_by_weekday_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions and fraud by day of week and hour of day."""
    return activity.fraud_by_weekday_hour(_layers(spark, base_dir).fact)


def customer_spend_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts, spend and fraud of each customer across current accounts."""
    layers = _layers(spark, base_dir)
    return activity.customer_spend_profile(layers.dim_customers, layers.account_history, layers.fact)


def account_activity_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, amount, merchants, fraud, declines, reversals and active period per account."""
    return activity.account_activity_summary(_layers(spark, base_dir).fact)


def merchant_activity_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, distinct accounts, amount, fraud, declines and reversals per merchant."""
    return activity.merchant_activity_summary(_layers(spark, base_dir).fact)


def merchant_fraud_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each merchant's weekly fraud rate against its trailing four-week rate."""
    return activity.merchant_fraud_drift(_layers(spark, base_dir).fact)


def orphan_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact rows whose merchant or account is missing from the reference data."""
    layers = _layers(spark, base_dir)
    return activity.orphan_transactions(layers.fact, layers.silver_merchants, layers.account_history)


def orphan_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current accounts whose customer is missing."""
    layers = _layers(spark, base_dir)
    return activity.orphan_accounts(layers.account_history, layers.silver_customers)


def shared_contact_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Emails and phones shared by several customers after standardization."""
    return activity.shared_contact_customers(_layers(spark, base_dir).silver_customers)


def linked_customer_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers linked through chains of shared emails and phones, with each group's fraud."""
    layers = _layers(spark, base_dir)
    profile = activity.customer_spend_profile(layers.dim_customers, layers.account_history, layers.fact)
    return activity.linked_customer_groups(layers.silver_customers, profile)


def dataset_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row of data set totals and the overall fraud rate."""
    layers = _layers(spark, base_dir)
    return activity.dataset_summary(layers.silver_customers, layers.account_history, layers.silver_merchants, layers.fact)


# Quality ---------------------------------------------------------------------

def dq_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Named validation checks over silver transactions with pass rates."""
    return quality.dq_report(spark, _layers(spark, base_dir).silver_transactions, "transactions")


def check_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys held by more than one row within one load of a bronze table."""
    return quality.check_unique(_layers(spark, base_dir).bronze)


def check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL counts of every column of every bronze table."""
    return quality.check_not_null(_layers(spark, base_dir).bronze)


def _silver_tables(layers: Layers) -> dict[str, DataFrame]:
    return {
        "customers": layers.silver_customers,
        "accounts": layers.account_history,
        "merchants": layers.silver_merchants,
        "transactions": layers.silver_transactions,
    }


def table_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts of the bronze and silver tables."""
    layers = _layers(spark, base_dir)
    return quality.row_counts(layers.bronze, "bronze").unionByName(
        quality.row_counts(_silver_tables(layers), "silver")
    )


def non_empty_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each silver table holds rows; fails naming the empty ones."""
    store = _store(spark, "non-empty-gate")
    report = store.overwrite(quality.non_empty_report(_silver_tables(_layers(spark, base_dir))), "silver", "_non_empty")
    quality.enforce_non_empty(report.collect())
    return report


def unexpected_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw types and statuses outside the allowed lists, with row counts."""
    layers = _layers(spark, base_dir)
    return quality.unexpected_value_counts(layers.bronze["transactions"], layers.bronze["accounts"])


# Deliveries ------------------------------------------------------------------

def duplicate_delivery_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions delivered more than once, with the fields that changed."""
    return deliveries.duplicate_delivery_report(_layers(spark, base_dir).bronze["transactions"])


def delivery_correction_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions whose status, label or time changed between first and final delivery."""
    return deliveries.delivery_correction_log(_layers(spark, base_dir).bronze["transactions"])


def late_arrival_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and transactions per number of days between event and load."""
    return deliveries.late_arrival_report(_layers(spark, base_dir).bronze["transactions"])


def landing_file_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed file: load time, lines, transactions and event-time range."""
    return deliveries.landing_file_inventory(_layers(spark, base_dir).bronze["transactions"])


def fraud_daily_restatement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each day's fraud figures as first published and as they stand now."""
    return deliveries.fraud_daily_restatement(_layers(spark, base_dir).bronze["transactions"])


def merchant_attribute_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merchant category, risk score and foreign-flag changes between loads."""
    return merch.merchant_attribute_changes(_layers(spark, base_dir).bronze["merchants"])


# Risk ------------------------------------------------------------------------

def account_spend_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each account's exact median amount."""
    return risk.account_spend_baseline(_layers(spark, base_dir).fact)


def account_spend_baseline_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each account's approximate median amount with a bounded rank error."""
    return risk.account_spend_baseline_approx(_layers(spark, base_dir).fact)


def _signals(layers: Layers, keep=()) -> DataFrame:
    return risk.fraud_signals(layers.fact, risk.account_spend_baseline(layers.fact), keep=keep)


def fraud_signals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four explainable fraud signals per transaction."""
    return _signals(_layers(spark, base_dir))


def fraud_risk_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rule-based fraud probability per transaction."""
    return risk.fraud_risk_score(_signals(_layers(spark, base_dir)))


def fraud_signal_lift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observed fraud rate against the rule's probability per signal combination."""
    scored = risk.fraud_risk_score(_signals(_layers(spark, base_dir), keep=("is_fraud",)))
    return risk.fraud_signal_lift(scored)


def fraud_weight_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Maximum-likelihood base rate and signal multipliers fitted to the labels."""
    return risk.fraud_weight_fit(spark, _signals(_layers(spark, base_dir), keep=("is_fraud",)))


def fraud_model_train(spark: SparkSession, base_dir: str, start: datetime = MODEL_START) -> DataFrame:
    """Train a fraud model on the transactions before ``start``, store it, and score all later ones with it."""
    fact = stored(_layers(spark, base_dir).fact, "fraud-model-fact")
    folder = new_run_folder(spark, "fraud-model")
    fraud_model.train_fraud_model(fraud_model.before(fact, start)).save(folder)
    return fraud_model.FraudModel.load(spark, folder).score(fraud_model.from_then_on(fact, start))


def nightly_fraud_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every transaction once, with its first load, against what was known by then.

    The loads before the cut-off are caught up on in one run and the later ones in a second, which starts from
    the stored account sketches.
    """
    store = _store(spark, "nightly-scoring")
    layers = _layers(spark, base_dir)
    for known in (_before_cutoff(layers), layers):
        scores = score_new_nights(store, known.bronze["transactions"], layers.bronze["merchants"])
    return scores


def common_purchase_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merchants where unusually many accounts paid shortly before they were defrauded elsewhere, per week."""
    return exposure.common_purchase_points(_layers(spark, base_dir).fact)


def account_velocity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions and amount of each transaction's account in the hour up to it."""
    return risk.account_velocity(_layers(spark, base_dir).fact)


def merchant_daily_distinct_accounts_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct accounts per merchant and day."""
    return risk.merchant_daily_distinct_accounts_approx(_layers(spark, base_dir).fact)


# Files and streams -----------------------------------------------------------

def daily_csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export silver transactions as daily CSV folders and count what reads back per day."""
    from ledgerlake.sources.csv import export_daily_csv, read_daily_csv

    store = _store(spark, "daily-csv-export")
    silver_txn = store.overwrite(_layers(spark, base_dir).silver_transactions, "silver", "transactions")
    folder = store.path("export", "transactions_by_day")
    export_daily_csv(silver_txn, folder)
    return read_daily_csv(spark, folder).groupBy("day").agg(F.count(F.lit(1)).alias("row_count"))


def _stream(spark: SparkSession, base_dir: str, purpose: str, make_publisher) -> DataFrame:
    from ledgerlake.sources.tables import BRONZE_FILE
    from ledgerlake.streaming.merge import stream_table

    store = _store(spark, f"stream-{purpose}")
    layers = _layers(spark, base_dir)
    schema = layers.bronze["transactions"].schema
    merchants = store.overwrite(layers.silver_merchants, "silver", "merchants")
    return stream_table(
        store, f"{base_dir.rstrip('/')}/{BRONZE_FILE.format(entity='transactions')}", schema,
        make_publisher(store, schema, merchants),
    )


def stream_silver_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver transactions maintained from the raw table read as a stream."""
    from ledgerlake.streaming.merge import SilverPublisher

    return _stream(spark, base_dir, "silver", lambda store, schema, _: SilverPublisher(store, schema))


def stream_fraud_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily fraud summary maintained from the raw stream by signed changes."""
    from ledgerlake.streaming.merge import SummaryPublisher

    return _stream(spark, base_dir, "fraud-summary", SummaryPublisher)


def stream_fact_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The transaction fact kept current from the raw stream by key, with no watermark."""
    from ledgerlake.streaming.merge import FactPublisher

    return _stream(spark, base_dir, "fact", FactPublisher)


def stream_fraud_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts on every transaction that the fraud rule found suspicious in any delivery, raised from the raw stream."""
    from ledgerlake.sources.tables import BRONZE_FILE
    from ledgerlake.streaming.alerts import raise_fraud_alerts

    layers = _layers(spark, base_dir)
    return raise_fraud_alerts(
        _store(spark, "stream-fraud-alerts"), f"{base_dir.rstrip('/')}/{BRONZE_FILE.format(entity='transactions')}",
        layers.bronze["transactions"].schema, layers.silver_merchants, risk.account_spend_baseline(layers.fact))
