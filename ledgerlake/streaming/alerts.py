"""Fraud alerts raised as transactions arrive.

Every delivered row is scored by the fraud rule against merchants and account baselines that are stored when the
stream starts for the first time, and stay fixed. A micro-batch keeps one row per alerted transaction, under its own
number, and reads nothing of earlier batches. The alerts table is the least time and the greatest probability over
all batches. Neither depends on order, repeats or batch borders, and a later delivery never withdraws an alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.operators import marts, risk
from ledgerlake.operators import standardize as std
from ledgerlake.schemas import INGESTED_AT
from ledgerlake.sources.tables import TableStore, path_exists
from ledgerlake.streaming.ingest import drain_batches
from ledgerlake.streaming.merge import parquet_stream

ALERTS = "transaction_id string, first_alerted_at timestamp, fraud_prob double"
THRESHOLD = 0.05


def _one_per_transaction(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy("transaction_id").agg(
        F.min("first_alerted_at").alias("first_alerted_at"), F.max("fraud_prob").alias("fraud_prob"))


def read_alerts(store: TableStore) -> DataFrame:
    """One row per alerted transaction; those without an id count as one."""
    path = store.path("gold", "fraud_alerts")
    if not path_exists(store.spark, path):
        return store.spark.createDataFrame([], ALERTS)
    return _one_per_transaction(store.spark.read.schema(ALERTS).parquet(path))


def raise_fraud_alerts(
    store: TableStore,
    source: str,
    schema: T.StructType,
    merchants: DataFrame,
    baselines: DataFrame,
    threshold: float = THRESHOLD,
    rule: risk.RiskRule = risk.DEFAULT_RULE,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Score all raw rows of the table ``source`` that are new, and return the alerts table.

    ``merchants`` (silver merchants) and ``baselines`` (account_id, baseline) count on the first run only.
    """
    known = {}
    for name, df in (("alert_merchants", merchants), ("alert_baselines", baselines)):
        # A stopped write leaves no version, so it is made again.
        known[name] = store.read_version("stream", name)
        if known[name] is None:
            known[name] = store.write_version(df, "stream", name)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        staged = marts.staging_transactions(std.standardize_transactions(batch), keep=(INGESTED_AT,))
        enriched = marts.transactions_enriched(staged, known["alert_merchants"], keep=(INGESTED_AT,))
        signals = risk.fraud_signals(enriched, known["alert_baselines"], rule, keep=(INGESTED_AT,))
        alerts = risk.fraud_risk_score(signals, rule).where(F.col("fraud_prob") >= threshold)
        _one_per_transaction(alerts.withColumnRenamed(INGESTED_AT, "first_alerted_at")).write.mode("overwrite").parquet(
            f"{store.path('gold', 'fraud_alerts')}/batch={batch_id}")

    stream = parquet_stream(store.spark, source, schema, max_files_per_trigger)
    drain_batches(stream, store.path("stream", "alerts_checkpoint"), on_batch)
    return read_alerts(store)
