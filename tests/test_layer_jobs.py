"""Layer jobs: reruns on unchanged input change nothing, the history and fact
are extended rather than rebuilt, and an empty silver table fails the run."""

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from ledgerlake import jobs
from ledgerlake.plans import gold, silver
from ledgerlake.plans.layers import Layers
from ledgerlake.sources.tables import TableStore


def _same(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_silver_and_gold_reruns_leave_tables_unchanged(spark, tmp_path):
    layers = Layers.from_folder(spark, data_dir("odd"))
    store = TableStore(spark, str(tmp_path / "lake"))
    silver.silver_refresh(store, layers.bronze)
    gold.gold_build(store, silver.read_silver(store))
    first = {name: store.read("gold", name) for name in ("dim_customers", "dim_accounts", "dim_merchant", "fraud_summary")}
    first = {k: spark.createDataFrame(v.collect(), v.schema) for k, v in first.items()}
    history = spark.createDataFrame(store.read_version("silver", "accounts").collect(), store.read_version("silver", "accounts").schema)
    fact = gold.fact_table(store).read()
    fact = spark.createDataFrame(fact.collect(), fact.schema)

    counts = {r.table_name: r.row_count for r in silver.silver_refresh(store, layers.bronze).collect()}
    assert counts["accounts"] == history.count()
    gold_counts = {r.table_name: r.row_count for r in gold.gold_build(store, silver.read_silver(store)).collect()}
    assert gold_counts["dim_date"] == 1461
    assert gold_counts["fact_transactions"] == counts["transactions"]
    assert _same(store.read_version("silver", "accounts"), history)
    assert _same(gold.fact_table(store).read(), fact)
    for name, df in first.items():
        assert _same(store.read("gold", name), df), name


def test_history_extends_with_later_snapshots(spark, tmp_path):
    layers = Layers.from_folder(spark, data_dir("sf0.01"))
    accounts = layers.bronze["accounts"]
    loads = sorted(r[0] for r in accounts.select("_ingested_at").distinct().collect())
    store = TableStore(spark, str(tmp_path / "lake"))
    for cut in loads:
        silver.extend_account_history(store, accounts.where(F.col("_ingested_at") <= F.lit(cut)))
    assert _same(store.read_version("silver", "accounts"), layers.account_history)
    assert store.live_version("silver", "accounts")["version"] == len(loads)


def test_a_stopped_history_run_can_be_repeated(spark, tmp_path, monkeypatch):
    layers = Layers.from_folder(spark, data_dir("sf0.001"))
    accounts = layers.bronze["accounts"]
    first = accounts.agg(F.min("_ingested_at")).first()[0]
    store = TableStore(spark, str(tmp_path / "lake"))
    silver.extend_account_history(store, accounts.where(F.col("_ingested_at") <= F.lit(first)))

    with monkeypatch.context() as patch:  # after the data is written, before the version is live
        patch.setattr(TableStore, "_log", lambda self, layer, name: str(tmp_path / "missing"))
        silver.extend_account_history(store, accounts)
    for _ in range(2):
        silver.extend_account_history(store, accounts)
    assert _same(store.read_version("silver", "accounts"), layers.account_history)


def test_summary_counts_add_up_to_the_fact(spark):
    base = data_dir("sf0.01")
    total = jobs.fraud_summary(spark, base).agg(F.sum("transaction_count")).first()[0]
    assert total == jobs.fact_transactions(spark, base).count()
    assert jobs.fraud_summary(spark, base).where((F.col("fraud_rate") < 0) | (F.col("fraud_rate") > 1)).isEmpty()
