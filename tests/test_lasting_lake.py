"""What a lake keeps between runs: names, account history from late and streamed snapshots, alerts and the fraud model."""

import itertools
import os
import subprocess
import sys

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from ledgerlake import jobs
from ledgerlake.operators import fraud_model, marts, risk
from ledgerlake.operators import standardize as std
from ledgerlake.plans import silver
from ledgerlake.plans.layers import Layers
from ledgerlake.schemas import INGESTED_AT
from ledgerlake.sources.tables import TableStore
from ledgerlake.streaming import accounts as account_stream
from ledgerlake.streaming.alerts import raise_fraud_alerts


def same(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture(scope="module")
def layers(spark):
    return Layers.from_folder(spark, data_dir("odd"))


def loads_of(accounts):
    return sorted(r[0] for r in accounts.select(F.unix_micros(INGESTED_AT)).distinct().collect())


def test_snapshots_give_one_history_in_any_order(spark, layers, tmp_path):
    accounts = layers.bronze["accounts"]
    loads = loads_of(accounts)
    for order in ([1, 0, 3, 2], [3, 2, 1, 0], [2, 0, 1, 3]):
        store = TableStore(spark, str(tmp_path / "".join(map(str, order))))
        for i in range(len(order)):
            known = F.unix_micros(INGESTED_AT).isin([loads[j] for j in order[:i + 1]])
            history = silver.extend_account_history(store, accounts.where(known))
        assert same(history, layers.account_history)
        version = store.live_version("silver", "accounts")["version"]
        silver.extend_account_history(store, accounts)
        assert store.live_version("silver", "accounts")["version"] == version == len(order)
    gone = TableStore(spark, str(tmp_path / "gone"))
    silver.extend_account_history(gone, accounts.where(F.unix_micros(INGESTED_AT) == loads[2]))
    with pytest.raises(RuntimeError, match="came late"):
        silver.extend_account_history(gone, accounts.where(F.unix_micros(INGESTED_AT) == loads[0]))


def test_backfill_lists_every_changed_version(spark, layers):
    accounts = layers.bronze["accounts"]
    late = loads_of(accounts)[1]
    before = Layers({**layers.bronze, "accounts": accounts.where(F.unix_micros(INGESTED_AT) != late)}).account_history

    def ends(history):
        return {(r.account_id, r[INGESTED_AT]): r.effective_end_date for r in history.collect()}

    old, new = ends(before), ends(layers.account_history)
    expected = {(*k, "added" if k not in old else "removed" if k not in new else "redated", old.get(k), new.get(k))
                for k in old.keys() | new.keys() if k not in old or k not in new or old[k] != new[k]}
    assert {tuple(r) for r in jobs.account_history_backfill(spark, data_dir("odd")).collect()} == expected


def write_snapshots(accounts, folder, loads):
    for load in loads:
        (accounts.where(F.unix_micros(INGESTED_AT) == load).select(*account_stream.SNAPSHOT_FILE.names).coalesce(1)
         .write.options(**account_stream.SNAPSHOT_WRITE).csv(f"{folder}/{load}"))


@pytest.mark.parametrize("groups", [[4], [1, 3], [2, 1, 1]])
def test_streamed_snapshots_give_the_batch_history(spark, layers, tmp_path, groups, monkeypatch):
    accounts = layers.bronze["accounts"].withColumn(
        "status", F.when(F.col("account_id").endswith("7"), "").otherwise(F.col("status")))
    loads, store = iter(loads_of(accounts)), TableStore(spark, str(tmp_path / "lake"))
    for i, size in enumerate(groups):
        write_snapshots(accounts, tmp_path / "landing", itertools.islice(loads, size))
        if i == len(groups) - 1:
            # The run stops after the new history went live, and before the stream notes it.
            extend = account_stream.extend_account_history

            def stopping(*args):
                extend(*args)
                raise RuntimeError("stopped")

            monkeypatch.setattr(account_stream, "extend_account_history", stopping)
            with pytest.raises(Exception, match="stopped"):
                account_stream.follow_account_snapshots(store, str(tmp_path / "landing"))
            monkeypatch.undo()
        history = account_stream.follow_account_snapshots(store, str(tmp_path / "landing"), max_files_per_trigger=2)
    assert same(history, Layers({**layers.bronze, "accounts": accounts}).account_history)


def test_alerts_do_not_depend_on_batches(spark, layers, tmp_path):
    raw, merchants = layers.bronze["transactions"], layers.silver_merchants
    baselines = risk.account_spend_baseline(layers.fact)
    staged = marts.staging_transactions(std.standardize_transactions(raw), keep=(INGESTED_AT,))
    scored = risk.fraud_risk_score(risk.fraud_signals(
        marts.transactions_enriched(staged, merchants, keep=(INGESTED_AT,)), baselines, keep=(INGESTED_AT,)))
    expected = scored.where("fraud_prob >= 0.05").groupBy("transaction_id").agg(
        F.min(INGESTED_AT).alias("first_alerted_at"), F.max("fraud_prob").alias("fraud_prob"))
    assert same(jobs.stream_fraud_alerts(spark, data_dir("odd")), expected)

    # In three parts, the newest rows first, with some rows repeated.
    store, table = TableStore(spark, str(tmp_path / "lake")), str(tmp_path / "raw")
    part = F.pmod(F.xxhash64("transaction_id", INGESTED_AT), F.lit(3))
    for i in (2, 0, 1):
        rows = raw.where(part == i)
        rows.union(rows.limit(100)).orderBy(F.desc(INGESTED_AT)).write.mode("append").parquet(table)
        # Merchants and baselines of later runs do not count.
        known = (merchants, baselines) if i == 2 else (merchants.limit(0), baselines.limit(0))
        alerts = raise_fraud_alerts(store, table, raw.schema, *known, max_files_per_trigger=2)
    assert same(alerts, expected)
    with pytest.raises(FileNotFoundError):
        raise_fraud_alerts(store, str(tmp_path / "nothing"), raw.schema, merchants, baselines)


def area_under_curve(scores, labels):
    order = np.unique(scores, return_inverse=True)[1]
    counts = np.bincount(order)
    ranks = (np.cumsum(counts) - (counts - 1) / 2)[order]
    frauds = labels.sum()
    return (ranks[labels].sum() - frauds * (frauds + 1) / 2) / (frauds * (len(labels) - frauds))


def test_the_fraud_model_scores_unseen_transactions(spark, tmp_path):
    fact = Layers.from_folder(spark, data_dir("sf0.01")).fact.cache()
    known, later = fraud_model.before(fact, jobs.MODEL_START), fraud_model.from_then_on(fact, jobs.MODEL_START)
    model = fraud_model.train_fraud_model(known)
    model.save(str(tmp_path / "model"))
    scored = model.score(later)
    again = fraud_model.FraudModel.load(spark, str(tmp_path / "model")).score(later.withColumn("is_fraud", F.lit(True)))
    assert same(scored, again) and scored.where("fraud_prob is null or fraud_prob not between 0 and 1").isEmpty()
    rule = risk.fraud_risk_score(risk.fraud_signals(fact, risk.account_spend_baseline(fact)))
    rows = (later.where("is_fraud is not null").select("transaction_id", "is_fraud").join(scored, "transaction_id")
            .join(rule.select("transaction_id", F.col("fraud_prob").alias("rule_prob")), "transaction_id").toPandas())
    labels = rows.is_fraud.to_numpy(bool)
    assert labels.sum() >= 100
    assert area_under_curve(rows.fraud_prob, labels) >= area_under_curve(rows.rule_prob, labels) - 0.03
    assert 2 / 3 <= rows.fraud_prob.mean() / labels.mean() <= 1.5
    with pytest.raises(ValueError, match="labelled"):
        fraud_model.train_fraud_model(known.limit(0))


def test_the_fraud_model_is_fitted_without_joining_its_rows_again(spark, monkeypatch):
    fitted = []
    fit = fraud_model.LogisticRegression.fit
    monkeypatch.setattr(fraud_model.LogisticRegression, "fit", lambda self, rows: fitted.append(rows) or fit(self, rows))
    fraud_model.train_fraud_model(Layers.from_folder(spark, data_dir("sf0.001")).fact)
    (rows,) = fitted
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan and not rows.isEmpty()
