"""Nightly scoring against a plain night-by-night version."""

import statistics

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from ledgerlake import jobs
from ledgerlake.operators import marts, risk
from ledgerlake.operators import standardize as std
from ledgerlake.operators.dedupe import dedupe_latest
from ledgerlake.plans.layers import Layers
from ledgerlake.plans.nightly import score_new_nights
from ledgerlake.schemas import INGESTED_AT
from ledgerlake.sources.tables import TableStore


def test_scores_equal_a_plain_replay(spark):
    """Amounts and medians are gathered night by night in Python; signals come from the merchants known by each night."""
    layers = Layers.from_folder(spark, data_dir("odd"))
    rows = dedupe_latest(layers.bronze["transactions"], ["transaction_id", INGESTED_AT]).select(
        "transaction_id", "account_id", "amount", F.unix_micros(INGESTED_AT).alias("night")).collect()
    expected, amounts, nights = {}, {}, {}
    for row in rows:
        nights.setdefault(row.night, []).append(row)
    for night in sorted(nights):
        new = [r for r in nights[night] if r.transaction_id not in expected]
        for r in new:
            known = amounts.get(r.account_id, []) if r.account_id is not None else []
            expected[r.transaction_id] = night, len(known), statistics.median_low(known) if known else None
        for r in new:
            if r.amount is not None:
                amounts.setdefault(r.account_id, []).append(r.amount)
    scores = jobs.nightly_fraud_scoring(spark, data_dir("odd")).withColumn("night", F.unix_micros("scored_at")).collect()
    assert len(scores) == len(expected)
    assert {r.transaction_id: (r.night, r.earlier_amounts, r.baseline) for r in scores} == expected


def test_probabilities_follow_the_rule(spark, tmp_path):
    layers = Layers.from_folder(spark, data_dir("odd"))
    raw, merchants = layers.bronze["transactions"], layers.bronze["merchants"]
    scores = score_new_nights(TableStore(spark, str(tmp_path / "lake")), raw, merchants).cache()
    for night in [r[0] for r in scores.select(F.unix_micros("scored_at")).distinct().orderBy(1).collect()][::40]:
        at = F.timestamp_micros(F.lit(night))
        known = std.silver_merchants(merchants.where(F.col(INGESTED_AT) <= at))
        rows = std.silver_transactions(raw.where(F.col(INGESTED_AT) == at))
        one = scores.where(F.col("scored_at") == at)
        enriched = marts.transactions_enriched(marts.staging_transactions(rows), known)
        signals = risk.signal_columns()
        expected = (enriched.join(one.select(F.col("transaction_id").alias("id"), "baseline"), F.expr("transaction_id <=> id"))
                    .withColumns({s: signals[s] for s in risk.SIGNALS}).select("transaction_id", risk.risk_score()))
        assert expected.exceptAll(one.select("transaction_id", "fraud_prob")).isEmpty() and expected.count() == one.count()


def test_a_stopped_run_scores_nothing_twice(spark, tmp_path, monkeypatch):
    layers = Layers.from_folder(spark, data_dir("sf0.001"))
    raw, merchants = layers.bronze["transactions"], layers.bronze["merchants"]
    middle = raw.agg(F.percentile_approx(F.unix_micros(INGESTED_AT), 0.5)).first()[0]
    early = raw.where(F.unix_micros(INGESTED_AT) <= middle)
    store = TableStore(spark, str(tmp_path / "lake"))
    first = score_new_nights(store, early, merchants).collect()

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    monkeypatch.setattr(store, "write_version", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        score_new_nights(store, raw, merchants)
    monkeypatch.undo()
    both = score_new_nights(store, raw, merchants)
    assert set(first) <= set(both.collect()) and both.groupBy("transaction_id").count().where("count > 1").isEmpty()
    whole = score_new_nights(TableStore(spark, str(tmp_path / "other")), raw, merchants)
    assert both.exceptAll(whole).isEmpty() and whole.count() == both.count() == score_new_nights(store, raw, merchants).count()
