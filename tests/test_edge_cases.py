"""Literal edge cases for the cleaning, history, fact and quality operators."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import activity, history as hist, marts, risk
from ledgerlake.operators import standardize as std
from ledgerlake.operators.dedupe import dedupe_latest
from ledgerlake.operators.incremental import FactTable, high_watermark_filter, upsert_by_key
from ledgerlake.schemas import FACT_COLUMNS

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
T1 = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)


def test_dedupe_keeps_latest_load(spark):
    df = spark.createDataFrame(
        [("ACC1", "active", T0), ("ACC1", "closed", T1), ("ACC2", "closed", T0)],
        "account_id string, status string, _ingested_at timestamp",
    )
    out = {r.account_id: r.status for r in dedupe_latest(df, ["account_id"]).collect()}
    assert out == {"ACC1": "closed", "ACC2": "closed"}


def test_dedupe_ties_do_not_depend_on_partitioning(spark):
    rows = [("K", "b", T0), ("K", "a", T0), ("K", None, T0), ("K", "c", T0)]
    df = spark.createDataFrame(rows, "k string, v string, _ingested_at timestamp")
    for n in (1, 3, 4):
        got = dedupe_latest(df.repartition(n), ["k"]).collect()
        assert [r.v for r in got] == ["c"]


def test_dedupe_null_keys_and_null_times(spark):
    df = spark.createDataFrame(
        [(None, "x", T0), (None, "y", T1), ("K", "late", None), ("K", "real", T0)],
        "k string, v string, _ingested_at timestamp",
    )
    out = {r.k: r.v for r in dedupe_latest(df, ["k"]).collect()}
    assert out == {None: "y", "K": "real"}


def test_dedupe_is_idempotent(spark):
    df = spark.createDataFrame(
        [("A", 1, T0), ("A", 2, T0), ("B", 1, T1), ("B", 1, T1)], "k string, v int, _ingested_at timestamp"
    )
    once = dedupe_latest(df, ["k"])
    twice = dedupe_latest(once, ["k"])
    assert once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()


def test_customer_standardization(spark):
    df = spark.createDataFrame(
        [("  o'BRIEN mary-JANE ", " A@B.COM ", "+1 (555) 010-2030 x7"), ("\tjOHN", "   ", "ext")],
        "first_name string, email string, phone string",
    ).withColumn("last_name", F.lit(None).cast("string"))
    out = std.standardize_customers(df).collect()
    assert (out[0].first_name, out[0].email, out[0].phone) == ("O'brien Mary-jane", "a@b.com", "155501020307")
    assert (out[1].first_name, out[1].email, out[1].phone, out[1].last_name) == ("\tjohn", "", "", None)


def test_status_flag_is_exact_and_keeps_rows(spark):
    df = spark.createDataFrame([("active",), ("Active",), (None,)], "status string").withColumn(
        "account_type", F.lit(" Checking ")
    )
    out = std.standardize_accounts(df).collect()
    assert [r._status_flag for r in out] == [None, "unexpected_status", None]
    assert {r.account_type for r in out} == {"checking"}


def test_transaction_flags(spark):
    df = spark.createDataFrame(
        [("Purchase", "declined ", " WEB "), ("deposit", "approved", "\tweb"), (None, None, None)],
        "type string, status string, channel string",
    )
    out = std.standardize_transactions(df).collect()
    assert [(r._type_flag, r._status_flag, r.channel) for r in out] == [
        ("unexpected_type", "unexpected_status", "web"),
        (None, None, "\tweb"),
        (None, None, None),
    ]


def _merchants(spark):
    return spark.createDataFrame(
        [("M1", "grocery", 5411, 0.1, False)],
        "merchant_id string, category string, mcc_code int, risk_score double, is_foreign boolean",
    )


def _staged(spark, rows):
    return spark.createDataFrame(
        rows,
        "transaction_id string, account_id string, merchant_id string, transaction_type string, amount double,"
        " channel string, transaction_timestamp timestamp_ntz, status string, is_fraud boolean",
    )


def test_enrichment_keeps_unknown_and_null_merchants(spark):
    ts = dt.datetime(2024, 1, 1, 10)
    staged = _staged(spark, [
        ("T1", "A", "M1", "purchase", 1.0, "web", ts, "approved", False),
        ("T2", "A", "M1 ", "purchase", 1.0, "web", ts, "approved", False),
        ("T3", "A", None, "purchase", 1.0, "web", ts, "approved", False),
    ])
    out = {r.transaction_id: r for r in marts.transactions_enriched(staged, _merchants(spark)).collect()}
    assert len(out) == 3
    assert out["T1"].merchant_category == "grocery"
    assert out["T2"].merchant_category is None and out["T3"].merchant_risk_score is None


def test_fraud_summary_measures(spark):
    ts = dt.datetime(2024, 1, 1, 10)
    fact = _staged(spark, [
        ("T1", "A", "M1", "purchase", 10.0, "web", ts, "approved", True),
        ("T2", "A", "M1", "purchase", 20.0, "web", ts, "approved", False),
        ("T3", "A", "M1", "purchase", 30.0, "web", ts, "approved", None),
    ])
    fact = marts.transactions_enriched(fact, _merchants(spark))
    (row,) = marts.fraud_summary(fact).collect()
    assert (row.transaction_count, row.transaction_volume, row.fraudulent_transactions, row.fraud_exposure) == (3, 60.0, 1, 10.0)
    assert row.fraud_rate == pytest.approx(1 / 3)


def test_money_sums_are_exact(spark):
    ts = dt.datetime(2024, 1, 1, 10)
    fact = marts.transactions_enriched(
        _staged(spark, [(f"T{i}", "A", "M1", "purchase", 0.1, "web", ts, "approved", False) for i in range(10)]),
        _merchants(spark),
    )
    (row,) = marts.fraud_summary(fact.repartition(7)).collect()
    assert row.transaction_volume == 1.0


def _accounts(spark, rows):
    return spark.createDataFrame(
        rows,
        "account_id string, customer_id string, account_type string, status string, open_date date,"
        " close_date date, _source_file string, _ingested_at timestamp",
    )


D = dt.date(2023, 5, 1)
S1 = dt.datetime(2024, 2, 1, 4, tzinfo=dt.timezone.utc)
S2 = dt.datetime(2024, 3, 1, 4, tzinfo=dt.timezone.utc)
S3 = dt.datetime(2024, 3, 1, 9, tzinfo=dt.timezone.utc)


def _history(spark, rows, null_safe=False):
    return hist.build_history(hist.prepare_snapshots(_accounts(spark, rows)), null_safe=null_safe)


def test_scd2_change_closes_and_opens(spark):
    h = _history(spark, [
        ("A", "C", "checking", "active", D, None, "s1", S1),
        ("A", "C", "checking", "frozen", D, None, "s2", S2),
    ]).orderBy("effective_start_date").collect()
    assert [(r.status, r.effective_start_date, r.effective_end_date, r.is_current) for r in h] == [
        ("active", dt.date(2024, 2, 1), dt.date(2024, 3, 1), False),
        ("frozen", dt.date(2024, 3, 1), None, True),
    ]


def test_scd2_unchanged_absent_and_close_date_only(spark):
    h = _history(spark, [
        ("A", "C", "checking", "active", D, None, "s1", S1),
        ("B", "C", "savings", "active", D, None, "s1", S1),
        ("A", "C", "checking", "active", D, dt.date(2024, 5, 1), "s2", S2),
    ]).collect()
    assert len(h) == 2 and all(r.is_current for r in h)
    assert {r.account_id: r.close_date for r in h} == {"A": None, "B": None}


def test_scd2_null_change_is_missed_unless_null_safe(spark):
    rows = [("A", "C", "checking", None, D, None, "s1", S1), ("A", "C", "checking", "frozen", D, None, "s2", S2)]
    assert _history(spark, rows).count() == 1
    assert _history(spark, rows, null_safe=True).count() == 2


def test_scd2_two_changes_in_one_day(spark):
    h = _history(spark, [
        ("A", "C", "checking", "active", D, None, "s1", S1),
        ("A", "C", "checking", "frozen", D, None, "s2", S2),
        ("A", "C", "checking", "closed", D, None, "s3", S3),
    ]).collect()
    assert len(h) == 3
    assert sum(r.is_current for r in h) == 1
    assert any(r.effective_start_date == r.effective_end_date for r in h)


def test_scd2_rejects_null_key(spark):
    with pytest.raises(Exception, match="NULL account_id"):
        _history(spark, [(None, "C", "checking", "active", D, None, "s1", S1)]).collect()


def test_scd2_incremental_equals_one_pass(spark):
    rows = [
        ("A", "C", "checking", "active", D, None, "s1", S1),
        ("B", "C", "savings", None, D, None, "s1", S1),
        ("A", "C", "savings", "active", D, None, "s2", S2),
        ("B", "C", "savings", "frozen", D, None, "s2", S2),
        ("C", "C", "credit", "active", D, None, "s2", S2),
        ("A", "C", "savings", "closed", D, None, "s3", S3),
    ]
    prepared = hist.prepare_snapshots(_accounts(spark, rows))
    whole = hist.build_history(prepared)
    step = None
    for t in (S1, S2, S3):
        step = hist.build_history(prepared.where(F.col("_ingested_at") == F.lit(t)), step)
        step = spark.createDataFrame(step.collect(), step.schema)
    assert whole.exceptAll(step).isEmpty() and step.exceptAll(whole).isEmpty()


def _fact(spark, rows):
    return spark.createDataFrame(
        [r + (None, None, None) for r in rows],
        "transaction_id string, account_id string, merchant_id string, transaction_type string, amount double,"
        " channel string, transaction_timestamp timestamp_ntz, status string, is_fraud boolean,"
        " merchant_category string, merchant_risk_score double, merchant_is_foreign boolean",
    )


def test_high_watermark_is_strict(spark):
    wm = dt.datetime(2024, 1, 10)
    target = _fact(spark, [("T0", "A", "M", "purchase", 1.0, "web", wm, "approved", False)])
    source = _fact(spark, [
        ("T1", "A", "M", "purchase", 1.0, "web", wm - dt.timedelta(hours=1), "approved", False),
        ("T2", "A", "M", "purchase", 1.0, "web", wm, "approved", False),
        ("T3", "A", "M", "purchase", 1.0, "web", wm + dt.timedelta(seconds=1), "approved", False),
        ("T4", "A", "M", "purchase", 1.0, "web", None, "approved", False),
    ])
    assert [r.transaction_id for r in high_watermark_filter(source, target).collect()] == ["T3"]
    assert high_watermark_filter(source, target.limit(0)).count() == 4


def test_fact_table_replaces_by_key_and_loads_empty_target_in_full(spark, tmp_path):
    day = dt.datetime(2024, 1, 10)
    fact = FactTable(spark, str(tmp_path / "fact"))
    fact.full_load(_fact(spark, [
        ("T1", "A", "M", "purchase", 1.0, "web", day, "approved", False),
        (None, "A", "M", "purchase", 2.0, "web", day, "approved", False),
    ]))
    out = fact.incremental_load(_fact(spark, [
        ("T1", "A", "M", "purchase", 5.0, "web", day + dt.timedelta(days=1), "reversed", True),
        (None, "A", "M", "purchase", 7.0, "web", day + dt.timedelta(days=2), "approved", False),
        ("T9", "A", "M", "purchase", 9.0, "web", day - dt.timedelta(days=2), "approved", False),
    ]))
    got = {r.transaction_id: r.amount for r in out.collect()}
    assert got == {"T1": 5.0, None: 7.0}
    empty = FactTable(spark, str(tmp_path / "empty"))
    empty.full_load(_fact(spark, []))
    assert empty.incremental_load(_fact(spark, [("T9", "A", "M", "purchase", 9.0, "web", None, "approved", False)])).count() == 1


def test_upsert_by_key_matches_null_keys(spark):
    day = dt.datetime(2024, 1, 10)
    target = _fact(spark, [(None, "A", "M", "purchase", 1.0, "web", day, "approved", False)])
    rows = _fact(spark, [(None, "A", "M", "purchase", 3.0, "web", day, "approved", False)])
    assert [r.amount for r in upsert_by_key(target, rows).select(*FACT_COLUMNS).collect()] == [3.0]


def test_date_dimension(spark):
    dates = marts.dim_date(marts.date_spine(spark)).orderBy("date_day").collect()
    assert len(dates) == 1461
    first = dates[0]
    assert (first.date_day, first.year, first.quarter, first.month, first.monthname, first.day, first.dayofweek) == (
        dt.date(2023, 1, 1), 2023, 1, 1, "Jan", 1, 1)


def test_signals_are_strict(spark):
    fact = spark.createDataFrame(
        [("T1", "A", 30.0, 0.20, True, "web", dt.datetime(2024, 1, 1, 5, 0, 0)),
         ("T2", "A", 31.0, 0.21, True, "web", dt.datetime(2024, 1, 1, 4, 59, 59)),
         ("T3", None, None, None, None, None, None)],
        "transaction_id string, account_id string, amount double, merchant_risk_score double,"
        " merchant_is_foreign boolean, channel string, transaction_timestamp timestamp_ntz",
    )
    baseline = spark.createDataFrame([("A", 10.0)], "account_id string, baseline double")
    out = {r.transaction_id: r for r in risk.fraud_signals(fact, baseline).collect()}
    assert (out["T1"].high_risk_merchant, out["T1"].night_hours, out["T1"].unusually_large) == (False, False, False)
    assert (out["T2"].high_risk_merchant, out["T2"].night_hours, out["T2"].cross_border_web, out["T2"].unusually_large) == (
        True, True, True, True)
    assert not any([out["T3"].high_risk_merchant, out["T3"].night_hours, out["T3"].cross_border_web, out["T3"].unusually_large])


def test_risk_score_rule(spark):
    df = spark.createDataFrame(
        [(False, False, False, False), (False, True, False, False), (True, True, True, True)],
        "high_risk_merchant boolean, night_hours boolean, cross_border_web boolean, unusually_large boolean",
    )
    probs = [r.fraud_prob for r in risk.fraud_risk_score(df).collect()]
    assert probs == [pytest.approx(0.004), pytest.approx(0.016), 0.95]


def test_exact_median_even_odd_and_repeats(spark):
    df = spark.createDataFrame(
        [("A", 1.0), ("A", 3.0), ("A", 2.0), ("B", 1.0), ("B", 4.0), ("C", 5.0), ("C", 5.0), ("C", 5.0), ("D", None)],
        "account_id string, amount double",
    )
    out = {r.account_id: (r.n_amounts, r.baseline) for r in risk.exact_median(df, "account_id", "amount").collect()}
    assert out == {"A": (3, 2.0), "B": (2, 2.5), "C": (3, 5.0)}


def test_daily_trend_fills_gaps(spark):
    fact = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 1), True), (dt.datetime(2024, 1, 3, 1), False), (None, True)],
        "transaction_timestamp timestamp_ntz, is_fraud boolean",
    )
    rows = activity.daily_fraud_trend(fact).orderBy("transaction_date").collect()
    assert [(r.transactions, r.fraud_rate, r.trailing_7d_fraud_rate) for r in rows] == [
        (1, 1.0, 1.0), (0, None, 1.0), (1, 0.0, 0.5)]


def test_store_registers_catalog_tables(spark, tmp_path):
    from ledgerlake.sources.tables import TableStore

    store = TableStore(spark, str(tmp_path / "lake"), register=True)
    store.overwrite(spark.range(3), "silver", "numbers")
    store.write_version(spark.range(5), "silver", "versioned")
    store.write_version(spark.range(7), "silver", "versioned")
    assert spark.sql("SELECT count(*) AS n FROM silver.numbers").first().n == 3
    assert spark.sql("SELECT count(*) AS n FROM silver.versioned").first().n == 7


def test_velocity_does_not_depend_on_buckets(spark):
    from conftest import data_dir
    from ledgerlake.plans.layers import Layers

    fact = Layers.from_folder(spark, data_dir("sf0.001")).fact
    split = risk.account_velocity(fact, bucket_seconds=7200)
    whole = risk.account_velocity(fact, bucket_seconds=10**9)
    assert split.count() == whole.count()
    assert split.exceptAll(whole).isEmpty() and whole.exceptAll(split).isEmpty()
    with pytest.raises(ValueError):
        risk.account_velocity(fact, window_seconds=7200, bucket_seconds=3600)


def test_a_stopped_load_leaves_the_fact_as_it_was(spark, tmp_path):
    day = dt.datetime(2024, 1, 10)
    path = str(tmp_path / "fact")
    old = _fact(spark, [("T1", "A", "M", "purchase", 1.0, "web", day, "approved", False)])
    new = _fact(spark, [("T1", "A", "M", "purchase", 2.0, "web", day + dt.timedelta(days=1), "approved", False)])
    FactTable(spark, path).load_full(old)
    with pytest.raises(KeyboardInterrupt):
        fact = FactTable(spark, path)
        with fact.batched_log():
            fact.load_incremental(new)
            raise KeyboardInterrupt  # after the data, before the log
    (tmp_path / "fact" / "load_seq=2" / "run=half" / "_temporary").mkdir(parents=True)  # while writing
    again = FactTable(spark, path)
    assert [r.amount for r in again.read().collect()] == [1.0]
    assert [r.amount for r in again.incremental_load(new).collect()] == [2.0]
    assert [r.amount for r in FactTable(spark, path).read().collect()] == [2.0]


def test_a_plain_load_after_a_lookback_uses_the_live_rows_time(spark, tmp_path):
    day = dt.datetime(2024, 1, 10)
    row = lambda key, hours: (key, "A", "M", "purchase", 1.0, "web", day + dt.timedelta(hours=hours), "approved", False)
    fact = FactTable(spark, str(tmp_path / "fact"))
    fact.load_full(_fact(spark, [row("T1", 0), row("T2", 20)]))
    fact.load_incremental(_fact(spark, [row("T2", 10)]), lookback=dt.timedelta(days=1))
    for table in (fact, FactTable(spark, str(tmp_path / "fact"))):
        assert table.watermark() == day + dt.timedelta(hours=10)
    assert fact.incremental_load(_fact(spark, [row("T3", 15), row("T4", 9)])).count() == 3


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_the_watermark_is_the_same_in_every_time_zone(spark, zone):
    day = dt.datetime(2024, 1, 10, 12)
    row = lambda key, hours: (key, "A", "M", "purchase", 1.0, "web", day + dt.timedelta(hours=hours), "approved", False)
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        source = _fact(spark, [row("before", -4), row("same", 0), row("after", 6)])
        assert [r.transaction_id for r in high_watermark_filter(source, _fact(spark, [row("T", 0)])).collect()] == ["after"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_filters_reach_the_scan_after_an_incremental_load(spark, tmp_path):
    day = dt.datetime(2024, 1, 10)
    row = lambda key, hours: (key, "A", "M", "purchase", 1.0, "web", day + dt.timedelta(hours=hours), "approved", False)
    fact = FactTable(spark, str(tmp_path / "fact"))
    fact.load_full(_fact(spark, [row("T1", 0), row("T2", 1)]))
    recent = fact.incremental_load(_fact(spark, [row("T2", 5)])).where("transaction_timestamp > timestamp_ntz'2024-01-10 02:00:00'")
    assert [r.transaction_id for r in recent.collect()] == ["T2"]
    plan = recent._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(transaction_timestamp" in plan


def test_fact_compaction_keeps_the_rows(spark, tmp_path):
    day = dt.datetime(2024, 1, 10)
    fact = FactTable(spark, str(tmp_path / "fact"))
    fact.full_load(_fact(spark, [
        ("T1", "A", "M", "purchase", 1.0, "web", day, "approved", False),
        ("T2", "A", "M", "purchase", 2.0, "web", day, "approved", False),
    ]))
    before = fact.incremental_load(_fact(spark, [
        ("T1", "A", "M", "purchase", 3.0, "web", day + dt.timedelta(days=1), "reversed", True),
    ]))
    before = spark.createDataFrame(before.collect(), before.schema)
    after = fact.compact()
    assert after.exceptAll(before).isEmpty() and before.exceptAll(after).isEmpty()
    assert len(fact.loads()) == 1
    assert FactTable(spark, str(tmp_path / "fact")).read().count() == 2


def test_velocity_leaves_out_what_comes_a_moment_later(spark):
    at = dt.datetime(2024, 1, 10, 12, 0, 0, 100_000)
    fact = _fact(spark, [(k, "A", "M", "purchase", 1.0, "web", at + dt.timedelta(seconds=s), "approved", False)
                         for k, s in (("T1", 0), ("T2", 0.8), ("T3", 3600.5))])
    found = {r.transaction_id: r.transactions_window for r in risk.account_velocity(fact).collect()}
    assert found == {"T1": 1, "T2": 2, "T3": 2}


def test_an_empty_account_id_counts_as_an_account(spark):
    at = dt.datetime(2024, 1, 10)
    fact = _fact(spark, [(str(i), a, "M", "purchase", 1.0, "web", at, "approved", False) for i, a in enumerate(["", "B", "B", None])])
    assert risk.merchant_daily_distinct_accounts_approx(fact).first()["accounts_approx"] == 2


def test_median_of_an_account_with_many_amounts(spark):
    amounts = spark.range(2_000_001).select(F.lit("a").alias("account_id"), (F.col("id") * 7919 % 2_000_001).alias("amount"))
    assert [tuple(r) for r in risk.exact_median(amounts, "account_id", "amount").collect()] == [("a", 2_000_001, 1_000_000.0)]
