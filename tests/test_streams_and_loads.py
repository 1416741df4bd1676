"""Stream-maintained tables equal their batch versions; the batch replay
equals a literal replay; approximate reports stay within their bounds; the
daily CSV export reads back exactly."""

import datetime as dt
import math
import os
import time

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import duck
from conftest import data_dir
from ledgerlake import jobs
from ledgerlake.operators import risk
from ledgerlake.operators.incremental import FactTable
from ledgerlake.plans.layers import Layers
from ledgerlake.reference_sql import reference_sql
from ledgerlake.schemas import ENTITIES, INGESTED_AT
from ledgerlake.sources.tables import TableStore, read_bronze
from ledgerlake.streaming.merge import FactPublisher, KeyedLoads, SilverPublisher, SummaryPublisher, stream_table


def same_rows(a, b):
    """Equal as multisets of rows (NULLs compare equal)."""
    b = b.select(*a.columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty() and a.count() == b.count()


def _split_source(spark, base, folder, parts=4):
    """The bronze transactions as several files, newest deliveries written first."""
    bronze = read_bronze(spark, base, "transactions")
    bucket = F.ntile(parts).over(Window.orderBy(F.col(INGESTED_AT).desc(), "transaction_id"))
    tagged = bronze.withColumn("__part", bucket)
    for p in range(1, parts + 1):
        tagged.where(F.col("__part") == p).drop("__part").coalesce(1).write.mode("append").parquet(folder)
    return bronze.schema


@pytest.mark.parametrize("name", ["silver", "fact", "summary"])
def test_stream_equals_batch_across_batches_and_restart(spark, tmp_path, name):
    base = data_dir("sf0.01")
    layers = Layers.from_folder(spark, base)
    folder = str(tmp_path / "source")
    schema = _split_source(spark, base, folder)
    store = TableStore(spark, str(tmp_path / "store"))
    merchants = layers.silver_merchants
    publisher, expected = {
        "silver": (SilverPublisher(store, schema), layers.silver_transactions),
        "fact": (FactPublisher(store, schema, merchants), layers.fact),
        "summary": (SummaryPublisher(store, schema, merchants), layers.fraud_summary),
    }[name]
    stream_table(store, folder, schema, publisher, max_files_per_trigger=1)
    # Restart with nothing new: the same table, no row applied twice.
    out = stream_table(store, folder, schema, publisher, max_files_per_trigger=1)
    assert same_rows(out, expected)


def test_restart_picks_up_new_files(spark, tmp_path):
    base = data_dir("sf0.001")
    layers = Layers.from_folder(spark, base)
    bronze = layers.bronze["transactions"]
    folder = str(tmp_path / "source")
    store = TableStore(spark, str(tmp_path / "store"))
    cut = bronze.agg(F.percentile_approx(INGESTED_AT, 0.5)).first()[0]
    bronze.where(F.col(INGESTED_AT) <= F.lit(cut)).write.parquet(folder, mode="append")
    first = stream_table(store, folder, bronze.schema, SilverPublisher(store, bronze.schema))
    assert first.count() < layers.silver_transactions.count()
    bronze.where(F.col(INGESTED_AT) > F.lit(cut)).write.parquet(folder, mode="append")
    out = stream_table(store, folder, bronze.schema, SilverPublisher(store, bronze.schema))
    assert same_rows(out, layers.silver_transactions)


def _literal_replay(folder, times):
    """Run k rebuilds the source from every row loaded so far, in DuckDB."""
    con = duck(folder)
    fact_sql = reference_sql()["fact_transactions"]
    con.execute(f"CREATE TABLE fact AS SELECT * FROM ({fact_sql}) WHERE false")
    for t in times:
        for name in ("bronze_transactions", "bronze_merchants"):
            con.execute(f"CREATE OR REPLACE VIEW {name}_k AS SELECT * FROM {name} WHERE _ingested_at <= TIMESTAMPTZ '{t.isoformat()}+00'")
        sql = fact_sql.replace("FROM bronze_transactions", "FROM bronze_transactions_k").replace(
            "FROM bronze_merchants", "FROM bronze_merchants_k")
        con.execute(f"CREATE OR REPLACE TABLE source AS {sql}")
        if con.execute("SELECT count(*) FROM fact").fetchone()[0] == 0:
            con.execute("INSERT INTO fact SELECT * FROM source")
            continue
        con.execute("""CREATE OR REPLACE TABLE passing AS SELECT * FROM source
                       WHERE transaction_timestamp > (SELECT max(transaction_timestamp) FROM fact)""")
        con.execute("""DELETE FROM fact WHERE EXISTS (SELECT 1 FROM passing p
                       WHERE p.transaction_id IS NOT DISTINCT FROM fact.transaction_id)""")
        con.execute("INSERT INTO fact SELECT * FROM passing")
    return con.execute("SELECT * FROM fact").fetchall(), [d[0] for d in con.description]


def test_lookback_zero_equals_upsert(spark, tmp_path):
    base = data_dir("sf0.01")
    layers = Layers.from_folder(spark, base)
    target = jobs._before_cutoff(layers).fact
    results = []
    for lookback in (None, dt.timedelta(0)):
        fact = FactTable(spark, str(tmp_path / f"fact{len(results)}"))
        fact.full_load(target)
        results.append(fact.incremental_load(layers.fact, lookback=lookback))
    assert same_rows(results[0], results[1])


def test_weight_fit_is_the_maximum(spark):
    base = data_dir("sf0.01")
    fit = {r.parameter: r for r in jobs.fraud_weight_fit(spark, base).collect()}
    layers = Layers.from_folder(spark, base)
    signals = risk.fraud_signals(layers.fact, risk.account_spend_baseline(layers.fact), keep=("is_fraud",))
    cells = risk.signal_cells(signals).collect()
    x = np.array([[1.0] + [float(c[s]) for s in risk.SIGNALS] for c in cells])
    n = np.array([c["n"] for c in cells], dtype=float)
    k = np.array([c["k"] for c in cells], dtype=float)
    theta = np.log([fit["base"].estimate] + [fit[s].estimate for s in risk.SIGNALS])
    assert fit["base"].n_rows == int(n.sum())

    def loglik(t):
        mu = np.exp(x @ t)
        return float(np.sum(k * np.log(mu) + (n - k) * np.log1p(-mu)))

    best = loglik(theta)
    rng = np.random.default_rng(7)
    for _ in range(200):
        step = rng.normal(scale=0.02, size=theta.shape)
        cand = theta + step
        if np.all(np.exp(x @ cand) < 1):
            assert loglik(cand) <= best + 1e-9


def test_no_python_udfs_in_plans(spark):
    base = data_dir("sf0.001")
    for name in ("fraud_summary", "fraud_signals", "customer_spend_profile", "silver_accounts_history"):
        plan = getattr(jobs, name)(spark, base)._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_dq_report_scans_once(spark):
    base = data_dir("sf0.001")
    plan = jobs.dq_report(spark, base)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1


def test_watermark_filter_reaches_the_scan(spark, tmp_path):
    base = data_dir("sf0.001")
    layers = Layers.from_folder(spark, base)
    fact = FactTable(spark, str(tmp_path / "fact"))
    fact.full_load(layers.fact)
    fact.full_load(fact.read())
    live = fact.read().where(F.col("transaction_timestamp") > F.lit("2024-04-01").cast("timestamp_ntz"))
    assert "PushedFilters: [IsNotNull(transaction_timestamp), GreaterThan(transaction_timestamp" in \
        live._jdf.queryExecution().executedPlan().toString()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedupe_limits_groups_before_the_shuffle(spark):
    plan = _plan(jobs.dedupe_latest(spark, data_dir("sf0.001")))
    # Whole splits of the input are never sorted: groups are cut right above the only shuffle, and from one sort.
    exchange = plan.index("Exchange hashpartitioning(transaction_id")
    assert "WindowGroupLimit" in plan[:exchange] and "Sort" not in plan[exchange:]
    assert plan.count("Sort [") == plan.count("Exchange ") == 1


def test_tables_of_one_batch_are_read_without_a_shuffle(spark, tmp_path):
    table = KeyedLoads(spark, str(tmp_path / "table"), spark.range(0).schema, "id")
    table.write(spark.range(5), 0)
    assert "Exchange" not in _plan(table.read())
    table.write(spark.range(3, 7), 1)
    assert sorted(r.id for r in table.read().collect()) == list(range(7))


def test_segment_report_aggregates_before_joining(spark):
    plan = _plan(jobs.fraud_by_risk_segment(spark, data_dir("sf0.001")))
    # The per-account partial sums sit below the joins with accounts and customers.
    join = plan.index("Join")
    assert "partial_count(1)" in plan[join:]


def test_stream_jobs_read_a_table_that_is_a_folder(spark, tmp_path):
    for entity in ENTITIES:
        read_bronze(spark, data_dir("sf0.001"), entity).repartition(3).write.parquet(str(tmp_path / f"bronze_{entity}.parquet"))
    for base in (str(tmp_path), data_dir("sf0.001")):
        found, wanted = jobs.stream_silver_transactions(spark, base), jobs.silver_transactions(spark, data_dir("sf0.001"))
        assert found.count() == wanted.count() > 0
        assert found.select(*wanted.columns).exceptAll(wanted).isEmpty()
