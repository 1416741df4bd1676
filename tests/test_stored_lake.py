"""Reports over a stored lake, the fact by name, and the repair of the stored fact."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from ledgerlake import jobs
from ledgerlake.operators.activity import linked_customer_groups
from ledgerlake.operators.incremental import FactTable, fact_differences
from ledgerlake.plans import gold, silver
from ledgerlake.plans.layers import Layers
from ledgerlake.sources.tables import TableStore


def _same(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    """A lake of the tables with odd rows, its fact loaded in two steps."""
    store = TableStore(spark, str(tmp_path_factory.mktemp("stored") / "lake"), register=True)
    bronze = Layers.from_folder(spark, data_dir("odd")).bronze
    for entity, df in bronze.items():
        store.overwrite(df, "bronze", entity)
    middle = bronze["transactions"].agg(F.percentile_approx(F.unix_micros("_ingested_at"), 0.5)).first()[0]
    early = bronze["transactions"].where(F.unix_micros("_ingested_at") <= middle)
    for transactions in (early, bronze["transactions"]):
        silver.silver_refresh(store, {**bronze, "transactions": transactions})
        gold.gold_build(store, silver.read_silver(store))
    yield store
    for layer in ("bronze", "silver", "gold"):
        spark.sql(f"DROP SCHEMA IF EXISTS {layer} CASCADE")


def test_the_fact_by_name_has_the_live_rows(spark, lake):
    fact = gold.fact_table(lake)
    assert len(fact.loads()) == 2
    named = spark.table("gold.fact_transactions")
    assert _same(named, fact.read())
    assert named.groupBy("transaction_id").count().where("count > 1").isEmpty()


@pytest.mark.parametrize("name", ["silver_accounts_latest", "merchant_fraud_top", "dataset_summary", "shared_contact_customers"])
def test_reports_read_the_stored_tables(spark, lake, name):
    # The stored fact may lack late rows, so the expected report starts from it as well.
    report = getattr(jobs, name)
    if name in ("silver_accounts_latest", "shared_contact_customers"):
        assert _same(report(spark, lake.root), report(spark, data_dir("odd")))
    else:
        files = {f.split(lake.root)[1].split("/")[1] for f in report(spark, lake.root).inputFiles()}
        assert files <= {"silver", "gold"} and report(spark, lake.root).count() > 0


def test_a_repaired_fact_equals_the_rebuilt_one(spark, tmp_path):
    schema = "transaction_id string, transaction_timestamp timestamp_ntz, status string"
    day = lambda d: dt.datetime(2024, 1, d)
    rebuilt = spark.createDataFrame(
        [("a", day(1), "approved"), ("b", day(2), "reversed"), ("c", day(1), None), (None, None, "declined")], schema)
    fact = FactTable(spark, str(tmp_path / "fact"), rebuilt.columns)
    fact.load_full(spark.createDataFrame([("a", day(1), "approved"), ("b", day(3), "approved")], schema))
    found = fact_differences(fact.read(), rebuilt)
    rows = {r.transaction_id: (r.difference, r.changed_columns) for r in found.collect()}
    assert rows == {"b": ("outdated", ["transaction_timestamp", "status"]), "c": ("missing", []), None: ("missing", [])}
    fact.replace_rows(found)
    assert _same(fact.read(), rebuilt) and fact.watermark() == day(2)
    assert _same(spark.sql(fact.sql()), rebuilt)
    assert fact_differences(fact.read(), rebuilt).isEmpty()
    assert _same(fact.compact(), rebuilt) and len(fact.loads()) == 1
    assert _same(FactTable(spark, fact.path, rebuilt.columns).read(), rebuilt)


def test_facts_dealt_out_by_key_are_compared_without_another_shuffle(spark, tmp_path):
    rows = spark.range(9).selectExpr("cast(id as string) transaction_id", "timestamp_ntz'2024-01-01' transaction_timestamp")
    fact = FactTable(spark, str(tmp_path / "fact"), rows.columns)
    fact.load_full(rows.limit(1))
    fact.replace_rows(rows)
    fact.replace_rows(rows.limit(2))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = fact_differences(fact.read(), rows.repartition("transaction_id"))
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert found.isEmpty()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # One shuffle deals out each table, and the join needs none.
    assert plan.count("Exchange hashpartitioning(") == 2


def test_chains_of_shared_contacts_form_one_group(spark):
    # Made-up customers: a-b share an email, b-c a phone; d and e share only empty values.
    customers = spark.createDataFrame(
        [("c", None, "2"), ("b", "x@y", "2"), ("a", "x@y", "1"), ("d", "", ""), ("e", "", None), (None, "x@y", "9")],
        "customer_id string, email string, phone string")
    profile = customers.where("customer_id is not null").selectExpr(
        "customer_id", "2L as transactions", "1L as fraudulent_transactions")
    rows = linked_customer_groups(customers, profile).orderBy("customer_id").collect()
    assert [tuple(r) for r in rows] == [(x, "a", 3, 6, 3) for x in "abc"]
