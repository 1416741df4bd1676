"""Replay of the incremental fact load, one load per landing batch.

A batch is the set of bronze transaction rows sharing one ``_ingested_at``.
Run k's source is, in principle, the fact built from every bronze row loaded
up to batch k, with the merchants known by then. Only transactions delivered
in batch k can pass its watermark: any other transaction has the same
surviving row as in run k-1, whose timestamp is at most the watermark that
run left behind. So each run's candidates are its own batch's rows
(deduplicated within the batch, which gives each transaction's newest row),
enriched with the merchant version of that time, and the runs produce
exactly the loads the full sources would.

One job prepares every batch's enriched rows, stored by batch; each run is
then a single scan of its batch folder, the watermark filter and an append.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.columns import instant, micros
from ledgerlake.operators import marts
from ledgerlake.operators import standardize as std
from ledgerlake.operators.dedupe import dedupe_latest
from ledgerlake.operators.incremental import FactTable
from ledgerlake.schemas import FACT_COLUMNS, INGESTED_AT, SOURCE_FILE
from ledgerlake.sources.tables import TableStore

BATCH = "__batch"
VERSION = "__merchant_version"


def _fact(silver_transactions: DataFrame, silver_merchants: DataFrame) -> DataFrame:
    return marts.fact_transactions(
        marts.transactions_enriched(marts.staging_transactions(silver_transactions), silver_merchants)
    )


def enriched_batches(spark, transactions: DataFrame, merchants: DataFrame, batch_times, merchant_times) -> DataFrame:
    """Each batch's newest row per transaction, enriched with the merchant
    data as known at the batch's load time, tagged with the batch number."""
    version_of = [sum(1 for m in merchant_times if m <= t) for t in batch_times]
    batch_map = spark.createDataFrame(
        [(t, i, v) for i, (t, v) in enumerate(zip(batch_times, version_of))],
        T.StructType([
            T.StructField("__micros", T.LongType()),
            T.StructField(BATCH, T.IntegerType()),
            T.StructField(VERSION, T.IntegerType()),
        ]),
    )
    versions = None
    for v, m in enumerate(merchant_times, start=1):
        known = std.silver_merchants(merchants.where(F.col(INGESTED_AT) <= instant(m))).withColumn(VERSION, F.lit(v))
        versions = known if versions is None else versions.unionByName(known)
    # The source file ranks last among equal loads, and the fact has no use for it.
    per_batch = (
        std.standardize_transactions(dedupe_latest(transactions.drop(SOURCE_FILE), ["transaction_id", INGESTED_AT]))
        .withColumn("__micros", micros(INGESTED_AT))
        .join(F.broadcast(batch_map), "__micros")
    )
    staged = marts.staging_transactions(per_batch, keep=(BATCH, VERSION))
    if versions is None:
        enriched = staged.withColumns({
            "merchant_category": F.lit(None).cast("string"),
            "merchant_risk_score": F.lit(None).cast("double"),
            "merchant_is_foreign": F.lit(None).cast("boolean"),
        })
    else:
        attrs = versions.select(
            "merchant_id", VERSION,
            F.col("category").alias("merchant_category"),
            F.col("risk_score").alias("merchant_risk_score"),
            F.col("is_foreign").alias("merchant_is_foreign"),
        )
        enriched = staged.join(attrs, ["merchant_id", VERSION], "left")
    # In order of their ids, rows take less room in the files of their batch.
    return enriched.select(*FACT_COLUMNS, BATCH).sortWithinPartitions(BATCH, "transaction_id")


def replay_batches(
    store: TableStore,
    transactions: DataFrame,
    merchants: DataFrame,
    fact: FactTable,
) -> DataFrame:
    """Run one incremental fact load per batch, in arrival order; returns the
    fact left by the last run."""
    spark = store.spark
    # Load times travel as epoch microseconds (one value per batch).
    batch_times = [r[0] for r in transactions.select(micros(INGESTED_AT)).distinct().orderBy(1).collect()]
    merchant_times = [r[0] for r in merchants.select(micros(INGESTED_AT)).distinct().orderBy(1).collect()]
    prepared = enriched_batches(spark, transactions, merchants, batch_times, merchant_times)
    batches = store.overwrite(prepared, "work", "enriched_batches", partition_by=[BATCH])
    with fact.batched_log():
        for i, t in enumerate(batch_times):
            if fact.is_empty():
                # Nothing loaded yet: the full source of this run.
                everything = transactions.where(F.col(INGESTED_AT) <= instant(t))
                known = merchants.where(F.col(INGESTED_AT) <= instant(t))
                fact.load_full(_fact(std.silver_transactions(everything), std.silver_merchants(known)))
                continue
            fact.load_incremental(batches.where(F.col(BATCH) == i).drop(BATCH))
    return fact.read()
