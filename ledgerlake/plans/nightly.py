"""Nightly fraud scoring: every transaction once, against what was known when it landed.

What is known of an account is a quantile sketch of the amounts scored so far. Sketches merge, so a new night is added
to the stored ones and no earlier transaction is read again. Several nights that wait together are scored in
one pass: each account's sketch takes in its amounts in order of the nights, and every night sees those before it.

A run stores its scores under the number of the next version of the account sketches, and that version goes live last.
If a run stops before, the next one replaces its scores, so nothing is scored twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.columns import differs, instant, micros
from ledgerlake.operators import risk
from ledgerlake.operators import standardize as std
from ledgerlake.operators.dedupe import dedupe_latest, survivor_order, top_rows
from ledgerlake.operators.marts import staging_transactions
from ledgerlake.schemas import INGESTED_AT
from ledgerlake.sources.tables import BATCH_FOLDER, TableStore, stored

KEY = "transaction_id"
SCORES = "transaction_id string, scored_at timestamp, earlier_amounts long, baseline double, fraud_prob double"
# Medians are exact up to about this many amounts, and within a thousandth of the ranks beyond.
SKETCH_SIZE = 8192


def _merchants_over_time(merchants: DataFrame) -> DataFrame:
    """Every state of each merchant with the load times between which it was the newest."""
    states = std.standardize_merchants(dedupe_latest(merchants, ["merchant_id", INGESTED_AT]))
    following = F.lead(INGESTED_AT).over(Window.partitionBy("merchant_id").orderBy(INGESTED_AT))
    return states.select(
        "merchant_id", F.col("risk_score").alias("merchant_risk_score"), F.col("is_foreign").alias("merchant_is_foreign"),
        F.col(INGESTED_AT).alias("known_from"), following.alias("known_until"))


def _first_deliveries(transactions: DataFrame) -> DataFrame:
    """Each transaction's newest row within the first load that brought it."""
    _, *ties = survivor_order(transactions, [KEY])
    return top_rows(transactions.repartition(KEY), [KEY], [F.col(INGESTED_AT), *ties])


def _not_scored(rows: DataFrame, scores: DataFrame) -> DataFrame:
    """The rows whose id has no score; NULL is one id.

    NULL is looked up on its own, so that the join is by plain ids, by which the rows are dealt out already.
    """
    if not scores.where(F.col(KEY).isNull()).isEmpty():
        rows = rows.where(F.col(KEY).isNotNull())
    return rows.join(scores.select(KEY), KEY, "left_anti")


def _with_baselines(rows: DataFrame, known: DataFrame | None, last: int | None) -> DataFrame:
    """``rows`` with ``earlier_amounts`` and ``baseline``, what earlier nights tell of the account.

    ``known`` has (account_id, amounts, sketch) up to the night ``last``. One row of each account also carries its new
    ``amounts`` and ``sketch``; rows of ``known`` come out for that only, with ``scored`` false. An account has one
    sketch, which takes in night after night, and its median is read once a night.
    """
    size, columns = F.lit(SKETCH_SIZE), [c for c in rows.columns if c != "account_id"]
    rows = rows.withColumns({"scored": F.lit(True), "night": micros(INGESTED_AT)})
    if known is not None:
        before = known.select("account_id", F.lit(False).alias("scored"), F.lit(last).cast("long").alias("night"),
                              F.col("amounts").alias("known_amounts"), F.col("sketch").alias("known_sketch"))
        rows = rows.unionByName(before, allowMissingColumns=True)
    # Rows without an account have no earlier amounts, and need not lie together.
    account = ["account_id", "alone"]
    rows = rows.withColumn("alone", F.when(F.col("account_id").isNull(), F.xxhash64(KEY)))
    by_night = Window.partitionBy(*account).orderBy("night")
    earlier, all_nights = by_night.rangeBetween(Window.unboundedPreceding, -1), by_night.rangeBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)

    def amounts(frame):
        new = F.count("amount").over(frame)
        return new if known is None else new + F.coalesce(F.sum("known_amounts").over(frame), F.lit(0))

    def sketch(frame):
        new = F.kll_sketch_agg_double("amount", size).over(frame)
        return new if known is None else F.kll_sketch_merge_double(F.kll_merge_agg_double("known_sketch", size).over(frame), new)

    ranked = rows.withColumns({
        "earlier_amounts": amounts(earlier), "earlier_sketch": sketch(earlier),
        "all_amounts": amounts(all_nights), "all_sketch": sketch(all_nights),
        "night_before": F.lag("night").over(by_night),
    })
    one = F.col("night_before").isNull() & F.col("account_id").isNotNull()
    median = F.when(differs("night_before", "night") & (F.col("earlier_amounts") > 0),
                    F.kll_sketch_get_quantile_double("earlier_sketch", F.lit(0.5)))
    return ranked.select(
        *columns, *account, "night", "scored", "earlier_amounts", median.alias("median"),
        F.when(one, F.col("all_amounts")).alias("amounts"), F.when(one, F.col("all_sketch")).alias("sketch"),
    ).withColumn("baseline", F.max("median").over(Window.partitionBy(*account, "night"))).drop("alone", "night", "median")


def read_scores(store: TableStore) -> DataFrame:
    """All scores of finished runs."""
    live = store.live_version("gold", "account_sketches")
    if live is None:
        return store.spark.createDataFrame([], SCORES)
    scores = store.spark.read.schema(f"{SCORES}, {BATCH_FOLDER} long").parquet(store.path("gold", "nightly_scores"))
    return scores.where(F.col(BATCH_FOLDER) <= live["version"]).drop(BATCH_FOLDER)


def score_new_nights(store: TableStore, transactions: DataFrame, merchants: DataFrame,
                     rule: risk.RiskRule = risk.DEFAULT_RULE) -> DataFrame:
    """Score the raw transactions of all loads later than those scored before, and return all scores.

    A night is the rows of one load time. Later deliveries of a transaction change neither its score nor any sketch.
    """
    live = store.live_version("gold", "account_sketches")
    last = live["loaded_until"] if live else None
    new = transactions if last is None else transactions.where(F.col(INGESTED_AT) > instant(last))
    loads = [r[0] for r in new.select(micros(INGESTED_AT)).distinct().collect()]
    if not loads:
        return read_scores(store)
    rows = _first_deliveries(new)
    if live:
        rows = _not_scored(rows, read_scores(store))
    staged = staging_transactions(std.standardize_transactions(rows), keep=(INGESTED_AT,)).select(
        KEY, "account_id", "merchant_id", "amount", "channel", "transaction_timestamp", INGESTED_AT)
    # Both the scores and the new sketches are read off these rows.
    nights = stored(_with_baselines(staged, store.read_version("gold", "account_sketches"), last), "nightly-baselines")
    states = _merchants_over_time(merchants)
    at = F.col(INGESTED_AT)
    valid = (F.col("known_from") <= at) & (F.col("known_until").isNull() | (at < F.col("known_until")))
    signals = risk.signal_columns(rule)
    scores = (
        nights.where("scored")
        .join(states.withColumnRenamed("merchant_id", "known_id"), (F.col("merchant_id") == F.col("known_id")) & valid, "left")
        .withColumns({name: signals[name] for name in risk.SIGNALS})
        .select(KEY, at.alias("scored_at"), "earlier_amounts", "baseline",
                risk.risk_score(rule).alias("fraud_prob")))
    version = live["version"] + 1 if live else 1
    scores.write.mode("overwrite").parquet(f"{store.path('gold', 'nightly_scores')}/{BATCH_FOLDER}={version}")
    merged = nights.where("sketch is not null").select("account_id", "amounts", "sketch")
    store.write_version(merged, "gold", "account_sketches", loads=[max(loads)])
    return read_scores(store)
