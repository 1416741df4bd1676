"""Reports on how transaction lines were delivered: repeats, corrections,
late arrivals and the landing files themselves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.columns import (
    basename, cents, differs, event_date, is_true, money_from_cents, utc_date,
)
from ledgerlake.operators.dedupe import dedupe_latest
from ledgerlake.schemas import INGESTED_AT, SOURCE_FILE, TRANSACTION_COLUMNS

KEY = "transaction_id"


def _repeated(bronze: DataFrame) -> DataFrame:
    """Rows of non-NULL ids held by more than one row.

    The ids are found with a map-side combined count (a hot id costs one row
    per task), and their rows are kept with a semi join, whose skewed
    partitions adaptive execution can split. The aggregates that follow use
    the same key, so they need no further shuffle.
    """
    rows = bronze.where(F.col(KEY).isNotNull())
    repeated = rows.groupBy(KEY).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1).select(KEY)
    return rows.join(repeated, KEY, "left_semi")


def _changed(c: str):
    """A column takes more than one value among the group's rows, NULL counting as a value."""
    col = F.col(c)
    nulls_and_values = (F.count(col) > 0) & (F.count(col) < F.count(F.lit(1)))
    return F.coalesce(F.min(col) != F.max(col), F.lit(False)) | nulls_and_values


def duplicate_delivery_report(bronze: DataFrame) -> DataFrame:
    business = list(TRANSACTION_COLUMNS)
    changed = F.array_compact(F.array(*[
        F.when(_changed(c), F.lit(c)) for c in sorted(business)
    ]))
    return _repeated(bronze).groupBy(KEY).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.countDistinct(SOURCE_FILE).alias("files"),
        F.countDistinct(F.struct(*business)).alias("payloads"),
        F.min(INGESTED_AT).alias("first_ingested_at"),
        F.max(INGESTED_AT).alias("last_ingested_at"),
        changed.alias("changed_fields"),
    )


def delivery_correction_log(bronze: DataFrame) -> DataFrame:
    """Ids whose status, fraud label or time differ between the first and
    the final delivery (the final one being the deduplication survivor).

    Both rows are picked by aggregates: the largest struct of (load time,
    then every other column) is the survivor, and the largest struct of
    (negated load time, then every other column) is the first delivery,
    ties going the same way. Struct comparison puts NULL fields lowest, as
    the deduplication order does, and the aggregates combine map-side.
    """
    rows = _repeated(bronze)
    ties = [c for c in bronze.columns if c not in (KEY, INGESTED_AT)]
    payload = [F.col(c) for c in ties] + [F.col(INGESTED_AT).alias("ingested_at")]
    final = F.max(F.struct(F.col(INGESTED_AT).alias("__order"), *payload)).alias("final")
    first = F.max(F.struct((-F.unix_micros(INGESTED_AT)).alias("__order"), *payload)).alias("first")
    picked = rows.groupBy(KEY).agg(first, final)
    return picked.where(
        differs("first.status", "final.status")
        | differs("first.is_fraud", "final.is_fraud")
        | differs("first.timestamp", "final.timestamp")
    ).select(
        KEY,
        F.col("first.status").alias("first_status"),
        F.col("final.status").alias("final_status"),
        F.col("first.is_fraud").alias("first_is_fraud"),
        F.col("final.is_fraud").alias("final_is_fraud"),
        F.col("first.timestamp").alias("first_timestamp"),
        F.col("final.timestamp").alias("final_timestamp"),
        F.col("first.ingested_at").alias("first_ingested_at"),
        F.col("final.ingested_at").alias("final_ingested_at"),
    )


def late_arrival_report(bronze: DataFrame) -> DataFrame:
    """Rows and transactions per number of days between event date and load date."""
    lag = F.datediff(utc_date(INGESTED_AT), event_date("timestamp"))
    return bronze.groupBy(lag.cast("int").alias("lag_days")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct(KEY).alias("transactions"),
    )


def landing_date(path_col: str = SOURCE_FILE):
    """The first yyyy-MM-dd date in a file name; NULL when there is none or it is no valid date."""
    text = F.regexp_extract(basename(path_col), r"(\d{4}-\d{2}-\d{2})", 1)
    return F.when(text != "", F.try_to_date(text, "yyyy-MM-dd"))


def landing_file_inventory(bronze: DataFrame) -> DataFrame:
    return bronze.groupBy(F.col(SOURCE_FILE).alias("source_file")).agg(
        F.min(INGESTED_AT).alias("ingested_at"),
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct(KEY).alias("distinct_transactions"),
        F.min("timestamp").alias("min_event_time"),
        F.max("timestamp").alias("max_event_time"),
    ).select(
        "source_file",
        landing_date("source_file").alias("landing_date"),
        "ingested_at", "row_count", "distinct_transactions", "min_event_time", "max_event_time",
    )


def survivors_by_day(transactions: DataFrame) -> DataFrame:
    """Every row that was a transaction's newest at the end of some load day, with the days it stayed so.

    ``known_from`` is the UTC date of its load, and ``known_until`` the next one that brought the transaction again
    (NULL while none did). The rows whose interval holds a date are the deduplicated table of that evening.
    """
    loaded = dedupe_latest(transactions.withColumn("known_from", utc_date(INGESTED_AT)), ["transaction_id", "known_from"])
    by_load = Window.partitionBy("transaction_id").orderBy("known_from")
    return loaded.withColumn("known_until", F.lead("known_from").over(by_load))


def fraud_daily_restatement(transactions: DataFrame) -> DataFrame:
    """Each day's fraud figures when they were first published, and now.

    A day is published with the first load after it. Both states come from one pass: rows are summed by
    event day and by the days they were known, which leaves few rows to compare with the publication dates.
    """
    fraud = is_true("is_fraud")
    states = survivors_by_day(transactions).where("timestamp is not null").groupBy(
        event_date("timestamp").alias("transaction_date"), "known_from", "known_until",
    ).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(fraud).alias("fraudulent_transactions"),
        F.coalesce(F.sum(F.when(fraud, cents("amount"))), F.lit(0)).alias("fraud_exposure"),
    )
    loads = transactions.select(utc_date(INGESTED_AT).alias("load_date")).distinct()
    days = states.select("transaction_date").distinct()
    published = days.join(loads, F.col("load_date") > F.col("transaction_date"), "left").groupBy("transaction_date").agg(
        F.min("load_date").alias("published"))
    then = (F.col("known_from") <= F.col("published")) & (
        F.col("known_until").isNull() | (F.col("known_until") > F.col("published")))
    now = F.col("known_until").isNull()

    def total(column: str, state: Column, label: str) -> Column:
        value = F.sum(F.when(state, F.col(column)).otherwise(F.lit(0)))
        if column == "fraud_exposure":
            value = money_from_cents(value)
        known = F.lit(True) if label == "final" else F.max("published").isNotNull()
        return F.when(known, value).alias(f"{label}_{column}")

    measures = ("transactions", "fraudulent_transactions", "fraud_exposure")
    totals = states.join(published, "transaction_date").groupBy("transaction_date").agg(
        *(total(m, state, label) for m in measures for label, state in (("first", then), ("final", now))))
    return totals.where("coalesce(first_transactions, 0) > 0 or final_transactions > 0")
