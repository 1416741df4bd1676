"""Fraud and activity analytics over the transaction fact.

Where a report groups fact rows by an attribute of the account or customer,
the fact is first reduced to one row of partial sums per account (a
map-side combined aggregate), and only those rows are joined to the account
and customer data. The join then moves one row per account instead of every
transaction, and a heavy account is combined before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.columns import (
    cents,
    count_true,
    event_date,
    is_true,
    money_from_cents,
    safe_ratio,
)
from ledgerlake.operators.graph import connected_components
from ledgerlake.operators.history import current_versions, valid_on
from ledgerlake.sources.tables import stored


def _account_partials(fact: DataFrame) -> DataFrame:
    """Per account: rows, amount cents, fraud rows, fraud cents, first and last time."""
    return fact.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(cents("amount")).alias("amount_cents"),
        count_true("is_fraud").alias("frauds"),
        F.sum(F.when(is_true("is_fraud"), cents("amount"))).alias("fraud_cents"),
        F.min("transaction_timestamp").alias("first_ts"),
        F.max("transaction_timestamp").alias("last_ts"),
    )


def _fraud_rollup(partials: DataFrame, group_col: str) -> DataFrame:
    return partials.groupBy(group_col).agg(
        F.sum("n").alias("transactions"),
        money_from_cents(F.sum("amount_cents")).alias("transaction_volume"),
        F.sum("frauds").alias("fraudulent_transactions"),
        money_from_cents(F.coalesce(F.sum("fraud_cents"), F.lit(0))).alias("fraud_exposure"),
        safe_ratio(F.sum("frauds"), F.sum("n")).alias("fraud_rate"),
    )


def fraud_by_account_type(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Fraud metrics per account type of each account's current version."""
    current = current_versions(history).select("account_id", "account_type")
    partials = _account_partials(fact).join(current, "account_id", "left")
    return _fraud_rollup(partials, "account_type")


def fraud_by_risk_segment(fact: DataFrame, history: DataFrame, customers: DataFrame) -> DataFrame:
    """Fraud metrics per risk segment of each account's current owner."""
    current = current_versions(history).select("account_id", "customer_id")
    segments = customers.select("customer_id", "risk_segment")
    partials = (
        _account_partials(fact)
        .join(current, "account_id", "left")
        .join(segments, "customer_id", "left")
    )
    return _fraud_rollup(partials, "risk_segment")


def customer_spend_profile(customers: DataFrame, history: DataFrame, fact: DataFrame) -> DataFrame:
    """Accounts, spend and fraud of each customer across their current accounts."""
    current = current_versions(history).select("account_id", "customer_id")
    accounts = current.groupBy("customer_id").agg(F.count(F.lit(1)).alias("accounts"))
    spend = (
        _account_partials(fact).join(current, "account_id", "inner")
        .groupBy("customer_id")
        .agg(
            F.sum("n").alias("transactions"),
            F.sum("amount_cents").alias("amount_cents"),
            F.sum("frauds").alias("fraudulent_transactions"),
            F.min("first_ts").alias("first_transaction_at"),
            F.max("last_ts").alias("last_transaction_at"),
        )
    )
    return (
        customers.select("customer_id")
        .join(accounts, "customer_id", "left")
        .join(spend, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("accounts", F.lit(0)).cast("long").alias("accounts"),
            F.coalesce("transactions", F.lit(0)).cast("long").alias("transactions"),
            money_from_cents(F.coalesce("amount_cents", F.lit(0))).alias("total_amount"),
            F.coalesce("fraudulent_transactions", F.lit(0)).cast("long").alias("fraudulent_transactions"),
            "first_transaction_at",
            "last_transaction_at",
        )
    )


def account_activity_summary(fact: DataFrame) -> DataFrame:
    return fact.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        money_from_cents(F.sum(cents("amount"))).alias("total_amount"),
        F.countDistinct("merchant_id").alias("merchants"),
        count_true("is_fraud").alias("fraudulent_transactions"),
        F.count_if(F.col("status") == "declined").alias("declined"),
        F.count_if(F.col("status") == "reversed").alias("reversed"),
        F.min("transaction_timestamp").alias("first_transaction_at"),
        F.max("transaction_timestamp").alias("last_transaction_at"),
    )


def merchant_activity_summary(fact: DataFrame) -> DataFrame:
    """Per merchant; the distinct-account count is planned as a two-level
    aggregate keyed by (merchant, account), which spreads a hot merchant's
    rows over many tasks."""
    return fact.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.countDistinct("account_id").alias("accounts"),
        money_from_cents(F.sum(cents("amount"))).alias("total_amount"),
        count_true("is_fraud").alias("fraudulent_transactions"),
        F.count_if(F.col("status") == "declined").alias("declined"),
        F.count_if(F.col("status") == "reversed").alias("reversed"),
    )


def merchant_fraud_top(fact: DataFrame, merchants: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` merchants with the largest fraud exposure (ties by id).

    ``limit`` after ``orderBy`` is planned as a distributed top-k, so only
    ``k`` rows per task reach the final step; the category is looked up for
    those ``k`` rows alone.
    """
    per_merchant = (
        fact.where(F.col("merchant_id").isNotNull())
        .groupBy("merchant_id")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            count_true("is_fraud").alias("fraudulent_transactions"),
            F.coalesce(F.sum(F.when(is_true("is_fraud"), cents("amount"))), F.lit(0)).alias("fraud_cents"),
        )
    )
    top = per_merchant.orderBy(F.col("fraud_cents").desc(), F.col("merchant_id").asc()).limit(k)
    ranked = top.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col("fraud_cents").desc(), F.col("merchant_id").asc())),
    )
    # At most k merchants remain before the merchant table is joined.
    categories = merchants.select("merchant_id", "category").join(
        F.broadcast(ranked.select("merchant_id")), "merchant_id", "left_semi")
    return (
        ranked.join(categories, "merchant_id", "left")
        .select(
            F.col("rank").cast("int").alias("rank"),
            "merchant_id",
            "category",
            "transactions",
            "fraudulent_transactions",
            money_from_cents(F.col("fraud_cents")).alias("fraud_exposure"),
            safe_ratio("fraudulent_transactions", "transactions").alias("fraud_rate"),
        )
    )


def daily_fraud_trend(fact: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Daily fraud rate and a trailing ``trailing_days`` rate over every
    calendar day between the first and the last transaction date.

    The trailing sums are computed by letting each day's counts contribute
    to itself and the following ``trailing_days - 1`` days and aggregating,
    so no step needs all days in one ordered partition.
    """
    daily = (
        fact.where(F.col("transaction_timestamp").isNotNull())
        .groupBy(event_date("transaction_timestamp").alias("transaction_date"))
        .agg(F.count(F.lit(1)).alias("n"), count_true("is_fraud").alias("f"))
    )
    bounds = daily.agg(F.min("transaction_date").alias("lo"), F.max("transaction_date").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("transaction_date"))
    spread = daily.select(
        F.explode(
            F.transform(
                F.sequence(F.lit(0), F.lit(trailing_days - 1)),
                lambda k: F.date_add(F.col("transaction_date"), k),
            )
        ).alias("transaction_date"),
        "n",
        "f",
    )
    trailing = spread.groupBy("transaction_date").agg(F.sum("n").alias("tn"), F.sum("f").alias("tf"))
    out = days.join(daily, "transaction_date", "left").join(trailing, "transaction_date", "left")
    n = F.coalesce("n", F.lit(0)).cast("long")
    f = F.coalesce("f", F.lit(0)).cast("long")
    tn = F.coalesce("tn", F.lit(0))
    tf = F.coalesce("tf", F.lit(0))
    return out.select(
        "transaction_date",
        n.alias("transactions"),
        f.alias("fraudulent_transactions"),
        safe_ratio(f, n).alias("fraud_rate"),
        safe_ratio(tf, tn).alias("trailing_7d_fraud_rate"),
    )


def fraud_calendar_summary(summary: DataFrame, dates: DataFrame) -> DataFrame:
    """Monthly roll-up of the daily fraud summary through the date dimension."""
    joined = summary.join(
        dates.select(F.col("date_day").alias("transaction_date"), "year", "month", "monthname"),
        "transaction_date",
        "inner",
    )
    tx = F.sum("transaction_count")
    fr = F.sum("fraudulent_transactions")
    return joined.groupBy("year", "month", "monthname").agg(
        tx.alias("transactions"),
        money_from_cents(F.sum(cents("transaction_volume"))).alias("transaction_volume"),
        fr.alias("fraudulent_transactions"),
        money_from_cents(F.sum(cents("fraud_exposure"))).alias("fraud_exposure"),
        safe_ratio(fr, tx).alias("fraud_rate"),
    ).select(
        F.col("year").cast("int"), F.col("month").cast("int"), "monthname",
        "transactions", "transaction_volume", "fraudulent_transactions", "fraud_exposure", "fraud_rate",
    )


def fraud_by_weekday_hour(fact: DataFrame) -> DataFrame:
    ts = F.col("transaction_timestamp")
    n = F.count(F.lit(1))
    frauds = count_true("is_fraud")
    return (
        fact.where(ts.isNotNull())
        .groupBy(
            F.dayofweek(event_date(ts)).alias("dayofweek"),
            F.hour(ts).alias("hour"),
        )
        .agg(n.alias("transactions"), frauds.alias("fraudulent_transactions"), safe_ratio(frauds, n).alias("fraud_rate"))
    )


def transactions_account_as_of(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Each fact row with the account version valid on its transaction date.

    An equi-join on the account id with the validity interval as an extra
    condition; versions never overlap, so no fact row is repeated.
    """
    txn = fact.select(
        "transaction_id", "account_id", "transaction_timestamp", "amount",
        event_date("transaction_timestamp").alias("transaction_date"),
    )
    versions = history.select(
        F.col("account_id").alias("v_account_id"),
        "account_type", "status", "effective_start_date", "effective_end_date",
    )
    cond = (F.col("account_id") == F.col("v_account_id")) & valid_on(F.col("transaction_date"))
    return txn.join(versions, cond, "left")


def transactions_on_inactive_accounts(as_of: DataFrame) -> DataFrame:
    return as_of.where(F.col("status").isin("closed", "frozen")).select(
        "transaction_id", "account_id", "transaction_timestamp", "amount",
        F.col("status").alias("account_status"),
    )


def orphan_transactions(fact: DataFrame, merchants: DataFrame, history: DataFrame) -> DataFrame:
    """Fact rows whose merchant or account is missing from the reference data."""
    known_merchants = merchants.select("merchant_id").distinct().withColumn("__m", F.lit(True))
    known_accounts = history.select("account_id").distinct().withColumn("__a", F.lit(True))
    joined = (
        fact.select("transaction_id", "account_id", "merchant_id")
        .join(known_merchants, "merchant_id", "left")
        .join(known_accounts, "account_id", "left")
    )
    no_m = F.col("__m").isNull()
    no_a = F.col("__a").isNull()
    return joined.where(no_m | no_a).select(
        "transaction_id", "account_id", "merchant_id",
        F.when(no_m & no_a, "both").when(no_m, "merchant").otherwise("account").alias("missing"),
    )


def orphan_accounts(history: DataFrame, customers: DataFrame) -> DataFrame:
    """Current accounts whose customer is NULL or unknown."""
    return (
        current_versions(history)
        .join(customers.select("customer_id"), "customer_id", "left_anti")
        .select("account_id", "customer_id", "account_type", "status")
    )


def _contacts(customers: DataFrame) -> DataFrame:
    """Distinct (contact_kind, contact_value, customer_id), without NULL or empty values."""
    kinds = F.array(*(F.struct(F.lit(k).alias("contact_kind"), F.col(k).alias("contact_value")) for k in ("email", "phone")))
    return (
        customers.where(F.col("customer_id").isNotNull())
        .select("customer_id", F.inline(kinds))
        .where(F.col("contact_value") != "")
        .distinct()
    )


def shared_contact_customers(customers: DataFrame) -> DataFrame:
    """Emails and phones held by two or more distinct customers."""
    return (
        _contacts(customers).groupBy("contact_kind", "contact_value")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.array_sort(F.collect_list("customer_id")).alias("customer_ids"),
        )
        .where(F.col("customers") >= 2)
    )


def linked_customer_groups(customers: DataFrame, profile: DataFrame) -> DataFrame:
    """Customers joined by chains of shared emails and phones, with their group's transactions and fraud.

    Every customer of a shared contact is linked to the least id that has it, so a contact
    with many customers gives as many links, not all their pairs.
    """
    contacts = stored(_contacts(customers), "contacts")
    least = (
        contacts.groupBy("contact_kind", "contact_value")
        .agg(F.min("customer_id").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1")
    )
    links = (
        contacts.join(least, ["contact_kind", "contact_value"])
        .select("a", F.col("customer_id").alias("b")).where("a <> b")
    )
    members = connected_components(links).select(
        F.col("node").alias("customer_id"), F.col("component").alias("group_id"))
    totals = members.join(profile, "customer_id").groupBy("group_id").agg(
        F.count(F.lit(1)).alias("group_customers"),
        F.sum("transactions").alias("group_transactions"),
        F.sum("fraudulent_transactions").alias("group_fraudulent_transactions"),
    )
    return members.join(totals, "group_id").select("customer_id", "group_id", *totals.columns[1:])


DASHBOARD_DIMENSIONS = ("month", "merchant_category", "channel", "risk_segment")


def fraud_dashboard(fact: DataFrame, accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Fraud measures for every subset of month, merchant category, channel and the owner's risk segment.

    ``grouped_by`` names the subset; dimensions outside it are NULL. The fact is first
    reduced to one row per account and combination, so the subtotals never see single transactions.
    """
    owners = current_versions(accounts).select("account_id", "customer_id")
    segments = owners.join(customers.select("customer_id", "risk_segment"), "customer_id", "left")
    fraud_cents = F.sum(F.when(is_true("is_fraud"), cents("amount")))
    partials = (
        fact.groupBy(F.trunc(event_date("transaction_timestamp"), "month").alias("month"),
                     "merchant_category", "channel", "account_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(cents("amount")).alias("amount_cents"),
             count_true("is_fraud").alias("frauds"), fraud_cents.alias("fraud_cents"))
        .join(segments.drop("customer_id"), "account_id", "left")
    )
    inside = (F.when(F.grouping(d) == 0, F.lit(d)) for d in DASHBOARD_DIMENSIONS)
    return partials.cube(*DASHBOARD_DIMENSIONS).agg(
        F.concat_ws(",", *inside).alias("grouped_by"),
        F.sum("n").alias("transactions"),
        F.countDistinct("account_id").alias("active_accounts"),
        money_from_cents(F.sum("amount_cents")).alias("transaction_volume"),
        F.sum("frauds").alias("fraudulent_transactions"),
        money_from_cents(F.coalesce(F.sum("fraud_cents"), F.lit(0))).alias("fraud_exposure"),
        safe_ratio(F.sum("frauds"), F.sum("n")).alias("fraud_rate"),
    ).select(
        "grouped_by", *DASHBOARD_DIMENSIONS, "transactions", "active_accounts", "transaction_volume",
        "fraudulent_transactions", "fraud_exposure", "fraud_rate",
    )


def dataset_summary(customers: DataFrame, history: DataFrame, merchants: DataFrame, fact: DataFrame) -> DataFrame:
    """One row of data set totals, built as a union of one-row aggregates, one
    per table, folded into a single row (no join between them)."""
    parts = [
        customers.agg(F.countDistinct("customer_id").alias("customers")),
        history.agg(F.countDistinct("account_id").alias("accounts")),
        merchants.agg(F.countDistinct("merchant_id").alias("merchants")),
        # Counted per day first, so that the fact is read once.
        fact.groupBy(event_date("transaction_timestamp").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), count_true("is_fraud").alias("f"))
        .agg(F.count("day").alias("days"), F.coalesce(F.sum("n"), F.lit(0)).alias("transactions"),
             F.coalesce(F.sum("f"), F.lit(0)).alias("frauds")),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    return stacked.agg(
        *(F.max(c).alias(c) for c in ("customers", "accounts", "merchants", "days", "transactions")),
        safe_ratio(F.max("frauds"), F.max("transactions")).alias("fraud_rate"),
    )


def merchant_fraud_drift(fact: DataFrame, trailing_weeks: int = 4) -> DataFrame:
    """Per merchant and week (weeks start on Monday): the week's fraud rate
    against the merchant's fraud rate over the ``trailing_weeks`` weeks
    before it, and their ratio, to spot merchants whose fraud suddenly rises.

    Weekly counts are first reduced per merchant (map-side combined, so a hot
    merchant costs one row per task); each week's counts are then spread to
    the weeks that trail it and summed, so no window over a merchant's rows
    is needed.
    """
    weekly = (
        fact.where(F.col("merchant_id").isNotNull() & F.col("transaction_timestamp").isNotNull())
        .groupBy("merchant_id", F.date_trunc("week", "transaction_timestamp").cast("date").alias("week_start"))
        .agg(F.count(F.lit(1)).alias("transactions"), count_true("is_fraud").alias("fraudulent_transactions"))
    )
    spread = weekly.select(
        "merchant_id",
        F.explode(F.transform(
            F.sequence(F.lit(1), F.lit(trailing_weeks)),
            lambda k: F.date_add(F.col("week_start"), k * 7),
        )).alias("week_start"),
        F.col("transactions").alias("tn"),
        F.col("fraudulent_transactions").alias("tf"),
    )
    trailing = spread.groupBy("merchant_id", "week_start").agg(F.sum("tn").alias("tn"), F.sum("tf").alias("tf"))
    rate = safe_ratio("fraudulent_transactions", "transactions")
    trailing_rate = safe_ratio("tf", "tn")
    return weekly.join(trailing, ["merchant_id", "week_start"], "left").select(
        "merchant_id", "week_start", "transactions", "fraudulent_transactions",
        rate.alias("fraud_rate"),
        F.coalesce("tn", F.lit(0)).cast("long").alias("trailing_transactions"),
        trailing_rate.alias("trailing_fraud_rate"),
        safe_ratio(rate, trailing_rate).alias("rate_ratio"),
    )
