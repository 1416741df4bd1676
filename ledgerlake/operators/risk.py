"""Rule-based fraud risk: per-account spend baselines, four explainable
signals, the multiplicative risk score, and fitting its weights to labels."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.columns import cents, count_true, event_date, is_true, money_from_cents, safe_ratio

SIGNALS = ("high_risk_merchant", "night_hours", "cross_border_web", "unusually_large")


@dataclass(frozen=True)
class RiskRule:
    """The scoring rule: ``base`` times one weight per active signal, clipped."""

    base: float = 0.004
    high_risk_merchant: float = 6.0
    night_hours: float = 4.0
    cross_border_web: float = 3.0
    unusually_large: float = 5.0
    floor: float = 0.0002
    cap: float = 0.95
    # Signal thresholds.
    risk_score_above: float = 0.20
    night_until_hour: int = 4
    large_multiple: float = 3.0

    def weights(self) -> tuple[float, ...]:
        return tuple(getattr(self, s) for s in SIGNALS)


DEFAULT_RULE = RiskRule()


def exact_median(df: DataFrame, key: str, value: str, accuracy: int = 10_000) -> DataFrame:
    """Exact median of ``value`` per ``key`` (mean of the two middle values
    for an even count), without holding a whole group in one task.

    Pass 1 computes each group's count and a quantile sketch bracket around
    the middle ranks (the sketch's rank error is at most count / accuracy).
    Pass 2 counts the values below the bracket and keeps the distinct values
    inside it with their multiplicities, a set bounded by the sketch error
    rather than the group size, from which the middle values are read off
    exactly. A hot key is combined map-side in both passes.
    """
    v = df.where(F.col(key).isNotNull() & F.col(value).isNotNull()).select(key, value)
    spread = 3.0 / accuracy
    stats = v.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, [max(0.0, 0.5 - spread), min(1.0, 0.5 + spread)], accuracy).alias("b"),
    ).select(
        key, "n",
        F.col("b")[0].alias("lo"), F.col("b")[1].alias("hi"),
        F.floor((F.col("n") + 1) / 2).cast("long").alias("r1"),
        F.floor(F.col("n") / 2 + 1).cast("long").alias("r2"),
    )
    # Values below the bracket collapse into one bucket that carries their count.
    joined = v.join(stats.select(key, "lo", "hi"), key).where(F.col(value) <= F.col("hi"))
    bucket = F.when(F.col(value) < F.col("lo"), F.lit(float("-inf"))).otherwise(F.col(value))
    window_vals = joined.groupBy(key, bucket.alias("__v")).agg(F.count(F.lit(1)).alias("m"))
    cum = Window.partitionBy(key).orderBy("__v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = window_vals.join(stats.select(key, "n", "r1", "r2"), key).withColumn(
        "upto", F.sum("m").over(cum)
    )
    real = F.col("__v") > F.lit(float("-inf"))
    picked = ranked.groupBy(key).agg(
        F.min(F.when(real & (F.col("upto") >= F.col("r1")), F.col("__v"))).alias("v1"),
        F.min(F.when(real & (F.col("upto") >= F.col("r2")), F.col("__v"))).alias("v2"),
        F.max(F.when(~real, F.col("upto"))).alias("below"),
        F.first("r1").alias("r1"),
        F.first("n").alias("n"),
    )
    guard = F.when(
        F.col("v1").isNull() | F.col("v2").isNull() | (F.coalesce("below", F.lit(0)) >= F.col("r1")),
        F.raise_error(F.lit("median bracket missed the middle ranks")),
    )
    return picked.select(
        key,
        F.col("n").alias("n_amounts"),
        F.coalesce(guard.cast("double"), (F.col("v1") + F.col("v2")) / F.lit(2.0)).alias("baseline"),
    )


def account_spend_baseline(fact: DataFrame) -> DataFrame:
    """Each account's median amount over every transaction."""
    return exact_median(fact, "account_id", "amount")


def account_spend_baseline_approx(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median: an actual amount whose rank is within
    count / ``accuracy`` of the middle rank."""
    return (
        fact.where(F.col("account_id").isNotNull() & F.col("amount").isNotNull())
        .groupBy("account_id")
        .agg(
            F.count(F.lit(1)).alias("n_amounts"),
            F.percentile_approx("amount", 0.5, accuracy).alias("baseline_approx"),
        )
    )


def signal_columns(rule: RiskRule = DEFAULT_RULE) -> dict[str, Column]:
    hour = F.hour("transaction_timestamp")
    return {
        "high_risk_merchant": is_true(F.col("merchant_risk_score") > F.lit(rule.risk_score_above)),
        "night_hours": is_true((hour >= 0) & (hour <= rule.night_until_hour)),
        "cross_border_web": is_true(is_true("merchant_is_foreign") & (F.col("channel") == "web")),
        "unusually_large": is_true(F.col("amount") > F.lit(rule.large_multiple) * F.col("baseline")),
    }


def fraud_signals(fact: DataFrame, baseline: DataFrame, rule: RiskRule = DEFAULT_RULE, keep=()) -> DataFrame:
    """Four booleans per fact row; each is false when an input it needs is missing."""
    joined = fact.join(baseline.select("account_id", "baseline"), "account_id", "left")
    signals = signal_columns(rule)
    return joined.select("transaction_id", *keep, *[signals[s].alias(s) for s in SIGNALS])


def risk_score(rule: RiskRule = DEFAULT_RULE) -> Column:
    prob = F.lit(rule.base)
    for s, w in zip(SIGNALS, rule.weights()):
        prob = prob * F.when(F.col(s), F.lit(w)).otherwise(F.lit(1.0))
    return F.least(F.greatest(prob, F.lit(rule.floor)), F.lit(rule.cap))


def fraud_risk_score(signals: DataFrame, rule: RiskRule = DEFAULT_RULE) -> DataFrame:
    return signals.withColumn("fraud_prob", risk_score(rule))


def fraud_signal_lift(scored: DataFrame) -> DataFrame:
    """Observed fraud rate against the rule's probability per signal combination."""
    frauds = count_true("is_fraud")
    labelled = F.count("is_fraud")
    return scored.groupBy(*SIGNALS).agg(
        F.count(F.lit(1)).alias("transactions"),
        labelled.alias("labelled"),
        frauds.alias("frauds"),
        safe_ratio(frauds, labelled).alias("observed_rate"),
        F.max("fraud_prob").alias("rule_prob"),
    ).withColumn("lift", safe_ratio("observed_rate", "rule_prob"))


def signal_cells(signals: DataFrame) -> DataFrame:
    """Labelled rows and frauds per combination of the four signals: the
    sufficient statistics of the multiplicative model (at most 16 rows)."""
    return (
        signals.where(F.col("is_fraud").isNotNull())
        .groupBy(*SIGNALS)
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_fraud")).alias("k"))
    )


def fit_log_binomial(x: np.ndarray, n: np.ndarray, k: np.ndarray) -> np.ndarray:
    """Maximum-likelihood coefficients of log P = x @ theta for binomial
    counts (k successes of n per row), subject to P <= 1 in every row.

    The log-likelihood is concave in theta and the constraints are linear, so
    the maximum is found by Newton's method on a log barrier that is
    tightened geometrically; a row in which every trial succeeds pushes its
    P to the bound 1, which the barrier approaches from inside.
    """
    theta = np.zeros(x.shape[1])
    theta[0] = math.log(max(k.sum(), 0.5) / n.sum())
    if theta[0] >= 0:
        theta[0] = -1e-3

    def objective(t: np.ndarray, weight: float) -> float:
        eta = x @ t
        if np.any(eta >= 0):
            return -np.inf
        mu = np.exp(eta)
        return float(np.sum(k * eta + (n - k) * np.log1p(-mu)) + weight * np.sum(np.log(-eta)))

    weight = 1.0
    while weight > 1e-13:
        for _ in range(100):
            eta = x @ theta
            mu = np.exp(eta)
            d1 = (k - n * mu) / (1 - mu) + weight / eta
            d2 = mu * (k - n) / (1 - mu) ** 2 - weight / eta ** 2
            grad = x.T @ d1
            hess = (x * d2[:, None]).T @ x
            step = np.linalg.lstsq(hess, -grad, rcond=None)[0]
            current = objective(theta, weight)
            scale = 1.0
            while scale > 1e-12 and objective(theta + scale * step, weight) < current:
                scale /= 2
            if scale <= 1e-12:
                break
            theta = theta + scale * step
            if np.max(np.abs(scale * step)) < 1e-12:
                break
        weight /= 10
    return theta


FIT_SCHEMA = T.StructType([
    T.StructField("parameter", T.StringType()),
    T.StructField("estimate", T.DoubleType()),
    T.StructField("n_rows", T.LongType()),
])


def fraud_weight_fit(spark: SparkSession, signals_with_label: DataFrame) -> DataFrame:
    """Fit base rate and signal multipliers of the risk rule to the labels.

    Spark reduces the labelled rows to at most 16 cells; the five-parameter
    likelihood is then maximized on those cells. A signal that is never
    active has no estimate (NULL).
    """
    cells = signal_cells(signals_with_label).collect()
    if not cells:
        return spark.createDataFrame([], FIT_SCHEMA)
    x = np.array([[1.0] + [1.0 if r[s] else 0.0 for s in SIGNALS] for r in cells])
    n = np.array([float(r["n"]) for r in cells])
    k = np.array([float(r["k"]) for r in cells])
    active = [0] + [i + 1 for i in range(len(SIGNALS)) if x[:, i + 1].any()]
    theta = np.full(x.shape[1], np.nan)
    theta[active] = fit_log_binomial(x[:, active], n, k)
    rows = int(n.sum())
    names = ("base",) + SIGNALS
    out = [
        (name, None if np.isnan(t) else float(np.exp(t)), rows)
        for name, t in zip(names, theta)
    ]
    return spark.createDataFrame(out, FIT_SCHEMA)


def merchant_daily_distinct_accounts_approx(fact: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Per merchant and day: exact row count and a HyperLogLog sketch estimate
    of distinct accounts.

    The sketch keeps a short list of hashed values while a group is small, so
    small groups are counted practically exactly; large groups have a relative
    standard error of about 1.04 / sqrt(2 ** lg_config_k) (1.6% by default).
    Sketches merge map-side, so a hot merchant costs one sketch per task.
    """
    account = F.concat(F.lit("a"), "account_id")  # sketches pass over empty strings
    return (
        fact.where(F.col("merchant_id").isNotNull() & F.col("transaction_timestamp").isNotNull())
        .groupBy("merchant_id", event_date("transaction_timestamp").alias("transaction_date"))
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.hll_sketch_estimate(F.hll_sketch_agg(account, lg_config_k)).alias("accounts_approx"),
        )
    )


_EPOCH = "1970-01-01 00:00:00"


def epoch_micros(ts: str) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock timestamp (no zone)."""
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), F.col(ts))


def account_velocity(fact: DataFrame, window_seconds: int = 3600, bucket_seconds: int = 86_400) -> DataFrame:
    """Per transaction: how many transactions its account made, and for how
    much, in the ``window_seconds`` up to and including its time.

    A sliding range window per account would put a very active account into
    one task. Instead the window runs per (account, time bucket); each row is
    also copied, as context only, into the next bucket when it lies within
    ``window_seconds`` of that bucket's start, so every window still sees all
    its rows. A hot account is thereby split into buckets of bounded length.
    """
    if window_seconds > bucket_seconds:
        raise ValueError("the window must not be longer than a bucket")
    window, bucket = window_seconds * 1_000_000, bucket_seconds * 1_000_000
    rows = fact.where(F.col("account_id").isNotNull() & F.col("transaction_timestamp").isNotNull()).select(
        "transaction_id", "account_id", "transaction_timestamp", "amount",
        epoch_micros("transaction_timestamp").alias("__t"),
    ).withColumn("__bucket", F.expr(f"__t div {bucket}") - F.when(F.expr(f"__t % {bucket} < 0"), 1).otherwise(0))
    near_end = (F.col("__bucket") + 1) * bucket - F.col("__t") <= window
    copies = F.when(near_end, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    spread = rows.withColumn("__context", F.explode(copies)).withColumn(
        "__bucket", F.col("__bucket") + F.col("__context").cast("long")
    )
    w = (
        Window.partitionBy("account_id", "__bucket")
        .orderBy("__t")
        .rangeBetween(-window, 0)
    )
    counted = spread.select(
        "transaction_id", "account_id", "transaction_timestamp", "__context",
        F.count(F.lit(1)).over(w).alias("transactions_window"),
        F.sum(cents("amount")).over(w).alias("__cents"),
    )
    return counted.where(~F.col("__context")).select(
        "transaction_id", "account_id", "transaction_timestamp",
        "transactions_window",
        money_from_cents(F.col("__cents")).alias("amount_window"),
    )
