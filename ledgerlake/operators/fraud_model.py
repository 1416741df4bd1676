"""A fraud model trained on labelled transactions and stored for later scoring.

The model is a logistic regression over the four fraud signals, each merchant's risk score and the amount in
proportion to what the account usually spends. Spark fits it on all training rows where they lie. What scoring
needs besides, the usual amount of every account in the training rows, is stored with the weights.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.risk import SIGNALS, account_spend_baseline_approx, signal_columns
from ledgerlake.sources.tables import stored

TS = "transaction_timestamp"
FEATURES = (*SIGNALS, "merchant_risk", "relative_amount")


def _features(fact: DataFrame, baselines: DataFrame) -> DataFrame:
    """The fact with the columns ``FEATURES``. A missing input counts as a signal that is off, or as 0."""
    signals = signal_columns()
    ratio = F.try_divide(F.col("amount"), F.col("baseline"))
    usable = F.when((F.col("baseline") > 0) & (ratio > 0), F.least(F.greatest(F.log(ratio), F.lit(-5.0)), F.lit(5.0)))
    columns = {name: signals[name].cast("double") for name in SIGNALS} | {
        "merchant_risk": F.coalesce("merchant_risk_score", F.lit(0.0)), "relative_amount": F.coalesce(usable, F.lit(0.0))}
    return fact.join(baselines.select("account_id", "baseline"), "account_id", "left").withColumns(columns)


@dataclass(frozen=True)
class FraudModel:
    """The weight of every feature, the constant ``base``, and the usual amount per account (account_id, baseline)."""

    weights: dict[str, float]
    baselines: DataFrame

    def save(self, path: str) -> None:
        """Store the model in a new folder."""
        self.baselines.write.parquet(f"{path}/baselines")
        weights = self.baselines.sparkSession.createDataFrame(list(self.weights.items()), "feature string, weight double")
        weights.coalesce(1).write.parquet(f"{path}/weights")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FraudModel":
        weights = {r.feature: r.weight for r in spark.read.parquet(f"{path}/weights").collect()}
        return cls(weights, spark.read.parquet(f"{path}/baselines"))

    def score(self, fact: DataFrame) -> DataFrame:
        """(transaction_id, fraud_prob) of every row. Labels are not read."""
        log_odds = F.lit(self.weights["base"])
        for feature in FEATURES:
            log_odds = log_odds + F.lit(self.weights[feature]) * F.col(feature)
        return _features(fact, self.baselines).select("transaction_id", (1 / (1 + F.exp(-log_odds))).alias("fraud_prob"))


def before(fact: DataFrame, until: dt.datetime) -> DataFrame:
    # As text, since a literal timestamp would be shifted by the session's time zone.
    return fact.where(F.col(TS) < F.lit(until.isoformat(sep=" ")).cast("timestamp_ntz"))


def from_then_on(fact: DataFrame, start: dt.datetime) -> DataFrame:
    return fact.where(F.col(TS) >= F.lit(start.isoformat(sep=" ")).cast("timestamp_ntz"))


def train_fraud_model(fact: DataFrame) -> FraudModel:
    """Fit a model to the labelled rows of ``fact``; without any, this fails.

    Fitting passes over its rows several times. They are stored with their features first, so that the transactions
    are joined with the usual amounts, and shuffled for it, only once.
    """
    labelled = fact.where(F.col("is_fraud").isNotNull())
    if labelled.isEmpty():
        raise ValueError("no transaction is labelled, so there is nothing to learn from")
    usual = account_spend_baseline_approx(fact).select("account_id", F.col("baseline_approx").alias("baseline"))
    baselines = stored(usual, "fraud-model-baselines")
    rows = stored(_features(labelled, baselines).select(*FEATURES, F.col("is_fraud").cast("double").alias("label")),
                  "fraud-model-rows")
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)
    fitted = LogisticRegression(maxIter=100, regParam=1e-5, family="binomial").fit(vectors.select("features", "label"))
    return FraudModel({"base": fitted.intercept, **dict(zip(FEATURES, fitted.coefficients.tolist()))}, baselines)
