"""Visits followed by fraud elsewhere, on rows made up for the test, against all pairs."""

import datetime as dt
import random

from ledgerlake.operators.exposure import visits_before_fraud


def test_busy_accounts_equal_all_pairs(spark):
    chance = random.Random(6)
    start = dt.datetime(2024, 1, 1)
    rows = [(chance.choice("ab"), chance.choice("xyz"), start + dt.timedelta(hours=chance.randrange(400)),
             chance.choice([True, False, False, None])) for _ in range(600)]
    fact = spark.createDataFrame(rows, "account_id string, merchant_id string, transaction_timestamp timestamp_ntz, is_fraud boolean")
    for hours in (1, 5, 168):
        expected = sorted((a, m, any(f and b == a and n != m and t < u <= t + dt.timedelta(hours=hours) for b, n, u, f in rows))
                          for a, m, t, fraud in rows if not fraud)
        got = visits_before_fraud(fact, hours).select("account_id", "merchant_id", "defrauded").collect()
        assert sorted(map(tuple, got)) == expected
