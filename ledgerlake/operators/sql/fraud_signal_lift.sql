WITH silver_transactions AS (
    SELECT transaction_id, account_id, merchant_id, type, amount,
           trim(lower(channel), ' ') AS channel, "timestamp", status, is_fraud, _source_file, _ingested_at,
           CASE WHEN type IS NOT NULL AND type NOT IN ('purchase', 'withdrawal', 'transfer', 'deposit')
                THEN 'unexpected_type' END AS _type_flag,
           CASE WHEN status IS NOT NULL AND status NOT IN ('approved', 'declined', 'reversed')
                THEN 'unexpected_status' END AS _status_flag
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY transaction_id
            ORDER BY _ingested_at DESC NULLS LAST, account_id DESC NULLS LAST, merchant_id DESC NULLS LAST,
                     type DESC NULLS LAST, amount DESC NULLS LAST, channel DESC NULLS LAST,
                     "timestamp" DESC NULLS LAST, status DESC NULLS LAST, is_fraud DESC NULLS LAST,
                     _source_file DESC NULLS LAST) AS rn
        FROM bronze_transactions)
    WHERE rn = 1
),
silver_merchants AS (
    SELECT merchant_id, trim(lower(category), ' ') AS category, mcc_code, risk_score, is_foreign,
           _source_file, _ingested_at
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY merchant_id
            ORDER BY _ingested_at DESC NULLS LAST, category DESC NULLS LAST, mcc_code DESC NULLS LAST,
                     risk_score DESC NULLS LAST, is_foreign DESC NULLS LAST, _source_file DESC NULLS LAST) AS rn
        FROM bronze_merchants)
    WHERE rn = 1
),
fact_transactions AS (
    SELECT t.transaction_id, t.account_id, t.merchant_id, t.type AS transaction_type, t.amount, t.channel,
           t."timestamp" AS transaction_timestamp, t.status, t.is_fraud,
           m.category AS merchant_category, m.risk_score AS merchant_risk_score,
           m.is_foreign AS merchant_is_foreign
    FROM silver_transactions t LEFT JOIN silver_merchants m ON t.merchant_id = m.merchant_id
),
baseline AS (
    SELECT account_id, count(*) AS n_amounts, quantile_cont(amount, 0.5) AS baseline
    FROM fact_transactions WHERE account_id IS NOT NULL AND amount IS NOT NULL GROUP BY account_id
),
signals AS (
    SELECT f.transaction_id, f.is_fraud,
           coalesce(f.merchant_risk_score > 0.20, FALSE) AS high_risk_merchant,
           coalesce(hour(f.transaction_timestamp) BETWEEN 0 AND 4, FALSE) AS night_hours,
           coalesce(f.merchant_is_foreign AND f.channel = 'web', FALSE) AS cross_border_web,
           coalesce(f.amount > 3 * b.baseline, FALSE) AS unusually_large
    FROM fact_transactions f LEFT JOIN baseline b ON f.account_id = b.account_id
),
scored AS (
    SELECT *, least(greatest(0.004 * CASE WHEN high_risk_merchant THEN 6 ELSE 1 END
                                    * CASE WHEN night_hours THEN 4 ELSE 1 END
                                    * CASE WHEN cross_border_web THEN 3 ELSE 1 END
                                    * CASE WHEN unusually_large THEN 5 ELSE 1 END, 0.0002), 0.95) AS fraud_prob
    FROM signals
)
SELECT high_risk_merchant, night_hours, cross_border_web, unusually_large,
       count(*) AS transactions, count(is_fraud) AS labelled, count(*) FILTER (WHERE is_fraud) AS frauds,
       CASE WHEN count(is_fraud) = 0 THEN NULL ELSE count(*) FILTER (WHERE is_fraud) / count(is_fraud) END AS observed_rate,
       max(fraud_prob) AS rule_prob,
       CASE WHEN count(is_fraud) = 0 THEN NULL ELSE count(*) FILTER (WHERE is_fraud) / count(is_fraud) / max(fraud_prob) END AS lift
FROM scored
GROUP BY ALL
