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
)
SELECT account_id, count(*) AS transactions, CAST(sum(CAST(amount AS DECIMAL(18, 2))) AS DOUBLE) AS total_amount,
       count(DISTINCT merchant_id) AS merchants, count(*) FILTER (WHERE is_fraud) AS fraudulent_transactions,
       count(*) FILTER (WHERE status = 'declined') AS declined, count(*) FILTER (WHERE status = 'reversed') AS reversed,
       min(transaction_timestamp) AS first_transaction_at, max(transaction_timestamp) AS last_transaction_at
FROM fact_transactions GROUP BY account_id
