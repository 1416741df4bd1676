WITH rows AS (
    SELECT *, CAST(_ingested_at AT TIME ZONE 'UTC' AS DATE) AS load_date FROM bronze_transactions
), loads AS (
    SELECT DISTINCT load_date FROM rows
), states AS (
    -- The table as it stood on every load date, and after the last one (NULL).
    SELECT * FROM (
        SELECT rows.*, state.load_date AS state, row_number() OVER (
            PARTITION BY state.load_date, transaction_id
            ORDER BY _ingested_at DESC NULLS LAST, account_id DESC NULLS LAST, merchant_id DESC NULLS LAST,
                     type DESC NULLS LAST, amount DESC NULLS LAST, channel DESC NULLS LAST,
                     "timestamp" DESC NULLS LAST, status DESC NULLS LAST, is_fraud DESC NULLS LAST,
                     _source_file DESC NULLS LAST) AS rn
        FROM rows JOIN (SELECT load_date FROM loads UNION ALL SELECT NULL) AS state
          ON state.load_date IS NULL OR rows.load_date <= state.load_date)
    WHERE rn = 1
), figures AS (
    SELECT state, CAST("timestamp" AS DATE) AS transaction_date, count(*) AS transactions,
           count(*) FILTER (WHERE is_fraud) AS fraudulent_transactions,
           CAST(coalesce(sum(CAST(round(amount * 100) AS BIGINT)) FILTER (WHERE is_fraud), 0) AS DOUBLE) / 100 AS fraud_exposure
    FROM states WHERE "timestamp" IS NOT NULL GROUP BY ALL
), days AS (
    SELECT transaction_date, (SELECT min(load_date) FROM loads WHERE load_date > transaction_date) AS published
    FROM (SELECT DISTINCT transaction_date FROM figures)
)
SELECT d.transaction_date,
       CASE WHEN published IS NOT NULL THEN coalesce(f.transactions, 0) END AS first_transactions,
       coalesce(n.transactions, 0) AS final_transactions,
       CASE WHEN published IS NOT NULL THEN coalesce(f.fraudulent_transactions, 0) END AS first_fraudulent_transactions,
       coalesce(n.fraudulent_transactions, 0) AS final_fraudulent_transactions,
       CASE WHEN published IS NOT NULL THEN coalesce(f.fraud_exposure, 0) END AS first_fraud_exposure,
       coalesce(n.fraud_exposure, 0) AS final_fraud_exposure
FROM days AS d
LEFT JOIN figures AS f ON f.transaction_date = d.transaction_date AND f.state = d.published
LEFT JOIN figures AS n ON n.transaction_date = d.transaction_date AND n.state IS NULL
WHERE f.transactions > 0 OR n.transactions > 0
