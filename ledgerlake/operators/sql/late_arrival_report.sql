SELECT CAST(date_diff('day', CAST("timestamp" AS DATE), CAST(timezone('UTC', _ingested_at) AS DATE)) AS INTEGER) AS lag_days,
       count(*) AS row_count, count(DISTINCT transaction_id) AS transactions
FROM bronze_transactions
GROUP BY 1
