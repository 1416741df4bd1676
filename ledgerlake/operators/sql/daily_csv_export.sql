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
)
SELECT CAST("timestamp" AS DATE) AS day, count(*) AS row_count FROM silver_transactions GROUP BY 1
