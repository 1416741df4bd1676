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
counts AS (
    SELECT count(*) AS total,
           count(*) FILTER (WHERE NOT (transaction_id IS NOT NULL)) AS transaction_id_present,
           count(*) FILTER (WHERE NOT (amount > 0)) AS amount_positive,
           count(*) FILTER (WHERE NOT ("timestamp" IS NOT NULL)) AS timestamp_present,
           count(*) FILTER (WHERE NOT (type IN ('purchase', 'withdrawal', 'transfer', 'deposit'))) AS type_valid,
           count(*) FILTER (WHERE NOT (status IN ('approved', 'declined', 'reversed'))) AS status_valid,
           count(*) FILTER (WHERE NOT (channel IN ('in_person', 'web', 'mobile', 'atm'))) AS channel_valid
    FROM silver_transactions
),
long AS (
    UNPIVOT counts ON transaction_id_present, amount_positive, timestamp_present, type_valid, status_valid, channel_valid
    INTO NAME check_name VALUE failed
)
SELECT 'transactions' AS table_name, check_name, total, failed,
       CASE WHEN total = 0 THEN 0.0 ELSE floor(((total - failed) * 20000 + total) / (2 * total)) / 10000 END AS pass_rate,
       now() AS generated_at
FROM long
