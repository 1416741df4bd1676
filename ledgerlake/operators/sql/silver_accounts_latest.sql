WITH silver_accounts_latest AS (
    SELECT account_id, customer_id,
           trim(lower(account_type), ' ') AS account_type, status, open_date, close_date, _source_file, _ingested_at,
           CASE WHEN status IS NOT NULL AND status NOT IN ('active', 'closed', 'frozen')
                THEN 'unexpected_status' END AS _status_flag
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY account_id
            ORDER BY _ingested_at DESC NULLS LAST, customer_id DESC NULLS LAST, account_type DESC NULLS LAST,
                     status DESC NULLS LAST, open_date DESC NULLS LAST, close_date DESC NULLS LAST,
                     _source_file DESC NULLS LAST) AS rn
        FROM bronze_accounts)
    WHERE rn = 1
)
SELECT * FROM silver_accounts_latest
