-- Newest delivered row per transaction_id, ties ranked by the other columns.
SELECT transaction_id, account_id, merchant_id, type, amount, channel, "timestamp", status, is_fraud,
       _source_file, _ingested_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY _ingested_at DESC NULLS LAST, account_id DESC NULLS LAST, merchant_id DESC NULLS LAST,
                 type DESC NULLS LAST, amount DESC NULLS LAST, channel DESC NULLS LAST,
                 "timestamp" DESC NULLS LAST, status DESC NULLS LAST, is_fraud DESC NULLS LAST,
                 _source_file DESC NULLS LAST) AS rn
    FROM bronze_transactions)
WHERE rn = 1
