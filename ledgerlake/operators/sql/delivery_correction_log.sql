WITH ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY transaction_id ORDER BY _ingested_at DESC NULLS LAST,
                 account_id DESC NULLS LAST, merchant_id DESC NULLS LAST, type DESC NULLS LAST, amount DESC NULLS LAST,
                 channel DESC NULLS LAST, "timestamp" DESC NULLS LAST, status DESC NULLS LAST,
                 is_fraud DESC NULLS LAST, _source_file DESC NULLS LAST) AS final_rank,
           row_number() OVER (PARTITION BY transaction_id ORDER BY _ingested_at ASC NULLS LAST,
                 account_id DESC NULLS LAST, merchant_id DESC NULLS LAST, type DESC NULLS LAST, amount DESC NULLS LAST,
                 channel DESC NULLS LAST, "timestamp" DESC NULLS LAST, status DESC NULLS LAST,
                 is_fraud DESC NULLS LAST, _source_file DESC NULLS LAST) AS first_rank
    FROM bronze_transactions WHERE transaction_id IS NOT NULL
)
SELECT f.transaction_id, f.status AS first_status, l.status AS final_status,
       f.is_fraud AS first_is_fraud, l.is_fraud AS final_is_fraud,
       f."timestamp" AS first_timestamp, l."timestamp" AS final_timestamp,
       f._ingested_at AS first_ingested_at, l._ingested_at AS final_ingested_at
FROM ranked f JOIN ranked l ON f.transaction_id = l.transaction_id AND f.first_rank = 1 AND l.final_rank = 1
WHERE f.status IS DISTINCT FROM l.status OR f.is_fraud IS DISTINCT FROM l.is_fraud
   OR f."timestamp" IS DISTINCT FROM l."timestamp"
