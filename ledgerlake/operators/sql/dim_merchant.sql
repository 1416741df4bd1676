WITH silver_merchants AS (
    SELECT merchant_id, trim(lower(category), ' ') AS category, mcc_code, risk_score, is_foreign,
           _source_file, _ingested_at
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY merchant_id
            ORDER BY _ingested_at DESC NULLS LAST, category DESC NULLS LAST, mcc_code DESC NULLS LAST,
                     risk_score DESC NULLS LAST, is_foreign DESC NULLS LAST, _source_file DESC NULLS LAST) AS rn
        FROM bronze_merchants)
    WHERE rn = 1
)
SELECT merchant_id, category, mcc_code, risk_score, is_foreign FROM silver_merchants
