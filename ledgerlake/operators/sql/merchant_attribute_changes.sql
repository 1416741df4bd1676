WITH per_load AS (
    SELECT merchant_id, trim(lower(category), ' ') AS category, risk_score, is_foreign, _ingested_at
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY merchant_id, _ingested_at
            ORDER BY category DESC NULLS LAST, mcc_code DESC NULLS LAST, risk_score DESC NULLS LAST,
                     is_foreign DESC NULLS LAST, _source_file DESC NULLS LAST) AS rn
        FROM bronze_merchants)
    WHERE rn = 1
),
seq AS (
    SELECT *, lag(category) OVER w AS old_category, lag(risk_score) OVER w AS old_risk_score,
           lag(is_foreign) OVER w AS old_is_foreign, lag(_ingested_at) OVER w AS prev
    FROM per_load WINDOW w AS (PARTITION BY merchant_id ORDER BY _ingested_at)
)
SELECT merchant_id, _ingested_at AS changed_at, old_category, category AS new_category,
       old_risk_score, risk_score AS new_risk_score, old_is_foreign, is_foreign AS new_is_foreign
FROM seq
WHERE prev IS NOT NULL AND (old_category IS DISTINCT FROM category OR old_risk_score IS DISTINCT FROM risk_score
                            OR old_is_foreign IS DISTINCT FROM is_foreign)
