-- tables of fact_transactions
placed AS (
    SELECT account_id, merchant_id, transaction_timestamp AS t, coalesce(is_fraud, false) AS fraud
    FROM fact_transactions
    WHERE account_id IS NOT NULL AND merchant_id IS NOT NULL AND transaction_timestamp IS NOT NULL
),
visits AS (
    SELECT merchant_id, CAST(date_trunc('week', t) AS DATE) AS week, account_id, EXISTS (
        SELECT 1 FROM placed AS f
        WHERE f.fraud AND f.account_id = v.account_id AND f.merchant_id <> v.merchant_id
          AND f.t > v.t AND f.t <= v.t + INTERVAL 168 HOURS) AS defrauded
    FROM placed AS v WHERE NOT fraud
),
counts AS (
    SELECT merchant_id, week, count(DISTINCT account_id) AS accounts,
           count(DISTINCT account_id) FILTER (WHERE defrauded) AS defrauded_accounts
    FROM visits GROUP BY ALL
)
SELECT merchant_id, week, accounts, defrauded_accounts,
       (defrauded_accounts / accounts) / nullif(sum(defrauded_accounts) OVER w / sum(accounts) OVER w, 0) AS lift
FROM counts WINDOW w AS (PARTITION BY week)
