-- tables of fraud_by_risk_segment
rows_by_dimension AS (
    SELECT CAST(date_trunc('month', f.transaction_timestamp) AS DATE) AS month, f.merchant_category, f.channel,
           c.risk_segment, f.account_id, CAST(f.amount AS DECIMAL(18, 2)) AS amount, coalesce(f.is_fraud, FALSE) AS fraud
    FROM fact_transactions f
    LEFT JOIN current_accounts a ON f.account_id = a.account_id
    LEFT JOIN silver_customers c ON a.customer_id = c.customer_id
)
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END,
                 CASE WHEN grouping(merchant_category) = 0 THEN 'merchant_category' END,
                 CASE WHEN grouping(channel) = 0 THEN 'channel' END,
                 CASE WHEN grouping(risk_segment) = 0 THEN 'risk_segment' END) AS grouped_by,
       month, merchant_category, channel, risk_segment,
       count(*) AS transactions, count(DISTINCT account_id) AS active_accounts,
       CAST(sum(amount) AS DOUBLE) AS transaction_volume,
       count(*) FILTER (WHERE fraud) AS fraudulent_transactions,
       CAST(coalesce(sum(amount) FILTER (WHERE fraud), 0) AS DOUBLE) AS fraud_exposure,
       count(*) FILTER (WHERE fraud) / count(*) AS fraud_rate
FROM rows_by_dimension
GROUP BY CUBE (month, merchant_category, channel, risk_segment)
