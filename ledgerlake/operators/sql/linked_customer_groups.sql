-- tables of customer_spend_profile
links AS (
    SELECT a.customer_id AS a, b.customer_id AS b FROM silver_customers a JOIN silver_customers b ON a.email = b.email
    WHERE a.email <> ''
    UNION
    SELECT a.customer_id, b.customer_id FROM silver_customers a JOIN silver_customers b ON a.phone = b.phone
    WHERE a.phone <> ''
),
reached AS (
    SELECT a, b FROM links
    UNION
    SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a
),
grouped AS (SELECT a AS customer_id, min(b) AS group_id FROM reached GROUP BY a HAVING count(*) > 1)
SELECT customer_id, group_id, count(*) OVER same AS group_customers,
       CAST(sum(coalesce(transactions, 0)) OVER same AS BIGINT) AS group_transactions,
       CAST(sum(coalesce(frauds, 0)) OVER same AS BIGINT) AS group_fraudulent_transactions
FROM grouped LEFT JOIN spend USING (customer_id)
WINDOW same AS (PARTITION BY group_id)
