SELECT 'transactions' AS table_name, _ingested_at AS ingested_at, transaction_id AS key_value, count(*) AS occurrences
FROM bronze_transactions WHERE transaction_id IS NOT NULL GROUP BY _ingested_at, transaction_id HAVING count(*) > 1
UNION ALL
SELECT 'accounts' AS table_name, _ingested_at AS ingested_at, account_id AS key_value, count(*) AS occurrences
FROM bronze_accounts WHERE account_id IS NOT NULL GROUP BY _ingested_at, account_id HAVING count(*) > 1
UNION ALL
SELECT 'customers' AS table_name, _ingested_at AS ingested_at, customer_id AS key_value, count(*) AS occurrences
FROM bronze_customers WHERE customer_id IS NOT NULL GROUP BY _ingested_at, customer_id HAVING count(*) > 1
UNION ALL
SELECT 'merchants' AS table_name, _ingested_at AS ingested_at, merchant_id AS key_value, count(*) AS occurrences
FROM bronze_merchants WHERE merchant_id IS NOT NULL GROUP BY _ingested_at, merchant_id HAVING count(*) > 1
