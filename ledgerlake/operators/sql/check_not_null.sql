SELECT 'transactions' AS table_name, 'transaction_id' AS column_name, count(*) FILTER (WHERE transaction_id IS NULL) AS null_count,
       count(*) AS row_count FROM bronze_transactions
UNION ALL
SELECT 'transactions' AS table_name, 'account_id' AS column_name, count(*) FILTER (WHERE account_id IS NULL) AS null_count,
       count(*) AS row_count FROM bronze_transactions
UNION ALL
SELECT 'transactions' AS table_name, 'merchant_id' AS column_name, count(*) FILTER (WHERE merchant_id IS NULL) AS null_count,
       count(*) AS row_count FROM bronze_transactions
UNION ALL
SELECT 'transactions' AS table_name, 'type' AS column_name, count(*) FILTER (WHERE type IS NULL) AS null_count,
       count(*) AS row_count FROM bronze_transactions
UNION ALL
SELECT 'transactions' AS table_name, 'amount' AS column_name, count(*) FILTER (WHERE amount IS NULL) AS null_count,
       count(*) AS row_count FROM bronze_transactions
UNION ALL
SELECT 'transactions' AS table_name, 'channel' AS column_name, count(*) FILTER (WHERE channel IS NULL) AS null_count,
       count(*) AS row_count FROM bronze_transactions
UNION ALL
SELECT 'transactions' AS table_name, 'timestamp' AS column_name, count(*) FILTER (WHERE "timestamp" IS NULL) AS null_count,
       count(*) AS row_count FROM bronze_transactions
UNION ALL
SELECT 'transactions' AS table_name, 'status' AS column_name, count(*) FILTER (WHERE status IS NULL) AS null_count,
       count(*) AS row_count FROM bronze_transactions
UNION ALL
SELECT 'transactions' AS table_name, 'is_fraud' AS column_name, count(*) FILTER (WHERE is_fraud IS NULL) AS null_count,
       count(*) AS row_count FROM bronze_transactions
UNION ALL
SELECT 'transactions' AS table_name, '_source_file' AS column_name, count(*) FILTER (WHERE _source_file IS NULL) AS null_count,
       count(*) AS row_count FROM bronze_transactions
UNION ALL
SELECT 'transactions' AS table_name, '_ingested_at' AS column_name, count(*) FILTER (WHERE _ingested_at IS NULL) AS null_count,
       count(*) AS row_count FROM bronze_transactions
UNION ALL
SELECT 'accounts' AS table_name, 'account_id' AS column_name, count(*) FILTER (WHERE account_id IS NULL) AS null_count,
       count(*) AS row_count FROM bronze_accounts
UNION ALL
SELECT 'accounts' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS null_count,
       count(*) AS row_count FROM bronze_accounts
UNION ALL
SELECT 'accounts' AS table_name, 'account_type' AS column_name, count(*) FILTER (WHERE account_type IS NULL) AS null_count,
       count(*) AS row_count FROM bronze_accounts
UNION ALL
SELECT 'accounts' AS table_name, 'status' AS column_name, count(*) FILTER (WHERE status IS NULL) AS null_count,
       count(*) AS row_count FROM bronze_accounts
UNION ALL
SELECT 'accounts' AS table_name, 'open_date' AS column_name, count(*) FILTER (WHERE open_date IS NULL) AS null_count,
       count(*) AS row_count FROM bronze_accounts
UNION ALL
SELECT 'accounts' AS table_name, 'close_date' AS column_name, count(*) FILTER (WHERE close_date IS NULL) AS null_count,
       count(*) AS row_count FROM bronze_accounts
UNION ALL
SELECT 'accounts' AS table_name, '_source_file' AS column_name, count(*) FILTER (WHERE _source_file IS NULL) AS null_count,
       count(*) AS row_count FROM bronze_accounts
UNION ALL
SELECT 'accounts' AS table_name, '_ingested_at' AS column_name, count(*) FILTER (WHERE _ingested_at IS NULL) AS null_count,
       count(*) AS row_count FROM bronze_accounts
UNION ALL
SELECT 'customers' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS null_count,
       count(*) AS row_count FROM bronze_customers
UNION ALL
SELECT 'customers' AS table_name, 'first_name' AS column_name, count(*) FILTER (WHERE first_name IS NULL) AS null_count,
       count(*) AS row_count FROM bronze_customers
UNION ALL
SELECT 'customers' AS table_name, 'last_name' AS column_name, count(*) FILTER (WHERE last_name IS NULL) AS null_count,
       count(*) AS row_count FROM bronze_customers
UNION ALL
SELECT 'customers' AS table_name, 'email' AS column_name, count(*) FILTER (WHERE email IS NULL) AS null_count,
       count(*) AS row_count FROM bronze_customers
UNION ALL
SELECT 'customers' AS table_name, 'phone' AS column_name, count(*) FILTER (WHERE phone IS NULL) AS null_count,
       count(*) AS row_count FROM bronze_customers
UNION ALL
SELECT 'customers' AS table_name, 'signup_date' AS column_name, count(*) FILTER (WHERE signup_date IS NULL) AS null_count,
       count(*) AS row_count FROM bronze_customers
UNION ALL
SELECT 'customers' AS table_name, 'risk_segment' AS column_name, count(*) FILTER (WHERE risk_segment IS NULL) AS null_count,
       count(*) AS row_count FROM bronze_customers
UNION ALL
SELECT 'customers' AS table_name, '_source_file' AS column_name, count(*) FILTER (WHERE _source_file IS NULL) AS null_count,
       count(*) AS row_count FROM bronze_customers
UNION ALL
SELECT 'customers' AS table_name, '_ingested_at' AS column_name, count(*) FILTER (WHERE _ingested_at IS NULL) AS null_count,
       count(*) AS row_count FROM bronze_customers
UNION ALL
SELECT 'merchants' AS table_name, 'merchant_id' AS column_name, count(*) FILTER (WHERE merchant_id IS NULL) AS null_count,
       count(*) AS row_count FROM bronze_merchants
UNION ALL
SELECT 'merchants' AS table_name, 'category' AS column_name, count(*) FILTER (WHERE category IS NULL) AS null_count,
       count(*) AS row_count FROM bronze_merchants
UNION ALL
SELECT 'merchants' AS table_name, 'mcc_code' AS column_name, count(*) FILTER (WHERE mcc_code IS NULL) AS null_count,
       count(*) AS row_count FROM bronze_merchants
UNION ALL
SELECT 'merchants' AS table_name, 'risk_score' AS column_name, count(*) FILTER (WHERE risk_score IS NULL) AS null_count,
       count(*) AS row_count FROM bronze_merchants
UNION ALL
SELECT 'merchants' AS table_name, 'is_foreign' AS column_name, count(*) FILTER (WHERE is_foreign IS NULL) AS null_count,
       count(*) AS row_count FROM bronze_merchants
UNION ALL
SELECT 'merchants' AS table_name, '_source_file' AS column_name, count(*) FILTER (WHERE _source_file IS NULL) AS null_count,
       count(*) AS row_count FROM bronze_merchants
UNION ALL
SELECT 'merchants' AS table_name, '_ingested_at' AS column_name, count(*) FILTER (WHERE _ingested_at IS NULL) AS null_count,
       count(*) AS row_count FROM bronze_merchants
