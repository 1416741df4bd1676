SELECT 'transactions' AS table_name, 'type' AS column_name, type AS raw_value, 'unexpected_type' AS flag,
       count(*) AS row_count
FROM bronze_transactions
WHERE type IS NOT NULL AND type NOT IN ('purchase', 'withdrawal', 'transfer', 'deposit') GROUP BY type
UNION ALL
SELECT 'transactions', 'status', status, 'unexpected_status', count(*)
FROM bronze_transactions
WHERE status IS NOT NULL AND status NOT IN ('approved', 'declined', 'reversed') GROUP BY status
UNION ALL
SELECT 'accounts', 'status', status, 'unexpected_status', count(*)
FROM bronze_accounts
WHERE status IS NOT NULL AND status NOT IN ('active', 'closed', 'frozen') GROUP BY status
