SELECT transaction_id, count(*) AS deliveries, count(DISTINCT _source_file) AS files,
       count(DISTINCT {'a': account_id, 'm': merchant_id, 'ty': type, 'am': amount, 'c': channel,
                        'ts': "timestamp", 's': status, 'f': is_fraud, 'id': transaction_id}) AS payloads,
       min(_ingested_at) AS first_ingested_at, max(_ingested_at) AS last_ingested_at,
       list_filter([CASE WHEN count(DISTINCT "account_id") + CASE WHEN count("account_id") < count(*) THEN 1 ELSE 0 END > 1 THEN 'account_id' END, CASE WHEN count(DISTINCT "amount") + CASE WHEN count("amount") < count(*) THEN 1 ELSE 0 END > 1 THEN 'amount' END, CASE WHEN count(DISTINCT "channel") + CASE WHEN count("channel") < count(*) THEN 1 ELSE 0 END > 1 THEN 'channel' END, CASE WHEN count(DISTINCT "is_fraud") + CASE WHEN count("is_fraud") < count(*) THEN 1 ELSE 0 END > 1 THEN 'is_fraud' END, CASE WHEN count(DISTINCT "merchant_id") + CASE WHEN count("merchant_id") < count(*) THEN 1 ELSE 0 END > 1 THEN 'merchant_id' END, CASE WHEN count(DISTINCT "status") + CASE WHEN count("status") < count(*) THEN 1 ELSE 0 END > 1 THEN 'status' END, CASE WHEN count(DISTINCT "timestamp") + CASE WHEN count("timestamp") < count(*) THEN 1 ELSE 0 END > 1 THEN 'timestamp' END, CASE WHEN count(DISTINCT "transaction_id") + CASE WHEN count("transaction_id") < count(*) THEN 1 ELSE 0 END > 1 THEN 'transaction_id' END, CASE WHEN count(DISTINCT "type") + CASE WHEN count("type") < count(*) THEN 1 ELSE 0 END > 1 THEN 'type' END], lambda x: x IS NOT NULL) AS changed_fields
FROM bronze_transactions
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id
HAVING count(*) > 1
