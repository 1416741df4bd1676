WITH RECURSIVE silver_transactions AS (
    SELECT transaction_id, account_id, merchant_id, type, amount,
           trim(lower(channel), ' ') AS channel, "timestamp", status, is_fraud, _source_file, _ingested_at,
           CASE WHEN type IS NOT NULL AND type NOT IN ('purchase', 'withdrawal', 'transfer', 'deposit')
                THEN 'unexpected_type' END AS _type_flag,
           CASE WHEN status IS NOT NULL AND status NOT IN ('approved', 'declined', 'reversed')
                THEN 'unexpected_status' END AS _status_flag
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY transaction_id
            ORDER BY _ingested_at DESC NULLS LAST, account_id DESC NULLS LAST, merchant_id DESC NULLS LAST,
                     type DESC NULLS LAST, amount DESC NULLS LAST, channel DESC NULLS LAST,
                     "timestamp" DESC NULLS LAST, status DESC NULLS LAST, is_fraud DESC NULLS LAST,
                     _source_file DESC NULLS LAST) AS rn
        FROM bronze_transactions)
    WHERE rn = 1
),
silver_merchants AS (
    SELECT merchant_id, trim(lower(category), ' ') AS category, mcc_code, risk_score, is_foreign,
           _source_file, _ingested_at
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY merchant_id
            ORDER BY _ingested_at DESC NULLS LAST, category DESC NULLS LAST, mcc_code DESC NULLS LAST,
                     risk_score DESC NULLS LAST, is_foreign DESC NULLS LAST, _source_file DESC NULLS LAST) AS rn
        FROM bronze_merchants)
    WHERE rn = 1
),
fact_transactions AS (
    SELECT t.transaction_id, t.account_id, t.merchant_id, t.type AS transaction_type, t.amount, t.channel,
           t."timestamp" AS transaction_timestamp, t.status, t.is_fraud,
           m.category AS merchant_category, m.risk_score AS merchant_risk_score,
           m.is_foreign AS merchant_is_foreign
    FROM silver_transactions t LEFT JOIN silver_merchants m ON t.merchant_id = m.merchant_id
),
snapshot_rows AS (
    SELECT account_id, customer_id,
           trim(lower(account_type), ' ') AS account_type, status, open_date, close_date, _source_file, _ingested_at,
           CASE WHEN status IS NOT NULL AND status NOT IN ('active', 'closed', 'frozen')
                THEN 'unexpected_status' END AS _status_flag,
           CAST(timezone('UTC', _ingested_at) AS DATE) AS as_of
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY account_id, _ingested_at
            ORDER BY customer_id DESC NULLS LAST, account_type DESC NULLS LAST, status DESC NULLS LAST,
                     open_date DESC NULLS LAST, close_date DESC NULLS LAST, _source_file DESC NULLS LAST) AS rn
        FROM bronze_accounts)
    WHERE rn = 1
),
snapshot_seq AS (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY _ingested_at) AS k FROM snapshot_rows
),
walk AS (
    SELECT account_id, k, account_type AS cur_type, status AS cur_status, TRUE AS opens
    FROM snapshot_seq WHERE k = 1
    UNION ALL
    SELECT s.account_id, s.k,
           CASE WHEN coalesce((w.cur_type <> s.account_type OR w.cur_status <> s.status), FALSE) THEN s.account_type ELSE w.cur_type END,
           CASE WHEN coalesce((w.cur_type <> s.account_type OR w.cur_status <> s.status), FALSE) THEN s.status ELSE w.cur_status END,
           coalesce((w.cur_type <> s.account_type OR w.cur_status <> s.status), FALSE)
    FROM walk w JOIN snapshot_seq s ON s.account_id = w.account_id AND s.k = w.k + 1
),
opened AS (
    SELECT s.*, lead(s.as_of) OVER (PARTITION BY s.account_id ORDER BY s.k) AS next_start
    FROM walk w JOIN snapshot_seq s ON s.account_id = w.account_id AND s.k = w.k
    WHERE w.opens
),
silver_accounts_history AS (
    SELECT account_id, customer_id, account_type, status, open_date, close_date, _source_file, _ingested_at,
           _status_flag, as_of AS effective_start_date, next_start AS effective_end_date,
           next_start IS NULL AS is_current
    FROM opened
),
current_accounts AS (SELECT * FROM silver_accounts_history WHERE is_current),
silver_customers AS (
    SELECT customer_id,
           trim(array_to_string(list_transform(string_split(lower(first_name), ' '), lambda w: upper(w[1]) || w[2:]), ' '), ' ') AS first_name,
           trim(array_to_string(list_transform(string_split(lower(last_name), ' '), lambda w: upper(w[1]) || w[2:]), ' '), ' ') AS last_name,
           lower(trim(email, ' ')) AS email,
           regexp_replace(phone, '[^0-9]', '', 'g') AS phone,
           signup_date, risk_segment, _source_file, _ingested_at
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY customer_id
            ORDER BY _ingested_at DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST,
                     email DESC NULLS LAST, phone DESC NULLS LAST, signup_date DESC NULLS LAST,
                     risk_segment DESC NULLS LAST, _source_file DESC NULLS LAST) AS rn
        FROM bronze_customers)
    WHERE rn = 1
),
acc AS (SELECT customer_id, count(*) AS accounts FROM current_accounts GROUP BY customer_id),
spend AS (
    SELECT a.customer_id, count(*) AS transactions, sum(CAST(f.amount AS DECIMAL(18, 2))) AS amount,
           count(*) FILTER (WHERE f.is_fraud) AS frauds,
           min(f.transaction_timestamp) AS first_ts, max(f.transaction_timestamp) AS last_ts
    FROM fact_transactions f JOIN current_accounts a ON f.account_id = a.account_id
    GROUP BY a.customer_id
)
SELECT c.customer_id, coalesce(accounts, 0) AS accounts, coalesce(transactions, 0) AS transactions,
       CAST(coalesce(amount, 0) AS DOUBLE) AS total_amount, coalesce(frauds, 0) AS fraudulent_transactions,
       first_ts AS first_transaction_at, last_ts AS last_transaction_at
FROM silver_customers c LEFT JOIN acc USING (customer_id) LEFT JOIN spend USING (customer_id)
