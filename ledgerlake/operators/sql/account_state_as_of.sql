WITH RECURSIVE snapshot_rows AS (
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
)
SELECT account_id, customer_id, account_type, status, effective_start_date
FROM silver_accounts_history
WHERE effective_start_date <= DATE '2024-03-15'
  AND (effective_end_date IS NULL OR DATE '2024-03-15' < effective_end_date)
