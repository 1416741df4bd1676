SELECT _source_file AS source_file,
       try_cast(nullif(regexp_extract(regexp_extract(_source_file, '[^/]*$'), '(\d{4}-\d{2}-\d{2})', 1), '') AS DATE) AS landing_date,
       min(_ingested_at) AS ingested_at, count(*) AS row_count, count(DISTINCT transaction_id) AS distinct_transactions,
       min("timestamp") AS min_event_time, max("timestamp") AS max_event_time
FROM bronze_transactions
GROUP BY _source_file
