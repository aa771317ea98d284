-- uses: checked_rows
SELECT batch_id, source_file, count(*) AS row_count,
    count(*) FILTER (NOT is_valid) AS invalid_rows, max(ingest_ts) AS last_ingest_ts
FROM checked_rows
GROUP BY ALL
