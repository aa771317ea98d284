SELECT environment, input_role, source_file, source_modified_ts, source_size,
    count(DISTINCT batch_id) AS batch_count,
    count(*) AS ledger_rows,
    first(batch_id ORDER BY ingested_ts, batch_id) AS first_batch_id,
    max(ingested_ts) AS last_ingested_ts
FROM ingestion_ledger
GROUP BY ALL
HAVING batch_count > 1
