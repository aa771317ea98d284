SELECT batch_id, source_file,
    count(*) FILTER (in_bronze) AS bronze_rows,
    count(*) FILTER (NOT in_bronze) AS ledger_rows,
    CASE WHEN ledger_rows = 0 THEN 'not_logged' WHEN bronze_rows = 0 THEN 'not_stored' ELSE 'ok'
    END AS file_state
FROM (
    SELECT batch_id, source_file, true AS in_bronze FROM bronze_customers
    UNION ALL
    SELECT batch_id, source_file, false FROM ingestion_ledger
)
WHERE batch_id IN (SELECT batch_id FROM bronze_customers)
GROUP BY batch_id, source_file
