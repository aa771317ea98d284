-- uses: checked_rows, valid_copies
SELECT batch_id, customer_id, source_file, ingest_ts,
    CASE WHEN NOT is_valid THEN 'invalid' WHEN conflicting THEN 'conflict' ELSE 'silver'
    END AS destination
FROM checked_rows
LEFT JOIN valid_copies USING (batch_id, customer_id)
QUALIFY destination <> 'silver' OR row_number() OVER (
    PARTITION BY batch_id, customer_id, is_valid ORDER BY ingest_ts DESC, source_file DESC
) = 1
