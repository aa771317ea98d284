-- uses: taken_files
SELECT source_file, source_modified_ts, source_size, environment, input_role, batch_id,
    coalesce(max(data_rows), 0) AS bronze_rows
FROM (FROM ingestion_ledger UNION ALL BY NAME FROM taken_files)
GROUP BY ALL
