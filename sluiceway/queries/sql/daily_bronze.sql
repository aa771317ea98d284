-- The Bronze rows of the waiting scoring runs whose files have every customer column.
-- uses: landed_rows, taken_files, gate_required_columns
SELECT *, batch_id AS job_run_id, source_modified_ts AS ingest_ts
FROM landed_rows
WHERE input_role = 'scoring'
    AND source_file IN (SELECT source_file FROM taken_files)
    AND source_file IN (SELECT source_file FROM gate_required_columns WHERE passed)
