-- The unseen files of the runs whose unseen files share one header.
-- uses: file_manifest
SELECT file_manifest.*
FROM file_manifest
JOIN landed_lines AS header USING (source_file)
WHERE ledger_state <> 'seen' AND header.line_no = 1
QUALIFY count(DISTINCT header.line_text) OVER (PARTITION BY header.batch_id) = 1
