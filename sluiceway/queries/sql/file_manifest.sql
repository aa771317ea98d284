WITH files AS (
    SELECT source_file, source_modified_ts, source_size, environment, input_role, batch_id,
        count(*) AS data_rows
    FROM landed_lines
    WHERE line_no > 1 AND trim(line_text, ' ') <> ''
    GROUP BY ALL
), compared AS (
    SELECT files.*, entry.batch_id AS logged_by,
        entry.source_modified_ts = files.source_modified_ts
            AND entry.source_size = files.source_size AS unchanged
    FROM files
    LEFT JOIN ingestion_ledger AS entry USING (source_file, environment, input_role)
)
SELECT source_file, source_modified_ts, source_size, environment, input_role, batch_id, data_rows,
    CASE
        WHEN bool_or(unchanged AND logged_by <> batch_id) THEN 'seen'
        WHEN bool_or(unchanged) THEN 'retry'
        WHEN count(logged_by) > 0 THEN 'replaced'
        ELSE 'new'
    END AS ledger_state
FROM compared
GROUP BY ALL
