-- uses: checked_rows, gate_report
SELECT batch_id, customer_id, business.*, agent_note, job_run_id, ingest_ts, source_file
FROM checked_rows
WHERE batch_id IN (SELECT batch_id FROM gate_report WHERE passed)
QUALIFY row_number() OVER (
    PARTITION BY batch_id, customer_id
    ORDER BY ingest_ts DESC, source_file DESC, job_run_id DESC, agent_note DESC NULLS LAST
) = 1
