WITH spans AS (
    SELECT batch_id, min(ingest_ts) AS first_ts, min(ingest_ts) < max(ingest_ts) AS rerun
    FROM bronze_customers
    GROUP BY ALL
), versions AS (
    SELECT *, 0 AS batch_version, NOT rerun AS is_latest
    FROM bronze_customers JOIN spans USING (batch_id) WHERE ingest_ts = first_ts
    UNION ALL
    SELECT *, 1, true FROM bronze_customers JOIN spans USING (batch_id) WHERE rerun
)
SELECT batch_id, batch_version, count(*) AS row_count, count(DISTINCT source_file) AS file_count,
    max(ingest_ts) AS last_ingest_ts, is_latest
FROM versions
GROUP BY ALL
