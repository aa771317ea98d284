-- uses: release_gates, resolve_alias
WITH highest AS (
    SELECT model_name, max(model_version::HUGEINT) AS so_far FROM model_versions GROUP BY ALL
), aliases AS (
    SELECT model_name,
        max(model_version) FILTER (model_alias = 'staging') AS staged,
        max(model_version) FILTER (model_alias = 'production') AS production_version
    FROM resolve_alias
    GROUP BY model_name
), numbered AS (
    SELECT *,
        coalesce(so_far, 0)
            + row_number() OVER (PARTITION BY model_name ORDER BY training_batch_id) AS number
    FROM release_gates
    LEFT JOIN highest USING (model_name)
    LEFT JOIN aliases USING (model_name)
)
SELECT model_name, training_batch_id, number::VARCHAR AS model_version, gate_passed,
    number::VARCHAR AS candidate_version,
    coalesce((max(number) FILTER (gate_passed) OVER earlier)::VARCHAR, staged) AS staging_version,
    production_version
FROM numbered
WINDOW earlier AS (PARTITION BY model_name ORDER BY number)
