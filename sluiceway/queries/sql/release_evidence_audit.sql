WITH judged AS (
    SELECT *, (
        SELECT arg_max(gate_passed, registered_ts)
        FROM model_metrics AS checked
        WHERE checked.model_name = score.model_name AND checked.model_version = score.model_version
            AND registered_ts <= scored_ts
    ) AS passed
    FROM predictions AS score
)
SELECT batch_id, model_name, model_version,
    CASE WHEN passed THEN 'passed' WHEN NOT passed THEN 'failed' ELSE 'unchecked' END AS gate_state,
    count(*) AS row_count
FROM judged
GROUP BY ALL
