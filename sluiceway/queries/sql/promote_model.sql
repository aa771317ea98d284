-- uses: resolve_alias, latest_passing_record
WITH requests AS (
    SELECT request_id, requested_ts,
        regexp_replace(
            coalesce(COLUMNS(* EXCLUDE (request_id, requested_ts)), ''),
            '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'
        ) AS '\0'
    FROM promotion_requests
), aliases AS (
    SELECT model_name,
        max(model_version) FILTER (model_alias = 'staging') AS model_version,
        max(model_version) FILTER (model_alias = 'production') AS production
    FROM resolve_alias
    GROUP BY model_name
), judged AS (
    SELECT *,
        CASE
            WHEN len(string_split(model_name, '.')) <> 3 THEN 'bad_model_name'
            WHEN approved_by = '' OR confirm_token <> 'PROMOTE' THEN 'not_approved'
            WHEN model_version IS NULL THEN 'no_staging'
            WHEN candidate_version NOT IN ('', model_version) THEN 'not_staging_version'
            WHEN registered_ts IS NULL THEN 'no_passing_record'
            ELSE 'promoted'
        END AS outcome
    FROM requests
    LEFT JOIN aliases USING (model_name)
    LEFT JOIN latest_passing_record USING (environment, model_name, model_version)
)
SELECT request_id, outcome, model_version AS promoted_version,
    lag(model_version, 1, production) OVER (
        PARTITION BY model_name ORDER BY requested_ts, request_id
    ) AS previous_version,
    approved_by, model_run_id, training_batch_id
FROM judged
WHERE outcome = 'promoted'
UNION ALL BY NAME
SELECT request_id, outcome FROM judged WHERE outcome <> 'promoted'
