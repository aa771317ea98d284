-- uses: monitor_batch
WITH verdicts AS (
    SELECT model_name, split_part(metric, ':', 1) AS gate_name, batch_id, passed, first_scored
    FROM monitor_batch
    JOIN (SELECT batch_id, min(scored_ts) AS first_scored FROM predictions GROUP BY ALL)
        USING (batch_id)
), placed AS (
    SELECT *,
        count(*) OVER (PARTITION BY model_name, gate_name) AS last_place,
        row_number() OVER (PARTITION BY model_name, gate_name ORDER BY first_scored, batch_id)
            AS place,
        place - row_number() OVER (
            PARTITION BY model_name, gate_name, passed ORDER BY first_scored, batch_id
        ) AS episode
    FROM verdicts
)
SELECT model_name, gate_name, arg_min(batch_id, place) AS first_batch_id,
    arg_max(batch_id, place) AS last_batch_id, count(*) AS batch_count,
    bool_or(place = last_place) AS still_open
FROM placed
WHERE NOT passed
GROUP BY model_name, gate_name, episode
