WITH shares AS (
    SELECT model_name, batch_id, bin_no, count(*) AS row_count, min(scored_ts) AS first_scored,
        (count(*) FILTER (least(floor(10 * churn_probability), 9) = bin_no) + 0.5)::DOUBLE
            / (row_count + 5) AS own_share
    FROM (SELECT *, unnest(range(10)) AS bin_no FROM predictions)
    GROUP BY model_name, batch_id, bin_no
), paired AS (
    SELECT *, lag(batch_id) OVER history AS previous_batch_id,
        lag(own_share) OVER history AS previous_share
    FROM shares
    WINDOW history AS (PARTITION BY model_name, bin_no ORDER BY first_scored, batch_id)
)
SELECT model_name, batch_id, previous_batch_id, row_count,
    sum((own_share - previous_share) * ln(own_share / previous_share)) AS stability_index
FROM paired
GROUP BY ALL
