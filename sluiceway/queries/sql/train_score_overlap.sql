-- uses: feature_vectors
WITH trained AS (
    SELECT customer_id, list(inputs) AS seen
    FROM feature_vectors
    WHERE input_role = 'training'
    GROUP BY customer_id
)
SELECT batch_id, count(*) AS row_count, count(seen) AS known_customers,
    count(*) FILTER (list_contains(seen, inputs)) AS identical_rows,
    identical_rows / row_count AS identical_share
FROM feature_vectors
LEFT JOIN trained USING (customer_id)
WHERE input_role = 'scoring'
GROUP BY batch_id
