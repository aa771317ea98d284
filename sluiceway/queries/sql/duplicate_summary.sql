-- uses: valid_copies
SELECT batch_id,
    count(*) AS customers,
    count(*) FILTER (copies > 1) AS repeated_customers,
    sum(copies - 1)::BIGINT AS surplus_rows,
    max(copies) AS max_copies,
    coalesce(array_to_string(min(customer_id, 5) FILTER (conflicting), ', '), '') AS conflict_sample
FROM valid_copies
GROUP BY batch_id
