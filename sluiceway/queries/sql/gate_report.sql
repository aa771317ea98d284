-- uses: checked_rows, valid_copies
SELECT batch_id,
    count(*) AS row_count,
    count(*) FILTER (NOT is_valid) AS invalid_rows,
    count(*) FILTER (list_contains(rules, 'key')) AS key_rows,
    count(*) FILTER (list_contains(rules, 'domain')) AS domain_rows,
    count(*) FILTER (list_contains(rules, 'numeric')) AS numeric_rows,
    count(*) FILTER (list_contains(rules, 'range')) AS range_rows,
    count(*) FILTER (list_contains(rules, 'blank_total')) AS blank_total_rows,
    count(DISTINCT customer_id) FILTER (conflicting) AS conflicting_customers,
    invalid_rows + conflicting_customers = 0 AS passed
FROM checked_rows
LEFT JOIN valid_copies USING (batch_id, customer_id)
GROUP BY batch_id
