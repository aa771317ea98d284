-- For each batch and customer with valid rows: how many there are and whether they disagree.
-- uses: checked_rows
SELECT batch_id, customer_id, count(*) AS copies, count(DISTINCT business) > 1 AS conflicting
FROM checked_rows
WHERE is_valid
GROUP BY ALL
