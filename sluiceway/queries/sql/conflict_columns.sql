-- uses: checked_rows
WITH texts AS (
    SELECT batch_id, customer_id, COLUMNS(* EXCLUDE (batch_id, customer_id))::VARCHAR
    FROM (SELECT batch_id, customer_id, business.* FROM checked_rows WHERE is_valid)
)
SELECT batch_id, customer_id, replace(field, 'churn_label', 'churn') AS column_name,
    count(DISTINCT [cell]) AS distinct_values, count(*) AS copies
FROM texts UNPIVOT INCLUDE NULLS (cell FOR field IN (COLUMNS(* EXCLUDE (batch_id, customer_id))))
GROUP BY ALL
HAVING distinct_values > 1
