-- The features of every raw batch that passes Silver and Gold when a null label is allowed.
-- Money is counted in billionths, so that halves are exact.
-- uses: checked_rows
WITH accepted AS (
    SELECT batch_id
    FROM checked_rows
    GROUP BY batch_id
    HAVING bool_and(is_valid OR (churn IS NULL AND list_count(rules) = 1))
        AND count(DISTINCT customer_id) = count(DISTINCT (customer_id, business))
        AND count(*)
            = count(internet_service || payment_method || tech_support || paperless_billing)
), silver AS (
    SELECT batch_id, customer_id, business.*, job_run_id, source_file, ingest_ts
    FROM checked_rows
    JOIN accepted USING (batch_id)
    QUALIFY row_number() OVER (
        PARTITION BY batch_id, customer_id
        ORDER BY ingest_ts DESC, source_file DESC, job_run_id DESC
    ) = 1
), money AS (
    SELECT *,
        greatest(tenure, 1)::HUGEINT * 10000000 AS per_cent,
        (total_charges::VARCHAR::DECIMAL(27, 9) * 1000000000)::HUGEINT AS total_units,
        ((2 * total_units + per_cent) // (2 * per_cent))::DECIMAL(20, 0) * 0.01 AS average
    FROM silver
)
SELECT customer_id,
    CASE
        WHEN tenure <= 6 THEN '0-6m'
        WHEN tenure <= 24 THEN '7-24m'
        WHEN tenure <= 48 THEN '25-48m'
        ELSE '49m+'
    END AS tenure_bucket,
    senior_citizen, tenure, monthly_charges, total_charges,
    average::DOUBLE AS avg_monthly_spend,
    round(monthly_charges::VARCHAR::DECIMAL(27, 9) - average, 2)::DOUBLE AS spend_delta,
    (contract = 'Month-to-month')::INTEGER AS is_month_to_month,
    (internet_service = 'Fiber optic')::INTEGER AS is_fiber,
    (payment_method = 'Electronic check')::INTEGER AS is_echeck,
    (tech_support = 'Yes')::INTEGER AS has_tech_support,
    (paperless_billing = 'Yes')::INTEGER AS is_paperless,
    churn_label, batch_id, job_run_id, source_file, ingest_ts
FROM money
