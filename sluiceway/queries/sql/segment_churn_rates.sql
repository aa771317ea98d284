WITH segments AS (
    SELECT input_role, churn_label, avg(churn_label) OVER (PARTITION BY input_role) AS overall,
        'all' AS "all",
        COLUMNS(['tenure_bucket', 'senior_citizen', 'is_month_to_month', 'is_fiber', 'is_echeck',
            'has_tech_support', 'is_paperless'])::VARCHAR
    FROM gold_features
    WHERE churn_label IS NOT NULL
)
SELECT input_role, segment_name, segment_value, count(*) AS row_count,
    avg(churn_label) AS churn_rate, avg(churn_label) / nullif(max(overall), 0) AS lift
FROM segments UNPIVOT (
    segment_value FOR segment_name IN (COLUMNS(* EXCLUDE (input_role, churn_label, overall)))
)
GROUP BY ALL
