-- uses: feature_values, training_profile
FROM (
    SELECT batch_id, customer_id, feature,
        (amount - training_mean) / coalesce(nullif(training_stddev, 0), 1) AS z
    FROM feature_values
    JOIN training_profile USING (feature)
) PIVOT (max(z) FOR feature IN (
    'senior_citizen', 'tenure', 'monthly_charges', 'total_charges', 'avg_monthly_spend',
    'spend_delta', 'is_month_to_month', 'is_fiber', 'is_echeck', 'has_tech_support', 'is_paperless'
))
