-- The features with their place in the model.
SELECT unnest(names) AS feature, generate_subscripts(names, 1) AS place
FROM (
    SELECT ['senior_citizen', 'tenure', 'monthly_charges', 'total_charges', 'avg_monthly_spend',
        'spend_delta', 'is_month_to_month', 'is_fiber', 'is_echeck', 'has_tech_support',
        'is_paperless'] AS names
)
