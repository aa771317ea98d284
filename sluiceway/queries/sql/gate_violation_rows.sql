-- uses: checked_rows
FROM (
    SELECT batch_id, source_file, customer_id,
        unnest(['customer_id', 'senior_citizen', 'tenure', 'contract', 'monthly_charges',
            'total_charges', 'churn']) AS column_name,
        unnest(rules) AS rule_name,
        unnest([customer_id, senior_citizen, tenure, contract, monthly_charges, total_charges,
            churn]) AS raw_value
    FROM checked_rows
)
WHERE rule_name IS NOT NULL
