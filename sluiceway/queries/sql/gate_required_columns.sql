WITH headers AS (
    SELECT source_file, batch_id, list_distinct(string_split(line_text, ',')) AS names,
        ['customer_id', 'senior_citizen', 'tenure', 'contract', 'internet_service',
            'payment_method', 'tech_support', 'paperless_billing', 'monthly_charges',
            'total_charges', 'churn'] AS required,
        list_sort(list_filter(required, lambda n: NOT list_contains(names, n))) AS missing,
        list_sort(list_filter(names, lambda n: NOT list_contains(required, n))) AS extra
    FROM landed_lines
    WHERE line_no = 1
)
SELECT source_file, batch_id,
    coalesce(array_to_string(missing, ','), '') AS missing_columns,
    coalesce(array_to_string(extra, ','), '') AS extra_columns,
    len(missing) = 0 AS passed
FROM headers
