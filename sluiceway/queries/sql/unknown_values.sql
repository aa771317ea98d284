SELECT column_name, raw_value, count(*) AS row_count, count(DISTINCT batch_id) AS batch_count
FROM bronze_customers UNPIVOT (raw_value FOR column_name IN (
    contract, churn, internet_service, payment_method, tech_support, paperless_billing
))
WHERE NOT CASE column_name
    WHEN 'contract' THEN lower(trim(raw_value, ' ')) IN ('month-to-month', 'one year', 'two year')
    WHEN 'churn' THEN lower(trim(raw_value, ' ')) IN ('yes', 'no')
    WHEN 'internet_service' THEN raw_value IN ('DSL', 'Fiber optic', 'No')
    WHEN 'payment_method'
    THEN raw_value IN ('Electronic check', 'Mailed check', 'Bank transfer', 'Credit card')
    ELSE raw_value IN ('Yes', 'No')
END
GROUP BY ALL
