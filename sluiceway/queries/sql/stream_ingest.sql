-- uses: landed_rows
SELECT customer_id, senior_citizen, tenure, contract, internet_service, payment_method,
    tech_support, paperless_billing, monthly_charges, total_charges, churn, batch_id, source_file
FROM landed_rows
WHERE names = ['customer_id', 'senior_citizen', 'tenure', 'contract', 'internet_service',
    'payment_method', 'tech_support', 'paperless_billing', 'monthly_charges', 'total_charges',
    'churn']
