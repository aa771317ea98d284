-- uses: landed_rows, taken_files
SELECT customer_id, senior_citizen, tenure, contract, internet_service, payment_method,
    tech_support, paperless_billing, monthly_charges, total_charges, churn,
    batch_id, batch_id AS job_run_id, source_file
FROM landed_rows
WHERE source_file IN (SELECT source_file FROM taken_files)
