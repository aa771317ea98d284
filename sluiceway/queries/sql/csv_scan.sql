-- uses: landed_rows
SELECT source_file, customer_id, senior_citizen, tenure, contract, internet_service,
    payment_method, tech_support, paperless_billing, monthly_charges, total_charges, churn,
    agent_note, ragged
FROM landed_rows
