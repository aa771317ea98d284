SELECT nullif(COLUMNS(*), '') AS '\0'
FROM (
    SELECT batch_id, customer_id, senior_citizen, tenure, contract, internet_service,
        payment_method, tech_support, paperless_billing, monthly_charges, total_charges, churn,
        agent_note
    FROM bronze_customers
)
