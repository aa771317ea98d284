-- Every data line of the landed files, by column name.
-- uses: landed_fields
SELECT
    * EXCLUDE (fields),
    fields[list_position(names, 'customer_id')] AS customer_id,
    fields[list_position(names, 'senior_citizen')] AS senior_citizen,
    fields[list_position(names, 'tenure')] AS tenure,
    fields[list_position(names, 'contract')] AS contract,
    fields[list_position(names, 'internet_service')] AS internet_service,
    fields[list_position(names, 'payment_method')] AS payment_method,
    fields[list_position(names, 'tech_support')] AS tech_support,
    fields[list_position(names, 'paperless_billing')] AS paperless_billing,
    fields[list_position(names, 'monthly_charges')] AS monthly_charges,
    fields[list_position(names, 'total_charges')] AS total_charges,
    fields[list_position(names, 'churn')] AS churn,
    fields[list_position(names, 'agent_note')] AS agent_note,
    len(fields) <> len(names) AS ragged
FROM landed_fields
