-- uses: silver_validate
SELECT batch_id,
    count(*) AS row_count,
    row_count - count(internet_service) AS null_is_fiber,
    row_count - count(payment_method) AS null_is_echeck,
    row_count - count(tech_support) AS null_has_tech_support,
    row_count - count(paperless_billing) AS null_is_paperless,
    null_is_fiber + null_is_echeck + null_has_tech_support + null_is_paperless = 0 AS passed
FROM silver_validate
GROUP BY batch_id
