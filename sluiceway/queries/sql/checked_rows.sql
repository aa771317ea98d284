-- Every raw row with its cleaned business values and the rule that each tested column breaks.
WITH parsed AS (
    SELECT *,
        list_transform(
            [senior_citizen, tenure, monthly_charges, total_charges],
            lambda raw: CASE
                WHEN regexp_full_match(raw, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                    AND isfinite(TRY_CAST(raw AS DOUBLE))
                THEN TRY_CAST(raw AS DOUBLE)
            END
        ) AS numbers,
        numbers[1] AS senior, numbers[2] AS months_in, numbers[3] AS monthly, numbers[4] AS total,
        CASE lower(trim(contract, ' '))
            WHEN 'month-to-month' THEN 'Month-to-month'
            WHEN 'one year' THEN 'One year'
            WHEN 'two year' THEN 'Two year'
        END AS term,
        CASE lower(trim(churn, ' ')) WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS churn_label
    FROM bronze_customers
)
SELECT *,
    {
        senior_citizen: TRY_CAST(senior AS INTEGER),
        tenure: TRY_CAST(months_in AS INTEGER),
        contract: term,
        internet_service: internet_service,
        payment_method: payment_method,
        tech_support: tech_support,
        paperless_billing: paperless_billing,
        monthly_charges: abs(monthly),
        total_charges: abs(coalesce(total, 0)),
        churn_label: churn_label
    } AS business,
    [
        CASE WHEN coalesce(trim(customer_id, ' '), '') = '' THEN 'key' END,
        CASE WHEN senior IN (0, 1) THEN NULL ELSE 'domain' END,
        CASE
            WHEN months_in IS NULL OR TRY_CAST(months_in AS INTEGER) IS DISTINCT FROM months_in
            THEN 'numeric'
            WHEN months_in < 0 THEN 'range'
        END,
        CASE WHEN term IS NULL THEN 'domain' END,
        CASE WHEN monthly IS NULL THEN 'numeric' WHEN monthly < 0 THEN 'range' END,
        CASE
            WHEN trim(total_charges, ' ') = '' THEN if(months_in = 0, NULL, 'blank_total')
            WHEN total IS NULL THEN 'numeric'
            WHEN total < 0 THEN 'range'
        END,
        CASE WHEN churn_label IS NULL THEN 'domain' END
    ] AS rules,
    list_count(rules) = 0 AS is_valid
FROM parsed
