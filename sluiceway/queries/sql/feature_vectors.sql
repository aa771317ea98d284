-- Every stored feature row, with its features as one list in model order.
SELECT *,
    [senior_citizen, tenure, monthly_charges, total_charges, avg_monthly_spend, spend_delta,
        is_month_to_month, is_fiber, is_echeck, has_tech_support, is_paperless] AS inputs
FROM gold_features
