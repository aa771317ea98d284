-- uses: seniority_cohorts AS to_rank, ranking_areas
SELECT model_name, model_version, senior_citizen,
    count(*) AS row_count,
    avg(churn_prediction) AS positive_rate,
    avg(churn_prediction) FILTER (churn_label = 1) AS true_positive_rate,
    avg(churn_prediction) FILTER (churn_label = 0) AS false_positive_rate,
    max(roc_auc) AS roc_auc,
    positive_rate / nullif(max(positive_rate) OVER (PARTITION BY model_name, model_version), 0)
        AS positive_rate_ratio
FROM to_rank
JOIN ranking_areas USING (cohort)
GROUP BY model_name, model_version, senior_citizen
