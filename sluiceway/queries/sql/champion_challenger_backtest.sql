-- uses: backtest_scores AS to_rank, ranking_areas
WITH sides AS (
    SELECT *,
        2 * sum(churn_prediction * churn_label) OVER side
            / greatest(sum(churn_prediction + churn_label) OVER side, 1) AS f1
    FROM to_rank
    JOIN ranking_areas USING (cohort)
    WINDOW side AS (PARTITION BY cohort)
)
SELECT batch_id,
    count(*) AS row_count,
    count(*) FILTER (production.churn_prediction <> staging.churn_prediction) AS changed_decisions,
    production.roc_auc AS production_roc_auc, staging.roc_auc AS staging_roc_auc,
    production.f1 AS production_f1, staging.f1 AS staging_f1
FROM (FROM sides WHERE model_alias = 'production') AS production
JOIN (FROM sides WHERE model_alias = 'staging') AS staging USING (batch_id, customer_id)
GROUP BY ALL
