-- A row's placement is the share of the other class that it is ranked correctly against.
WITH placed AS (
    SELECT model_name, training_batch_id, candidate_no, churn_label,
        (rank() OVER pooled + count(*) OVER pooled - rank() OVER own - count(*) OVER own) / 2
            / nullif(count(*) OVER candidate - count(*) OVER class, 0) AS others_below,
        if(churn_label = 1, others_below, 1 - others_below) AS placement
    FROM holdout_scores
    WHERE split_name = 'validation'
    WINDOW candidate AS (PARTITION BY model_name, training_batch_id, candidate_no),
        class AS (PARTITION BY model_name, training_batch_id, candidate_no, churn_label),
        pooled AS (candidate ORDER BY churn_probability),
        own AS (class ORDER BY churn_probability)
)
SELECT model_name, training_batch_id, candidate_no,
    avg(placement) FILTER (churn_label = 1) AS roc_auc,
    sqrt(
        var_samp(placement) FILTER (churn_label = 1) / nullif(sum(churn_label), 0)
        + var_samp(placement) FILTER (churn_label = 0) / nullif(sum(1 - churn_label), 0)
    ) AS standard_error,
    roc_auc - 1.96 * standard_error AS lower_bound,
    roc_auc + 1.96 * standard_error AS upper_bound
FROM placed
GROUP BY model_name, training_batch_id, candidate_no
