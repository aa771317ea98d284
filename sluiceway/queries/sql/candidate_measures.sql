-- The measures of every training run, candidate and split. ROC AUC comes from mid-ranks.
WITH ranked AS (
    SELECT *,
        (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
        avg(churn_label) OVER (part ORDER BY churn_probability DESC) AS precision_rate
    FROM holdout_scores
    WINDOW part AS (PARTITION BY model_name, training_batch_id, candidate_no, split_name),
        rising AS (part ORDER BY churn_probability)
), sums AS (
    SELECT model_name, training_batch_id, candidate_no, split_name,
        count(*) AS row_count,
        sum(churn_label) AS positives,
        sum(mid_rank * churn_label) AS rank_sum,
        avg(precision_rate) FILTER (churn_label = 1) AS average_precision,
        count(*) FILTER (churn_probability >= 0.5) AS flagged,
        count(*) FILTER (churn_probability >= 0.5 AND churn_label = 1) AS tp
    FROM ranked
    GROUP BY ALL
)
SELECT model_name, training_batch_id, candidate_no, split_name, row_count,
    (rank_sum - positives * (positives + 1) / 2)
        / nullif(positives * (row_count - positives), 0) AS roc_auc,
    average_precision,
    2 * tp / greatest(flagged + positives, 1) AS f1
FROM sums
