-- The areas of each cohort in to_rank. ROC AUC comes from mid-ranks, the others from a mean
-- over the positive rows.
WITH ranked AS (
    SELECT cohort, churn_label,
        (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
        avg(churn_label) OVER falling AS precision_here,
        avg(churn_label) OVER (
            falling RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP
        ) AS precision_before
    FROM to_rank
    WHERE churn_label IS NOT NULL
    WINDOW rising AS (PARTITION BY cohort ORDER BY churn_probability),
        falling AS (PARTITION BY cohort ORDER BY churn_probability DESC)
)
SELECT cohort,
    count(*) FILTER (churn_label = 1) AS positives,
    count(*) FILTER (churn_label = 0) AS negatives,
    (sum(mid_rank * churn_label) - positives * (positives + 1) / 2)
        / nullif(positives * negatives, 0) AS roc_auc,
    avg(precision_here) FILTER (churn_label = 1) AS average_precision,
    avg(precision_here + coalesce(precision_before, precision_here)) FILTER (churn_label = 1) / 2
        AS pr_auc
FROM ranked
GROUP BY cohort
