-- Each scored row at each check of its batch, with the label that Gold then holds.
-- uses: score_batch, label_backfill_merge
SELECT *, concat_ws(' ', batch_id, check_no) AS cohort
FROM (
    SELECT *, 1 AS check_no FROM score_batch
    UNION ALL
    SELECT score_batch.* REPLACE (merged.churn_label AS churn_label), 2
    FROM score_batch
    JOIN label_backfill_merge AS merged USING (batch_id, customer_id)
    QUALIFY bool_or(label_change <> 'unchanged') OVER (PARTITION BY batch_id)
)
