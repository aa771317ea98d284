SELECT batch_id,
    count(*) FILTER (scored_ts IS NOT NULL AND ingest_ts IS NOT NULL) AS matched_rows,
    count(scored_ts) - matched_rows AS prediction_only_rows,
    count(ingest_ts) - matched_rows AS gold_only_rows,
    matched_rows - count(gold.churn_label) FILTER (scored_ts IS NOT NULL) AS unlabelled_rows,
    matched_rows > 0 AND unlabelled_rows = 0 AS ready
FROM predictions
FULL JOIN gold_features AS gold USING (batch_id, customer_id)
GROUP BY batch_id
HAVING count(scored_ts) > 0 OR bool_or(input_role = 'scoring')
