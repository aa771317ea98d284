-- uses: gate_report, gate_feature_nulls
SELECT batch_id,
    CASE WHEN NOT bronze.passed THEN 'silver_rejected' WHEN silver.passed THEN 'done'
        ELSE 'gold_rejected' END AS status,
    bronze.row_count AS bronze_rows,
    silver.row_count AS silver_rows,
    CASE WHEN silver.passed THEN silver.row_count END AS gold_rows
FROM gate_report AS bronze
LEFT JOIN gate_feature_nulls AS silver USING (batch_id)
