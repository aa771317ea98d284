-- uses: day_zero_features, gate_report
FROM day_zero_features
WHERE batch_id IN (SELECT batch_id FROM gate_report WHERE passed)
