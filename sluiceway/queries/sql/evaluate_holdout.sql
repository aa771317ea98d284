-- uses: candidate_measures, best_candidate
SELECT candidate_measures.*
FROM candidate_measures
JOIN best_candidate USING (model_name, training_batch_id)
WHERE split_name = 'validation' OR candidate_no = winner_no
