-- Both versions' scores, in one cohort per batch and alias.
-- uses: backtest_inputs AS to_score, model_scores
SELECT *, [batch_id, model_alias] AS cohort FROM model_scores
