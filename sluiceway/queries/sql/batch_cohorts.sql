-- The stored predictions, in one cohort per batch.
SELECT *, batch_id AS cohort FROM predictions
