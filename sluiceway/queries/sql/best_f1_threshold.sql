-- uses: score_curve
SELECT DISTINCT ON (model_name, model_version)
    model_name, model_version, churn_probability AS best_threshold, tp + fp AS flagged, tp,
    2 * tp / (flagged + max(tp) OVER (PARTITION BY model_name, model_version)) AS f1
FROM score_curve
ORDER BY f1 DESC, best_threshold DESC
