-- uses: feature_values
WITH samples AS (
    SELECT feature, amount, input_role = 'scoring' AS is_own,
        unnest(if(
            input_role = 'scoring',
            [batch_id],
            (SELECT list(DISTINCT batch_id) FROM gold_features WHERE input_role = 'scoring')
        )) AS compared_batch
    FROM feature_values
    WHERE feature IN (
        'tenure', 'monthly_charges', 'total_charges', 'avg_monthly_spend', 'spend_delta'
    )
), shares AS (
    SELECT *,
        sum(is_own::INTEGER) OVER rising / sum(is_own::INTEGER) OVER pair AS own_share,
        sum((NOT is_own)::INTEGER) OVER rising / sum((NOT is_own)::INTEGER) OVER pair AS base_share
    FROM samples
    WINDOW pair AS (PARTITION BY compared_batch, feature),
        rising AS (PARTITION BY compared_batch, feature ORDER BY amount)
)
SELECT compared_batch AS batch_id, feature, count(*) FILTER (is_own) AS row_count,
    max(abs(own_share - base_share)) AS ks_distance
FROM shares
GROUP BY ALL
HAVING NOT bool_and(is_own)
