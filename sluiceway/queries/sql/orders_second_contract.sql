WITH judged AS (
    SELECT *,
        upper(trim(o_orderstatus, ' ')) AS state,
        upper(trim(o_orderpriority, ' ')) AS priority,
        CASE
            WHEN o_custkey IS NULL THEN 'key'
            WHEN (state IN ('F', 'O', 'P') AND priority IN (
                '1-URGENT', '2-HIGH', '3-MEDIUM', '4-NOT SPECIFIED', '5-LOW'
            )) IS NOT TRUE THEN 'domain'
            WHEN isfinite(o_totalprice) IS NOT TRUE THEN 'numeric'
            WHEN o_totalprice < 0 THEN 'range'
        END AS broken_rule
    FROM orders
)
SELECT o_orderkey, broken_rule,
    CASE
        WHEN broken_rule IS NOT NULL THEN NULL
        WHEN o_totalprice <= 100000 THEN 'low'
        WHEN o_totalprice <= 300000 THEN 'mid'
        ELSE 'high'
    END AS price_bucket,
    CASE WHEN broken_rule IS NULL THEN (priority = '1-URGENT')::INTEGER END AS is_urgent,
    CASE WHEN broken_rule IS NULL THEN (state = 'F')::INTEGER END AS fulfilled_label
FROM judged
