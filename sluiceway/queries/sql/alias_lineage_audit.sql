WITH named AS (
    SELECT *, coalesce((
        SELECT arg_max(moved.model_version, event_seq)
        FROM alias_events AS moved
        WHERE moved.model_name = score.model_name AND moved.model_alias = score.model_alias
            AND event_ts <= scored_ts
    ), 'none') AS alias_version
    FROM predictions AS score
)
SELECT batch_id, model_name, model_alias, model_version, alias_version, count(*) AS row_count,
    model_version = alias_version AS consistent
FROM named
GROUP BY ALL
