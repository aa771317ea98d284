SELECT model_name, model_alias, model_version, model_run_id, event_ts,
    count(*) OVER moves AS move_count
FROM alias_events
LEFT JOIN model_versions USING (model_name, model_version)
WINDOW moves AS (PARTITION BY model_name, model_alias)
QUALIFY event_seq = max(event_seq) OVER moves
