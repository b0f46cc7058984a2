SELECT user_id, session_id, timestamp, step,
    count(*) OVER (PARTITION BY session_id ORDER BY step) AS step_rank,
    count(*) OVER (PARTITION BY session_id ORDER BY timestamp) AS sess_step,
    CASE WHEN is_clickout THEN count(*) OVER (PARTITION BY session_id, is_clickout ORDER BY step DESC) END AS clickout_rank
FROM train_events
