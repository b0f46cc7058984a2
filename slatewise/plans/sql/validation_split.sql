WITH marked AS (
    SELECT user_id, session_id, timestamp, step, event_no = max(event_no) OVER (PARTITION BY session_id) AS is_last
    FROM train_events WHERE is_clickout AND number IS NOT NULL
)
SELECT *, CASE WHEN is_last AND row_number() OVER (PARTITION BY is_last ORDER BY user_id, session_id, timestamp, step) <= 50000
    THEN 'validation' ELSE 'train' END AS side
FROM marked
