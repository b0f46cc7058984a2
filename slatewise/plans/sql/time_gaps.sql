WITH gaps AS (
    SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY session_id ORDER BY event_no) AS time_diff FROM train_events
),
changes AS (
    SELECT *, time_diff - lag(time_diff) OVER (PARTITION BY session_id ORDER BY event_no) AS time_diff_diff FROM gaps
)
SELECT user_id, session_id, timestamp, step, time_diff, time_diff_diff,
    time_diff_diff - lag(time_diff_diff) OVER earlier AS time_diff_diff_diff,
    lag(time_diff, 1) OVER earlier AS time_diff_2, lag(time_diff, 2) OVER earlier AS time_diff_3
FROM changes WINDOW earlier AS (PARTITION BY session_id ORDER BY event_no)
