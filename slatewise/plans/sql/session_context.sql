WITH clickouts AS (
    SELECT *, lag(action) OVER earlier AS last_action, lag(item) OVER earlier AS last_item
    FROM train_events WINDOW earlier AS (PARTITION BY session_id ORDER BY event_no) QUALIFY is_clickout
)
SELECT c.user_id, c.session_id, c.timestamp, c.step, c.last_action,
    count(DISTINCT e.item) FILTER (e.item <> -1) AS num_interacted_items,
    count(DISTINCT e.action) FILTER (e.item = c.last_item) AS last_item_interaction,
    (max(e.timestamp) - min(e.timestamp)) / nullif(count(e.timestamp) - 1, 0) AS time_diff_sess_avg
FROM clickouts c LEFT JOIN train_events e ON e.session_id = c.session_id AND e.event_no < c.event_no
GROUP BY ALL
