WITH marked AS (
    SELECT *, is_click AND row_number() OVER (
        PARTITION BY user_id, is_click ORDER BY timestamp DESC, session_id DESC, step DESC) = 1 AS hidden
    FROM (SELECT *, is_clickout AND number IS NOT NULL AS is_click FROM train_events)
)
SELECT user_id, session_id, timestamp, step, action_type, CASE WHEN NOT hidden THEN reference END AS reference,
    platform, city, device, current_filters, impressions, prices, CASE WHEN hidden THEN number END AS true_item_id
FROM marked
