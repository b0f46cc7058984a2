SELECT user_id, session_id, timestamp, step, item AS item_id, lag(item, 1, -1) OVER earlier AS last_item,
    lag(item, 2, -1) OVER earlier AS second_last_item, lag(item, 3, -1) OVER earlier AS third_last_item
FROM train_events WINDOW earlier AS (PARTITION BY session_id ORDER BY event_no)
