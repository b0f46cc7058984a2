WITH sessions AS (
    SELECT session_id, count(*) AS n_events, count(DISTINCT nullif(item, -1)) AS num_interacted_items,
        max(timestamp) AS last_timestamp, arg_max(action_type, event_no) AS last_action_type,
        arg_max(item, event_no) AS last_item
    FROM train_events GROUP BY session_id
),
last_clicks AS (
    SELECT session_id, item_id, impression_index, price FROM train_offered WHERE label = 1
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY event_no DESC, impression_index) = 1
)
SELECT sessions.*, coalesce(item_id, -1) AS last_click_item, coalesce(impression_index, 25) AS last_click_impression,
    nullif(price, 0) AS last_price
FROM sessions LEFT JOIN last_clicks USING (session_id)
