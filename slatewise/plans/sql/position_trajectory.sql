WITH recent AS (
    SELECT session_id, event_no, lag(item, 1) OVER earlier AS item_1, lag(item, 2) OVER earlier AS item_2,
        lag(item, 3) OVER earlier AS item_3
    FROM train_events WINDOW earlier AS (PARTITION BY session_id ORDER BY event_no)
),
placed AS (
    SELECT *, list_position(item_list, item_1) - 1 AS a, list_position(item_list, item_2) - 1 AS b,
        list_position(item_list, item_3) - 1 AS c
    FROM train_offered JOIN recent USING (session_id, event_no)
)
SELECT user_id, session_id, timestamp, step, impression_index, item_id, a AS last_interact_index,
    a - b AS last_second_last_imp_idx_diff, 2 * a - b AS predicted_next_imp_idx, a - 2 * b + c AS imp_idx_velocity,
    coalesce(item_id = item_1, false)::INTEGER AS equal_last_item,
    coalesce(item_id = item_2, false)::INTEGER AS equal_second_last_item
FROM placed
