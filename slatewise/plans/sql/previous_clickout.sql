WITH history AS (
    SELECT session_id, event_no, coalesce(lag(number) OVER ordered, -1) AS last_click_item,
        coalesce(lag(item_list) OVER ordered = item_list, false)::INTEGER AS equal_last_impressions,
        timestamp - lag(timestamp) OVER ordered AS clickout_time_diff,
        coalesce(last_value(slot - 1 IGNORE NULLS) OVER earlier, 25) AS last_click_impression,
        nullif(last_value(price_list[slot] IGNORE NULLS) OVER earlier, 0) AS last_price
    FROM (SELECT *, list_position(item_list, number) AS slot FROM lists WHERE source = 'train' AND well_formed)
    WINDOW ordered AS (PARTITION BY session_id ORDER BY event_no),
        earlier AS (PARTITION BY session_id ORDER BY event_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT user_id, session_id, timestamp, step, impression_index, item_id, price, last_click_item, equal_last_impressions,
    clickout_time_diff, last_click_impression, last_price, price - last_price AS price_diff, price / last_price AS price_ratio
FROM train_offered JOIN history USING (session_id, event_no)
