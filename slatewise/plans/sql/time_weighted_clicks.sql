SELECT user_id, session_id, timestamp, step, item_id, n_clicks, fraction AS linear_weight,
    tenths / 10 AS weight_of_time, tenths / 10 * n_clicks AS weighted_clicks
FROM click_weights JOIN click_counts USING (item_id)
