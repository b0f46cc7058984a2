SELECT user_id, session_id, timestamp, step, impression_index + 1 AS list_position, item_id, label AS clicked,
    abs(price - mean_price) AS mean_price_difference, coalesce(n_clicks, 0) AS n_clicks, views,
    coalesce(n_clicks, 0) / views AS clicks_views_ratio, stars, rating_level
FROM train_offered JOIN view_counts USING (item_id) LEFT JOIN click_counts USING (item_id) LEFT JOIN described USING (item_id)
WHERE number IS NOT NULL
