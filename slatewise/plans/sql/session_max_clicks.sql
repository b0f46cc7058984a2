SELECT user_id, session_id, timestamp, step, impression_index, item_id, n_clicks,
    max(n_clicks) OVER (PARTITION BY session_id) AS max_clicks_in_impression
FROM shown LEFT JOIN click_counts USING (item_id) WHERE source = 'test'
