SELECT user_id, session_id, timestamp, step,
    string_agg(item_id, ' ' ORDER BY coalesce(n_clicks, 0) DESC, impression_index) AS item_recommendations
FROM shown LEFT JOIN recent_click_counts USING (item_id)
WHERE source = 'test' AND reference IS NULL
GROUP BY ALL
