SELECT user_id, session_id, timestamp, step, impression_index, item_id, coalesce(n_clicks, -1) AS n_clicks,
    coalesce(views, -1) AS views, coalesce(sum_of_properties, -1) AS sum_of_properties,
    (n_clicks IS NULL)::INTEGER + (views IS NULL)::INTEGER + (sum_of_properties IS NULL)::INTEGER AS n_missing
FROM shown LEFT JOIN click_counts USING (item_id) LEFT JOIN view_counts USING (item_id) LEFT JOIN described USING (item_id)
WHERE source = 'test' AND reference IS NULL AND n_missing > 0
