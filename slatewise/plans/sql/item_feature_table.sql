SELECT item_id, coalesce(n_clicks, 0) AS n_clicks, views, coalesce(n_clicks, 0) / views AS clicks_views_ratio,
    CASE WHEN views > 5 AND n_clicks > 3 THEN n_clicks / views END AS supported_ratio, sum_of_properties
FROM view_counts LEFT JOIN click_counts USING (item_id) LEFT JOIN described USING (item_id)
