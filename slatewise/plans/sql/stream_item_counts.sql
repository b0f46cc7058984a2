SELECT item_id, coalesce(n_clicks, 0) AS n_clicks, coalesce(views, 0) AS views,
    coalesce(n_clicks, 0) / views AS clicks_views_ratio
FROM click_counts FULL JOIN view_counts USING (item_id)
