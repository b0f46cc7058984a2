WITH scored AS (
    SELECT *,
        (n_clicks - avg(n_clicks) OVER ()) / nullif(stddev_samp(n_clicks) OVER (), 0)
        + (sum_of_properties - avg(sum_of_properties) OVER ()) / nullif(stddev_samp(sum_of_properties) OVER (), 0)
        - (price - avg(price) OVER ()) / nullif(stddev_samp(price) OVER (), 0) AS score
    FROM offered LEFT JOIN click_counts USING (item_id) LEFT JOIN described USING (item_id)
    WHERE source = 'test' AND reference IS NULL
)
SELECT user_id, session_id, timestamp, step,
    string_agg(item_id, ' ' ORDER BY score DESC NULLS LAST, impression_index) AS item_recommendations
FROM scored GROUP BY ALL
