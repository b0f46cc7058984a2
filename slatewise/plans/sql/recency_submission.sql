SELECT user_id, session_id, timestamp, step,
    string_agg(item_id, ' ' ORDER BY coalesce(score, 0) DESC, impression_index) AS item_recommendations
FROM shown LEFT JOIN (SELECT item_id, sum(tenths) AS score FROM click_weights GROUP BY item_id) USING (item_id)
WHERE source = 'test' AND reference IS NULL GROUP BY ALL
