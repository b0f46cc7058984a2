SELECT user_id, session_id, timestamp, step,
    string_agg(item_id, ' ' ORDER BY abs(price * len(price_list) - list_sum(price_list)), impression_index)
        AS item_recommendations
FROM offered WHERE source = 'test' AND reference IS NULL GROUP BY ALL
