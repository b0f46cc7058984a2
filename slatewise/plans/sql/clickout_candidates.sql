SELECT user_id, session_id, timestamp, step, impression_index, item_id, impression_index + 1 AS list_position, price,
    len(item_list)::INTEGER AS number_of_impressions, label, price_rank, mean_price,
    price - mean_price AS difference_mean_price, abs(price - mean_price) AS mean_price_difference
FROM train_offered
