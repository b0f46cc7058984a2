SELECT user_id, session_id, timestamp, step, min(impression_index) FILTER (label = 1) AS target_index,
    arg_min(price, impression_index) FILTER (label = 1) AS target_price,
    arg_min(price_rank, impression_index) FILTER (label = 1) AS target_price_rank
FROM train_offered GROUP BY ALL
