SELECT user_id, session_id, timestamp, step, item_id, coalesce(sum_of_properties, 0) AS properties_sum
FROM train_clicks LEFT JOIN described USING (item_id)
