SELECT user_id, session_id, timestamp, step, platform, city, device, item_id, flags
FROM train_clicks JOIN item_flags USING (item_id)
