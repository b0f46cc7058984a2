SELECT DISTINCT file_name, user_id, session_id, timestamp, step, array_to_string(ranked, ' ') AS item_recommendations
FROM submissions JOIN scored_lists USING (user_id, session_id, timestamp, step)
