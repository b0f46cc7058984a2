SELECT item_id, count(*) FILTER (action_type = 'clickout item') AS impression_count,
    count(*) FILTER (action_type = 'interaction item image') AS global_interaction_image_count,
    count(*) FILTER (action_type = 'interaction item deals') AS global_interaction_deals_count,
    count(*) FILTER (action_type <> 'clickout item') AS global_interaction_count
FROM (
    SELECT item_id, action_type, source, session_id FROM showings
    UNION ALL SELECT DISTINCT item, action_type, source, session_id FROM log_events WHERE is_interaction AND item >= 0
)
GROUP BY item_id
