WITH counts AS (
    SELECT c.user_id, c.session_id, c.timestamp, c.step, c.impression_index, c.item_id,
        count(*) FILTER (e.action_type = 'interaction item image') AS local_interaction_image_count,
        count(*) FILTER (e.action_type = 'interaction item deals') AS local_interaction_deals_count,
        count(*) FILTER (e.action_type = 'interaction item rating') AS local_interaction_rating_count,
        count(*) FILTER (e.is_clickout) AS local_interaction_clickout_count,
        count(*) FILTER (NOT e.is_clickout) AS local_interaction_count,
        (count(e.item) > 0)::INTEGER AS is_interacted
    FROM train_offered c
    LEFT JOIN train_events e ON e.session_id = c.session_id AND e.item = c.item_id AND e.event_no < c.event_no
    GROUP BY ALL
)
SELECT *,
    (local_interaction_image_count = greatest(1, max(local_interaction_image_count) OVER own_list))::INTEGER AS equal_max_liic,
    avg(is_interacted) OVER own_list AS avg_is_interacted, avg(local_interaction_image_count) OVER own_list AS avg_liic,
    avg(local_interaction_deals_count) OVER own_list AS avg_lidc,
    avg(local_interaction_clickout_count) OVER own_list AS avg_licc
FROM counts WINDOW own_list AS (PARTITION BY user_id, session_id, timestamp, step)
