SELECT source, user_id, session_id, timestamp, step, action,
    CASE WHEN is_clickout OR is_interaction THEN number ELSE -1 END AS item_id,
    town, country, country || platform AS country_platform, device || platform AS device_platform,
    coalesce(item_list, []) AS item_list, coalesce(price_list, []) AS price_list
FROM log_events
WHERE NOT is_clickout OR reference IS NULL OR impressions IS NULL OR list_contains(string_split(impressions, '|'), reference)
