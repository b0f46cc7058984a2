WITH levels AS (
    SELECT coalesce(list_sort(list(DISTINCT platform)), []) AS platforms, coalesce(list_sort(list(DISTINCT device)), []) AS devices
    FROM train_events WHERE is_clickout
)
SELECT source, user_id, session_id, timestamp, step,
    coalesce(array_to_string(list_transform(platforms, lambda level: (level = platform)::INTEGER), ''), '') AS platform_flags,
    coalesce(array_to_string(list_transform(devices, lambda level: (level = device)::INTEGER), ''), '') AS device_flags
FROM log_events, levels WHERE is_clickout
