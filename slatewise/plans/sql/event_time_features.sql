SELECT user_id, session_id, timestamp, step, month(utc_time)::INTEGER AS utc_month, day(utc_time)::INTEGER AS utc_day,
    hour(utc_time)::INTEGER AS utc_hour, (hour(utc_time) // 4)::INTEGER AS hour_bucket,
    CASE WHEN step >= 0 THEN ln(1 + step::DOUBLE) END AS step_log, utc_offset_hours
FROM train_events LEFT JOIN platform_zones USING (platform)
