SELECT utc_time::DATE AS event_date, count(DISTINCT session_id) AS n_sessions, count(*) AS n_events
FROM train_events GROUP BY ALL
