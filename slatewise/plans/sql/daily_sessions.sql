SELECT source, utc_time::DATE AS event_date, count(DISTINCT session_id) AS n_sessions FROM parsed GROUP BY ALL
