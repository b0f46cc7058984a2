SELECT source, count(*) AS n_rows, min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp,
    count(DISTINCT session_id) AS n_sessions,
    count(DISTINCT session_id) FILTER (timestamp > newest - 86400) AS sessions_last_1d,
    count(DISTINCT session_id) FILTER (timestamp > newest - 172800) AS sessions_last_2d
FROM (SELECT *, max(timestamp) OVER (PARTITION BY source) AS newest FROM parsed)
GROUP BY source
