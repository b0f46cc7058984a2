WITH targets AS (SELECT DISTINCT session_id FROM test_log WHERE action_type = 'clickout item' AND reference IS NULL),
handed_in AS (SELECT file_name, session_id, count(*) AS n FROM submissions GROUP BY ALL),
counts AS (
    SELECT file_name, sum(n)::BIGINT AS n_rows, count(*) FILTER (n > 1) AS repeated_sessions,
        (SELECT count(*) FROM targets) - count(targets.session_id) AS missing_sessions,
        count(*) - count(targets.session_id) AS extra_sessions
    FROM handed_in LEFT JOIN targets ON handed_in.session_id = targets.session_id
    GROUP BY file_name
)
SELECT *, true AS columns_ok, repeated_sessions = 0 AS duplicates_ok, missing_sessions + extra_sessions = 0 AS sessions_ok,
    repeated_sessions + missing_sessions + extra_sessions = 0 AS passed
FROM counts
