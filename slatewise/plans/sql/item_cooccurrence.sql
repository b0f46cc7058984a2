WITH touches AS (SELECT DISTINCT session_id, item FROM log_events WHERE is_interaction AND item >= 0)
SELECT a.item AS item_a, b.item AS item_b, count(*) AS n_sessions
FROM touches a JOIN touches b ON a.session_id = b.session_id AND a.item <> b.item GROUP BY ALL
