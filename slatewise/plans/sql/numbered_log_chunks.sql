SELECT id, (10 * id // count(*) OVER ())::INTEGER AS chunk, source, user_id, session_id, timestamp, step, action_type
FROM (SELECT *, row_number() OVER (ORDER BY source DESC, timestamp, session_id, step, user_id) - 1 AS id FROM parsed)
