SELECT session_id, count(*) AS n_events, list(item ORDER BY event_no) AS item_sequence,
    list(action ORDER BY event_no) AS action_sequence, list(gap ORDER BY event_no)[2:] AS gap_sequence
FROM (SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY session_id ORDER BY event_no) AS gap FROM train_events)
GROUP BY session_id
