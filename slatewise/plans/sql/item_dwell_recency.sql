WITH visits AS (
    SELECT *, lead(timestamp) OVER (PARTITION BY session_id ORDER BY event_no) - timestamp AS dwell FROM train_events
)
SELECT c.user_id, c.session_id, c.timestamp, c.step, c.impression_index, c.item_id,
    min(c.timestamp - e.timestamp) AS item_time_diff,
    max(dwell) FILTER (e.event_no < c.event_no - 1) AS max_time_elapse,
    (sum(dwell) FILTER (e.event_no < c.event_no - 1))::BIGINT AS sum_time_elapse,
    avg(dwell) FILTER (e.event_no < c.event_no - 1) AS avg_time_elapse
FROM train_offered c
LEFT JOIN visits e ON e.session_id = c.session_id AND e.item = c.item_id AND e.event_no < c.event_no
GROUP BY ALL
