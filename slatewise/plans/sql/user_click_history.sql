WITH history AS (
    SELECT source, user_id, session_id, event_no, number,
        row_number() OVER (PARTITION BY user_id ORDER BY timestamp, session_id, step, source DESC) AS click_no
    FROM log_events WHERE is_clickout
),
answered AS (
    SELECT c.source, c.user_id, c.session_id, c.timestamp, c.step, c.impression_index, c.item_id,
        (count(e.click_no) > 0)::INTEGER AS is_clicked, min(own.click_no - e.click_no - 1) AS click_diff
    FROM offered c
    JOIN history own ON own.source = c.source AND own.session_id = c.session_id AND own.event_no = c.event_no
    LEFT JOIN history e ON e.user_id = c.user_id AND e.number = c.item_id AND e.click_no < own.click_no
    GROUP BY ALL
)
SELECT *, avg(is_clicked) OVER (PARTITION BY source, user_id, session_id, timestamp, step) AS avg_is_clicked FROM answered
