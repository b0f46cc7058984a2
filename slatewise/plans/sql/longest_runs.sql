WITH numbered AS (
    SELECT session_id, item, event_no - row_number() OVER (PARTITION BY session_id, item ORDER BY event_no) AS run
    FROM train_events
)
SELECT session_id, item AS item_id, max(n) AS longest_run
FROM (SELECT session_id, item, run, count(*) AS n FROM numbered GROUP BY ALL) GROUP BY ALL
