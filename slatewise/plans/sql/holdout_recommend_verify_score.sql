WITH held AS (
    SELECT user_id, session_id, timestamp, step FROM train_clicks
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY timestamp DESC, session_id DESC, step DESC) = 1
),
popularity AS (
    SELECT item_id, count(*) AS n_clicks FROM train_clicks ANTI JOIN held USING (user_id, session_id, timestamp, step)
    WHERE timestamp > (SELECT max(timestamp) FROM train_log) - 7 * 86400 GROUP BY item_id
),
submitted AS (
    SELECT user_id, session_id, timestamp, step, number, sum(label) AS appearances,
        list(item_id ORDER BY coalesce(n_clicks, 0) DESC, impression_index) AS ranked
    FROM shown JOIN held USING (user_id, session_id, timestamp, step) LEFT JOIN popularity USING (item_id)
    WHERE source = 'train' GROUP BY ALL
)
SELECT (SELECT count(*) FROM held) AS n_targets, count(*) AS n_submitted,
    (SELECT count(*) FROM (SELECT session_id FROM submitted GROUP BY session_id HAVING count(*) > 1)) AS repeated_sessions,
    (SELECT count(*) FROM (SELECT session_id FROM held EXCEPT SELECT session_id FROM submitted)) AS missing_sessions,
    avg(CASE WHEN appearances = 1 THEN 1 / list_position(ranked, number) ELSE 0 END) AS mrr
FROM submitted
