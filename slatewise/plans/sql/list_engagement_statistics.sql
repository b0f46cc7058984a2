WITH engagement AS (
    SELECT item AS item_id, count(DISTINCT session_id) FILTER (action_type = 'interaction item image') AS giic,
        count(DISTINCT session_id) FILTER (action_type = 'interaction item deals') AS gdc,
        count(DISTINCT (session_id, action_type)) AS gic
    FROM train_events WHERE is_interaction GROUP BY item
)
SELECT user_id, session_id, timestamp, step, avg(coalesce(giic, 0)) AS avg_giic, avg(coalesce(gdc, 0)) AS avg_gdc,
    avg(coalesce(gic, 0)) AS avg_gic, stddev_pop(coalesce(giic, 0)) AS std_giic, stddev_pop(coalesce(gic, 0)) AS std_gic,
    avg(price) AS impression_avg_prices
FROM train_offered LEFT JOIN engagement USING (item_id) GROUP BY ALL
