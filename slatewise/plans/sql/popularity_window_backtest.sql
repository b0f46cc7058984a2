WITH rankers(ranker, days) AS (
    VALUES ('last_1d', 1), ('last_2d', 2), ('last_7d', 7), ('all_time', NULL), ('display_order', 0)
),
counts AS (
    SELECT ranker, item_id, count(*) AS n FROM rankers, train_clicks
    WHERE days IS NULL OR timestamp > (SELECT max(timestamp) FROM train_log) - days * 86400 GROUP BY ALL
),
ordered AS (
    SELECT ranker, user_id, session_id, timestamp, step, number, count(*) AS positions, count(n) AS covered,
        sum(label) AS appearances, list(item_id ORDER BY coalesce(n, 0) DESC, impression_index) AS ranked
    FROM (SELECT * FROM rankers, shown WHERE source = 'test' AND number IS NOT NULL) LEFT JOIN counts USING (ranker, item_id)
    GROUP BY ALL
)
SELECT ranker, count(number) AS n_lists, sum(covered) / sum(positions) AS coverage,
    avg(CASE WHEN appearances = 1 THEN 1 / list_position(ranked, number) WHEN appearances <> 1 THEN 0 END) AS mrr
FROM rankers LEFT JOIN ordered USING (ranker) GROUP BY ranker
