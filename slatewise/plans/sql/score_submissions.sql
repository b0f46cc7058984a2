WITH truth AS (SELECT DISTINCT user_id, session_id, timestamp, step, item_id FROM train_clicks),
matched AS (
    SELECT file_name, item_id,
        list_transform(list_filter(string_split(item_recommendations, ' '), lambda piece: piece <> ''),
            lambda piece: CASE WHEN regexp_full_match(piece, '[0-9]{1,18}') THEN piece::BIGINT ELSE -1 END) AS ranked
    FROM submissions LEFT JOIN truth USING (user_id, session_id, timestamp, step)
)
SELECT file_name, count(*) AS n_rows, count(item_id) AS n_scored,
    avg(CASE WHEN len(list_filter(ranked, lambda id: id = item_id)) = 1 THEN 1 / list_position(ranked, item_id) ELSE 0 END)
        FILTER (item_id IS NOT NULL) AS mrr
FROM matched GROUP BY file_name
