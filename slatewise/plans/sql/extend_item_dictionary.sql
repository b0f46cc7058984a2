WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY source DESC, timestamp, session_id, step, user_id) AS row_no FROM log_events
),
mentions AS (
    SELECT source, unnest(item_list) AS item_id, row_no * 26 + unnest(range(len(item_list))) AS place
    FROM numbered WHERE is_clickout
    UNION ALL SELECT source, item, row_no * 26 + 25 FROM numbered WHERE item >= 0
)
SELECT item_id, row_number() OVER (ORDER BY min(place)) - 1 AS code, arg_min(source, place) AS added_from
FROM mentions GROUP BY item_id
