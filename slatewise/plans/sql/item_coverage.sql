WITH referenced AS (SELECT item AS item_id FROM log_events WHERE item >= 0)
SELECT item_id, item_id IN (SELECT item_id FROM showings) AS is_shown,
    item_id IN (SELECT item_id FROM referenced) AS is_referenced,
    item_id NOT IN (SELECT item_id FROM item_metadata) AS is_missing
FROM (SELECT item_id FROM showings UNION SELECT item_id FROM referenced)
