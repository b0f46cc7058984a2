SELECT item_id, len(tags)::INTEGER AS num_properties, rating_level, (6.5 + nullif(rating_level, 0) / 2)::DOUBLE AS rating,
    star, stars, list_contains(tags, 'Beach')::INTEGER AS beach,
    list_contains(tags, 'Bed & Breakfast')::INTEGER AS bed_and_breakfast
FROM described
WHERE item_id IN (SELECT item_id FROM showings UNION SELECT item FROM log_events WHERE item >= 0)
