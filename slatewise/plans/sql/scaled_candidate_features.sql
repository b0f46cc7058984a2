WITH features AS (SELECT *, len(item_list) AS list_length, abs(price - mean_price) AS price_distance FROM offered),
fitting AS (SELECT * FROM features WHERE source = 'train'),
standardised AS (
    SELECT source, user_id, session_id, timestamp, step, impression_index,
        coalesce((price - (SELECT avg(price) FROM fitting))
            / (SELECT stddev_pop(price) FROM fitting HAVING count(DISTINCT price) > 1), 0) AS z_price,
        coalesce((list_length - (SELECT avg(list_length) FROM fitting))
            / (SELECT stddev_pop(list_length) FROM fitting HAVING count(DISTINCT list_length) > 1), 0) AS z_list_length,
        coalesce((mean_price - (SELECT avg(mean_price) FROM fitting))
            / (SELECT stddev_pop(mean_price) FROM fitting HAVING count(DISTINCT mean_price) > 1), 0) AS z_mean_price,
        coalesce((price_distance - (SELECT avg(price_distance) FROM fitting))
            / (SELECT stddev_pop(price_distance) FROM fitting HAVING count(DISTINCT price_distance) > 1), 0) AS z_price_distance
    FROM features
)
SELECT * EXCLUDE (norm),
    coalesce(z_price / norm, 0) AS unit_price,
    coalesce(z_list_length / norm, 0) AS unit_list_length,
    coalesce(z_mean_price / norm, 0) AS unit_mean_price,
    coalesce(z_price_distance / norm, 0) AS unit_price_distance
FROM (
    SELECT *, nullif(sqrt(z_price ** 2 + z_list_length ** 2 + z_mean_price ** 2 + z_price_distance ** 2), 0) AS norm
    FROM standardised
)
