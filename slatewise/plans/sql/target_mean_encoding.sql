WITH candidates AS (SELECT * FROM offered LEFT JOIN described USING (item_id)),
fitting AS (SELECT * FROM candidates WHERE source = 'train' AND number IS NOT NULL)
SELECT user_id, session_id, timestamp, step, impression_index, item_id,
    (SELECT avg(label) FROM fitting f WHERE f.price_rank = c.price_rank) AS price_rank_label_avg,
    (SELECT avg(label) FROM fitting f WHERE f.city = c.city) AS city_label_avg,
    (SELECT avg(label) FROM fitting f WHERE f.platform = c.platform) AS platform_label_avg,
    (SELECT avg(label) FROM fitting f WHERE f.device = c.device) AS device_label_avg,
    (SELECT avg(label) FROM fitting f WHERE f.country = c.country) AS country_label_avg,
    (SELECT avg(label) FROM fitting f WHERE f.impression_index = c.impression_index) AS impression_index_label_avg,
    (SELECT avg(label) FROM fitting f WHERE f.star = c.star) AS star_label_avg,
    (SELECT avg(price) FROM fitting f WHERE f.city = c.city) AS city_price_avg,
    (SELECT avg(price) FROM fitting f WHERE f.impression_index = c.impression_index) AS impression_index_price_avg,
    (SELECT avg(price) FROM fitting f WHERE f.platform = c.platform) AS platform_price_avg
FROM candidates c WHERE source = 'test' AND reference IS NULL
