WITH
-- Both logs with their text parsed. A list that is not valid is null.
parsed AS (
    SELECT *,
        action_type = 'clickout item' AS is_clickout,
        action_type IN ('search for item', 'interaction item rating', 'interaction item info',
                        'interaction item image', 'interaction item deals') AS is_interaction,
        CASE WHEN regexp_full_match(reference, '[0-9]{1,18}') THEN reference::BIGINT END AS number,
        CASE WHEN regexp_full_match(impressions, '[0-9]{1,18}(\|[0-9]{1,18}){0,24}')
             THEN string_split(impressions, '|')::BIGINT[] END AS item_list,
        CASE WHEN regexp_full_match(prices, '[0-9]{1,9}(\|[0-9]{1,9}){0,24}')
             THEN string_split(prices, '|')::INTEGER[] END AS price_list,
        CASE WHEN action_type IN ('change of sort order', 'filter selection')
             THEN action_type || coalesce(reference, '') ELSE action_type END AS action,
        trim(string_split(city, ',')[1], ' ') AS town,
        trim(string_split(city, ',')[-1], ' ') AS country,
        make_timestamp(timestamp * 1000000) AS utc_time
    FROM (SELECT 'train' AS source, * FROM train_log UNION ALL SELECT 'test', * FROM test_log)
),
-- Distinct rows, numbered within their session.
log_events AS (
    SELECT *,
        CASE WHEN is_clickout OR is_interaction THEN coalesce(number, -1) ELSE -1 END AS item,
        row_number() OVER (PARTITION BY source, session_id ORDER BY timestamp, step, user_id) AS event_no
    FROM (SELECT DISTINCT * FROM parsed)
),
train_events AS (SELECT * FROM log_events WHERE source = 'train'),
train_clicks AS (SELECT *, number AS item_id FROM parsed WHERE source = 'train' AND is_clickout AND number IS NOT NULL),
showings AS (SELECT *, unnest(item_list) AS item_id FROM parsed WHERE is_clickout),
click_counts AS (SELECT item_id, count(*) AS n_clicks FROM train_clicks GROUP BY item_id),
view_counts AS (SELECT item_id, count(*) AS views FROM showings WHERE source = 'train' GROUP BY item_id),
recent_click_counts AS (
    SELECT item_id, count(*) AS n_clicks FROM train_clicks
    WHERE timestamp > (SELECT max(timestamp) FROM train_log) - 7 * 86400
    GROUP BY item_id
),
click_weights AS (
    SELECT *, (timestamp - lo) / nullif(hi - lo, 0) AS fraction,
        CASE WHEN hi > lo THEN greatest(2, 10 * (timestamp - lo) // (hi - lo) + 1) END AS tenths
    FROM (SELECT *, min(timestamp) OVER () AS lo, max(timestamp) OVER () AS hi FROM train_clicks)
),
-- Distinct clickouts with valid impressions, and their positions.
lists AS (
    SELECT *, coalesce(len(item_list) = len(price_list), false) AS well_formed
    FROM log_events WHERE is_clickout AND item_list IS NOT NULL
),
shown AS (
    SELECT *, item_list[impression_index + 1] AS item_id,
        coalesce(item_list[impression_index + 1] = number, false)::INTEGER AS label
    FROM (SELECT *, unnest(range(len(item_list)))::INTEGER AS impression_index FROM lists)
),
offered AS (
    SELECT *, list_avg(price_list) AS mean_price, len(list_filter(price_list, lambda p: p < price))::INTEGER AS price_rank
    FROM (SELECT *, price_list[impression_index + 1] AS price FROM shown WHERE well_formed)
),
train_offered AS (SELECT * FROM offered WHERE source = 'train'),
-- Items and their properties.
tagged AS (
    SELECT item_id, list_filter(string_split(coalesce(properties, ''), '|'), lambda tag: tag <> '') AS tags
    FROM item_metadata
),
item_tags AS (SELECT DISTINCT item_id, unnest(tags) AS property FROM tagged),
described AS (
    SELECT *, coalesce(list_max(star_classes), nullif(rating_level, 0) + 5)::INTEGER AS star,
        coalesce(list_sum(star_classes), 0)::INTEGER AS stars
    FROM (
        SELECT *, len(list_distinct(tags))::INTEGER AS sum_of_properties,
            list_filter([1, 2, 3, 4, 5], lambda k: list_contains(tags, k || ' Star')) AS star_classes,
            CASE WHEN list_contains(tags, 'Excellent Rating') THEN 4
                 WHEN list_contains(tags, 'Very Good Rating') THEN 3
                 WHEN list_contains(tags, 'Good Rating') THEN 2
                 WHEN list_contains(tags, 'Satisfactory Rating') THEN 1 ELSE 0 END AS rating_level
        FROM tagged
    )
),
item_flags AS (
    SELECT item_id, coalesce(string_agg(list_contains(tags, property)::INTEGER::VARCHAR, '' ORDER BY property), '') AS flags
    FROM tagged LEFT JOIN (SELECT DISTINCT property FROM item_tags) ON true
    GROUP BY item_id
),
property_rates AS (
    SELECT property, coalesce(sum(clicks), 0)::BIGINT AS clicked_occurrences,
        coalesce(sum(views), 0)::BIGINT AS all_occurrences, coalesce(sum(clicks), 0) / sum(views) AS clicked_to_all_ratio
    FROM item_tags
    LEFT JOIN (SELECT item_id, count(*) AS clicks FROM train_clicks WHERE item_list IS NOT NULL GROUP BY item_id) USING (item_id)
    LEFT JOIN (SELECT item_id, count(*) AS views FROM showings WHERE source = 'train' AND number IS NOT NULL GROUP BY item_id)
        USING (item_id)
    GROUP BY property
),
-- Saved model scores.
usable_scores AS (
    SELECT user_id, session_id, timestamp, step, item_id, max(score) AS score
    FROM model_scores WHERE NOT isnan(score) AND score BETWEEN 0 AND 1 GROUP BY ALL
),
scored_lists AS (
    SELECT user_id, session_id, timestamp, step, number, item_list,
        list(item_id ORDER BY score DESC NULLS LAST, impression_index) AS ranked
    FROM shown LEFT JOIN usable_scores USING (user_id, session_id, timestamp, step, item_id)
    WHERE source = 'train' GROUP BY ALL HAVING count(score) > 0
),
examples AS (
    SELECT score, (item_id = number)::INTEGER AS label
    FROM usable_scores JOIN train_events USING (user_id, session_id, timestamp, step)
    WHERE is_clickout AND number IS NOT NULL
),
finite_ratings AS (SELECT * FROM movie_ratings WHERE isfinite(rating)),
-- The category columns of the ad log, one value per row.
ad_columns AS (
    SELECT unnest(range(12)) AS place,
        unnest(['product_age_group', 'device_type', 'product_gender', 'product_category_1', 'product_category_2',
                'product_category_3', 'product_category_4', 'product_category_5', 'product_category_6',
                'product_category_7', 'product_country', 'partner_id']) AS column_name
),
ad_values AS (
    SELECT click_timestamp, unnest(range(12)) AS place,
        unnest([product_age_group, device_type, product_gender, product_category_1, product_category_2,
                product_category_3, product_category_4, product_category_5, product_category_6,
                product_category_7, product_country, partner_id]) AS value
    FROM ad_click_log
)
