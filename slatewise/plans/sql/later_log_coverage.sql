WITH events AS (
    SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY source, session_id ORDER BY event_no) AS time_diff
    FROM log_events
    WHERE NOT is_clickout OR reference IS NULL OR impressions IS NULL
        OR list_contains(string_split(impressions, '|'), reference) OR list_contains(item_list, number)
),
names AS (
    SELECT source,
        unnest(['city', 'platform', 'device', 'action', 'country', 'country_platform', 'device_platform']) AS encoding,
        unnest([city, platform, device, action, country, country || platform, device || platform]) AS value
    FROM events
    UNION ALL SELECT source, 'item', unnest(item_list)::VARCHAR FROM events WHERE is_clickout
    UNION ALL SELECT source, 'item', item::VARCHAR FROM events WHERE source = 'train' AND item >= 0
),
offered AS (
    SELECT source, city, unnest(price_list) AS price FROM events WHERE is_clickout AND len(item_list) = len(price_list)
),
numbers AS (
    SELECT source, 'time_diff' AS encoding, '' AS scope, time_diff AS value FROM events WHERE time_diff IS NOT NULL
    UNION ALL SELECT source, 'price', '', price FROM offered
    UNION ALL SELECT source, 'city_price', city, price FROM offered
),
outcomes AS (
    SELECT source, encoding, '' AS scope, value,
        CASE WHEN bool_or(source = 'train') OVER (PARTITION BY encoding, value) THEN 'known' ELSE 'unseen' END AS outcome
    FROM names
    UNION ALL
    SELECT source, encoding, scope, value::VARCHAR,
        CASE WHEN bool_or(source = 'train') OVER (PARTITION BY encoding, scope, value) THEN 'known'
             WHEN NOT bool_or(source = 'train') OVER own_scale THEN 'unseen'
             WHEN value < min(value) FILTER (source = 'train') OVER own_scale THEN 'below'
             WHEN value > max(value) FILTER (source = 'train') OVER own_scale THEN 'above'
             ELSE 'between' END
    FROM numbers
    WINDOW own_scale AS (PARTITION BY encoding, scope)
)
SELECT encoding, outcome, count(DISTINCT (scope, value)) AS n_values, count(*) AS n_uses,
    count(*) / sum(count(*)) OVER (PARTITION BY encoding) AS share
FROM outcomes WHERE source = 'test'
GROUP BY encoding, outcome
