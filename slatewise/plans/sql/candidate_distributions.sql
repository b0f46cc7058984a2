SELECT attribute, value, clicked, count(*) AS n_candidates
FROM (
    SELECT unnest(['slot', 'stars', 'rating_level']) AS attribute,
        unnest([impression_index + 1, coalesce(stars, -1), coalesce(rating_level, -1)]) AS value, label AS clicked
    FROM train_offered LEFT JOIN described USING (item_id) WHERE number IS NOT NULL
)
GROUP BY ALL
