WITH entries AS (
    SELECT 'ratio' AS ranking, 10 AS size, clicked_to_all_ratio AS measure, * FROM property_rates
    UNION ALL SELECT 'supported_ratio', 20, clicked_to_all_ratio, * FROM property_rates WHERE clicked_occurrences > 20000
    UNION ALL SELECT 'clicks', 20, clicked_occurrences, * FROM property_rates
)
SELECT ranking, (row_number() OVER (PARTITION BY ranking ORDER BY measure DESC, property))::INTEGER AS place,
    property, clicked_occurrences, clicked_to_all_ratio
FROM entries WHERE measure IS NOT NULL QUALIFY place <= size
