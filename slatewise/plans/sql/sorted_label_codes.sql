WITH own AS (SELECT * FROM lists WHERE source = 'train'),
levels AS (
    SELECT 'platform' AS field, platform AS value FROM own
    UNION SELECT 'device', device FROM own
    UNION SELECT 'item', unnest(item_list)::VARCHAR FROM own
    UNION SELECT 'item', number::VARCHAR FROM own WHERE number IS NOT NULL
    UNION SELECT 'item', '-1' FROM own WHERE len(item_list) < 25
)
SELECT *, row_number() OVER (PARTITION BY field ORDER BY value) - 1 AS code FROM levels
