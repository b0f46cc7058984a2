WITH mentions AS (
    SELECT row_no, unnest(['city', 'platform', 'device', 'action', 'country', 'country_platform', 'device_platform']) AS field,
        unnest([city, platform, device, action, country, country || platform, device || platform]) AS value
    FROM (SELECT *, row_number() OVER (ORDER BY source DESC, timestamp, session_id, step, user_id) AS row_no FROM parsed)
)
SELECT field, value, row_number() OVER (PARTITION BY field ORDER BY min(row_no)) - 1 AS code, count(*) AS n_rows
FROM mentions GROUP BY field, value
