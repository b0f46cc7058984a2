SELECT column_name, count(*) FILTER (regexp_full_match(value, '-[0-9]*[1-9][0-9]*')) AS n_negative,
    count(click_timestamp) - count(value) AS n_null, count(DISTINCT value) AS n_distinct, n_negative > 0 AS has_negative
FROM ad_columns LEFT JOIN ad_values USING (place) GROUP BY column_name
