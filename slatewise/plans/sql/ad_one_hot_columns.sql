WITH levels AS (
    SELECT place, coalesce(value, 'nan') AS level, min(click_timestamp) AS seen FROM ad_values GROUP BY ALL
),
kept AS (SELECT * FROM levels QUALIFY row_number() OVER (PARTITION BY place ORDER BY seen, level) > 1)
SELECT unnest(range(1, 6)) AS line_no,
    unnest(['sale', 'sales_amount_in_euro', 'time_delay_for_conversion', 'click_timestamp', 'nb_clicks_1week']) AS column_name
UNION ALL
SELECT 5 + row_number() OVER (ORDER BY place, seen, level), column_name || '_' || level FROM kept JOIN ad_columns USING (place)
