WITH fields AS (
    SELECT list_transform(regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
        lambda field: nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')) AS f
    FROM log_csv_lines
    WHERE line_no <> 1 AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){12}')
),
typed AS (
    SELECT f[1] AS user_id, f[2] AS session_id,
        CASE WHEN regexp_full_match(f[3], '[0-9]+') THEN try_cast(f[3] AS BIGINT) END AS timestamp,
        CASE WHEN regexp_full_match(f[4], '[0-9]+') THEN try_cast(f[4] AS INTEGER) END AS step,
        f[5] AS action_type, f[6] AS reference, f[7] AS platform, f[8] AS city, f[9] AS device,
        f[10] AS current_filters, f[11] AS impressions, f[12] AS prices
    FROM fields
)
SELECT * FROM typed WHERE COLUMNS(* EXCLUDE (reference, current_filters, impressions, prices)) IS NOT NULL
