SELECT source,
    CASE WHEN impressions IS NULL THEN 'no_list' WHEN reference IS NULL THEN 'masked'
         WHEN list_contains(string_split(impressions, '|'), reference) THEN 'in_list' ELSE 'not_in_list' END AS verdict,
    count(*) AS n_rows
FROM parsed GROUP BY ALL
