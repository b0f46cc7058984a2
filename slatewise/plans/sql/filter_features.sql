SELECT user_id, session_id, timestamp, step, len(filters)::INTEGER AS num_filters,
    list_contains(filters, 'Breakfast Included')::INTEGER AS breakfast_included,
    list_contains(filters, 'Sort by Price')::INTEGER AS sort_by_price,
    list_contains(filters, 'Sort By Popularity')::INTEGER AS sort_by_popularity,
    CASE WHEN list_contains(filters, '3 Nights') THEN 2 WHEN list_contains(filters, '2 Nights') THEN 1 END AS nights
FROM (SELECT *, string_split(current_filters, '|') AS filters FROM train_events WHERE current_filters <> '')
