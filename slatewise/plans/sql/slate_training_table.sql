WITH slates AS (
    SELECT user_id, session_id, timestamp, step, item_list, price_list, number
    FROM train_offered LEFT JOIN described USING (item_id)
    GROUP BY ALL HAVING max(label) = 1 AND count(tags) = count(*)
),
slots AS (
    SELECT *, item_list[slot] AS item_id FROM (SELECT *, unnest(range(1, 26))::INTEGER AS slot FROM slates)
)
SELECT user_id, session_id, timestamp, step, slot, list_position(item_list, number) AS clicked_position,
    coalesce(item_id, -1) AS item_id, coalesce(price_list[slot], -1) AS price,
    price_list[slot] - list_avg(price_list) AS difference_mean_price, coalesce(n_clicks, 0) / views AS clicks_views_ratio,
    sum_of_properties,
    CASE WHEN tags IS NOT NULL THEN array_to_string(list_transform(
        ['Satisfactory Rating', 'Shower', 'Washing Machine', 'Fridge', '3 Star', 'Air Conditioning', 'Good Rating', 'Car Park'],
        lambda tag: list_contains(tags, tag)::INTEGER), '') END AS flags
FROM slots LEFT JOIN click_counts USING (item_id) LEFT JOIN view_counts USING (item_id) LEFT JOIN described USING (item_id)
