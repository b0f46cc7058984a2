SELECT property, count(*) AS n_items FROM item_tags GROUP BY property
