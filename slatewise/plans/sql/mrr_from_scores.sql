SELECT count(*) AS n_lists, avg(coalesce(1 / list_position(ranked, number), 0)) AS mrr,
    avg(coalesce(1 / list_position(item_list, number), 0)) AS display_mrr
FROM scored_lists WHERE number IS NOT NULL
