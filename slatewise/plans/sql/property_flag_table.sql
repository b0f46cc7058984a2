SELECT item_id, flags, sum_of_properties FROM item_flags JOIN described USING (item_id)
