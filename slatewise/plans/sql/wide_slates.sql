SELECT user_id, session_id, timestamp, step, platform, device, hour(utc_time)::INTEGER AS utc_hour,
    coalesce(item_list[1], -1) AS position_1, coalesce(item_list[2], -1) AS position_2,
    coalesce(item_list[3], -1) AS position_3, coalesce(item_list[4], -1) AS position_4,
    coalesce(item_list[5], -1) AS position_5, coalesce(item_list[6], -1) AS position_6,
    coalesce(item_list[7], -1) AS position_7, coalesce(item_list[8], -1) AS position_8,
    coalesce(item_list[9], -1) AS position_9, coalesce(item_list[10], -1) AS position_10,
    coalesce(item_list[11], -1) AS position_11, coalesce(item_list[12], -1) AS position_12,
    coalesce(item_list[13], -1) AS position_13, coalesce(item_list[14], -1) AS position_14,
    coalesce(item_list[15], -1) AS position_15, coalesce(item_list[16], -1) AS position_16,
    coalesce(item_list[17], -1) AS position_17, coalesce(item_list[18], -1) AS position_18,
    coalesce(item_list[19], -1) AS position_19, coalesce(item_list[20], -1) AS position_20,
    coalesce(item_list[21], -1) AS position_21, coalesce(item_list[22], -1) AS position_22,
    coalesce(item_list[23], -1) AS position_23, coalesce(item_list[24], -1) AS position_24,
    coalesce(item_list[25], -1) AS position_25, coalesce(price_list[1], -1) AS price_position_1,
    coalesce(price_list[2], -1) AS price_position_2, coalesce(price_list[3], -1) AS price_position_3,
    coalesce(price_list[4], -1) AS price_position_4, coalesce(price_list[5], -1) AS price_position_5,
    coalesce(price_list[6], -1) AS price_position_6, coalesce(price_list[7], -1) AS price_position_7,
    coalesce(price_list[8], -1) AS price_position_8, coalesce(price_list[9], -1) AS price_position_9,
    coalesce(price_list[10], -1) AS price_position_10, coalesce(price_list[11], -1) AS price_position_11,
    coalesce(price_list[12], -1) AS price_position_12, coalesce(price_list[13], -1) AS price_position_13,
    coalesce(price_list[14], -1) AS price_position_14, coalesce(price_list[15], -1) AS price_position_15,
    coalesce(price_list[16], -1) AS price_position_16, coalesce(price_list[17], -1) AS price_position_17,
    coalesce(price_list[18], -1) AS price_position_18, coalesce(price_list[19], -1) AS price_position_19,
    coalesce(price_list[20], -1) AS price_position_20, coalesce(price_list[21], -1) AS price_position_21,
    coalesce(price_list[22], -1) AS price_position_22, coalesce(price_list[23], -1) AS price_position_23,
    coalesce(price_list[24], -1) AS price_position_24, coalesce(price_list[25], -1) AS price_position_25
FROM lists WHERE source = 'train' AND well_formed
