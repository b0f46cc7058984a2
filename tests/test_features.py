"""Tests for the boosted ranker's feature table."""

import pytest

from slatewise.operators import features
from slatewise.operators.features import RANKER_INPUTS
from slatewise.schemas import ITEM_METADATA_SCHEMA
from tests.helpers import assert_same_table, make_clickout, make_event, make_dataframe

ITEMS, PRICES = [10, 20, 30], [80, 50, 80]
INITIAL_EVENTS = [
    make_event(1, "search for destination", "Porto, Portugal", timestamp=1000),
    make_event(2, "interaction item image", 10, timestamp=1010),
    make_event(3, "interaction item image", 10, timestamp=1025),
    make_clickout(4, 20, ITEMS, PRICES, timestamp=1030),
    make_event(5, "interaction item deals", 30, timestamp=1070),
]
METADATA = [
    {"item_id": 10, "properties": "Good Rating|Very Good Rating|Beach"},
    {"item_id": 20, "properties": "3 Star"},
]

# Computed by hand for the clickout that follows INITIAL_EVENTS at timestamp 1100.
EXPECTED_ITEM_FEATURES = {
    "label": [0, 0, 1],
    "item_code": [0, 1, 2],
    "price_rank": [1, 0, 1],
    "local_interaction_image_count": [2, 0, 0],
    "local_interaction_clickout_count": [0, 1, 0],
    "local_interaction_count": [2, 0, 1],
    "max_time_elapse": [15, 40, None],
    "sum_time_elapse": [20, 40, None],
    "item_time_diff": [75, 70, 30],
    "price_diff": [30, 0, 30],
    "price_ratio": [1.6, 1.0, 1.6],
    "click_diff": [None, 0, None],
    "equal_last_item": [0, 0, 1],
    "equal_max_liic": [1, 0, 0],
    "star": [8, 3, None],
    "beach": [1, 0, None],
    "global_interaction_count": [1, 0, 1],
    "price_rank_label_avg": [0.0, 1.0, 0.0],
    "star_label_avg": [0.0, 1.0, None],
    "city_price_bin": [1, 0, 1],
    "co_occ_max_norm": [0.5, 0.0, 0.5],
    "co_occ_median_norm": [0.25, 0.0, 0.25],
}
EXPECTED_SHARED_FEATURES = {
    "is_interacted": 1,
    "id": 5,
    "last_click_item": 20,
    "last_click_item_code": 1,
    "last_click_impression": 1,
    "last_price": 50,
    "equal_last_impressions": 1,
    "clickout_time_diff": 70,
    "last_interact_index": 2,
    "predicted_next_imp_idx": 3,
    "imp_idx_velocity": 0,
    "time_diff": 30,
    "time_diff_diff": -10,
    "time_diff_sess_avg": 17.5,
    "last_action": 3,
    "last_item_interaction": 1,
    "num_interacted_items": 3,
    "impression_count": 3,
    "impression_avg_prices": 70.0,
    "avg_is_clicked": 1 / 3,
    "city_label_avg": 1 / 3,
    "target_index": 2,
}


def test_ranker_has_84_unique_features_and_no_label_columns():
    assert len(set(RANKER_INPUTS)) == len(RANKER_INPUTS) == 84
    assert not [
        name
        for name in RANKER_INPUTS
        if name.startswith("target_") or name in ("label", "clicked_item")
    ]


def test_features_do_not_leak_clicked_item_or_future_events(spark):
    def build_features(*final_events):
        log_df = make_dataframe(spark, [*INITIAL_EVENTS, *final_events])
        metadata_df = make_dataframe(spark, METADATA, ITEM_METADATA_SCHEMA)
        features_df = features.build_point_in_time_features(log_df, metadata_df)
        return (
            features_df.filter("step = 6")
            .select(*features.POINT_IN_TIME_INPUTS)
            .toArrow()
        )

    same_timestamp_events = [
        make_event(7, reference=20, timestamp=1100),
        make_clickout(8, 20, ITEMS, timestamp=1100),
    ]
    assert_same_table(
        build_features(make_clickout(6, 30, ITEMS, PRICES, timestamp=1100)),
        build_features(
            make_clickout(6, 10, ITEMS, PRICES, timestamp=1100), *same_timestamp_events
        ),
    )
