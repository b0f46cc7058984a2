"""Tests for encoders, scalers, sketches and general DataFrame operators."""

import math
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from slatewise.operators import encoders, frames, scaling
from slatewise.operators.properties import property_flags
from slatewise.plans import encodings, items, logs, ratings, sessions
from slatewise.schemas import EVENT_KEY
from slatewise.sources.folders import materialize
from slatewise.sources.tables import read_table
from tests.helpers import (
    assert_same_table,
    collect_column,
    read_csv_rows,
    read_table_rows,
    run_sql_with_ctes,
)


def reference_rank_gauss(rank: int, n: int) -> float:
    x = (1 - 1e-9) * (2 * rank / (n - 1) - 1)
    return NormalDist().inv_cdf((x + 1) / 2) / math.sqrt(2)


def test_gauss_rank_prices_matches_reference(spark, awkward, tiny_slices):
    prices = sorted(
        run_sql_with_ctes(awkward, "SELECT DISTINCT price FROM offered").price
    )
    result = encodings.gauss_rank_prices(spark, awkward).orderBy("price").toPandas()
    assert list(result.price) == prices and list(result.price_order) == list(
        range(len(prices))
    )
    assert list(result.rg_price) == pytest.approx(
        [reference_rank_gauss(rank, len(prices)) for rank in range(len(prices))],
        abs=1e-7,
    )


@pytest.mark.parametrize("n, expected", [(1, [0.0]), (3, [-4.320005, 0.0, 4.320005])])
def test_gauss_rank_handles_small_inputs(spark, n, expected):
    assert collect_column(
        scaling.add_gauss_rank(spark.range(n), "id", "rank"), "rg_id"
    ) == pytest.approx(expected, abs=1e-6)


def test_time_gaps_are_ranked_across_both_logs(spark, awkward, tiny_slices):
    sort_columns = ["source", *EVENT_KEY]
    expected = run_sql_with_ctes(
        awkward,
        """SELECT *, CASE WHEN time_diff IS NOT NULL THEN row_number() OVER (
            ORDER BY time_diff NULLS LAST, source DESC, user_id, session_id, timestamp, step) - 1 END AS gap_order
        FROM (SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY source, session_id ORDER BY event_no) AS time_diff
              FROM log_events)""",
    ).sort_values(sort_columns)
    result = (
        encodings.gauss_rank_time_gaps(spark, awkward)
        .toPandas()
        .sort_values(sort_columns)
    )
    expected_scaled = expected.gap_order.map(
        lambda rank: reference_rank_gauss(rank, expected.gap_order.count()),
        na_action="ignore",
    )
    np.testing.assert_array_equal(
        result[["time_diff", "gap_order"]], expected[["time_diff", "gap_order"]]
    )
    np.testing.assert_allclose(result.rg_time_diff, expected_scaled, atol=1e-7)


def test_dictionary_encoding_round_trips_and_maps_unseen_values_to_null(spark):
    rows = [(1, "b", "x"), (2, "B", "x"), (3, "b", None), (4, "new", "y")]
    df = spark.createDataFrame(rows, "at int, p string, q string")
    dictionary_df = materialize(
        encoders.build_first_seen_dictionary(df.where("at < 4"), ["p", "q"], ["at"])
    )
    encoded_df = encoders.dictionary_encode(df, dictionary_df, ["p", "q"]).orderBy("at")
    assert encoded_df.collect() == [(1, 0, 0), (2, 1, 0), (3, 0, None), (4, None, None)]
    assert encoders.dictionary_decode(encoded_df, dictionary_df, ["p", "q"]).orderBy(
        "at"
    ).take(3) == df.take(3)


def test_label_codes_follow_lexicographic_order_and_can_be_shared(spark):
    df = spark.createDataFrame([(9, 10), (10, 2)], "a int, b int")
    assert sorted(encoders.label_encode(df, ["a", "b"]).collect()) == [(0, 1), (1, 0)]
    assert sorted(encoders.label_encode(df, ["a", "b"], shared=True).collect()) == [
        (0, 1),
        (2, 0),
    ]


def test_encoded_slates_decode_to_original_impressions(spark, awkward, tmp_path):
    codes = (
        encodings.sorted_label_codes(spark, awkward, tmp_path)
        .where("field = 'item'")
        .collect()
    )
    item_by_code = {row.code: int(row.value) for row in codes} | {None: -1}
    slates = (
        spark.read.parquet(str(tmp_path / "encoded_slates.parquet"))
        .orderBy(*EVENT_KEY)
        .collect()
    )
    query = "SELECT *, coalesce(number, -1) AS click FROM lists WHERE source = 'train'"
    expected = run_sql_with_ctes(awkward, query).sort_values(list(EVENT_KEY))
    assert [item_by_code[slate.clicked_item] for slate in slates] == list(
        expected.click
    )
    decoded = [
        [item_by_code[slate[f"position_{position}"]] for position in range(1, 26)]
        for slate in slates
    ]
    assert decoded == [
        [*impressions, *[-1] * (25 - len(impressions))]
        for impressions in expected.item_list
    ]


def test_extend_dictionary_preserves_existing_codes_and_is_idempotent(
    spark, small, awkward, tmp_path
):
    initial = set(encodings.extend_item_dictionary(spark, small, tmp_path).collect())
    files = set(tmp_path.rglob("*"))
    assert (
        set(encodings.extend_item_dictionary(spark, small, tmp_path).collect())
        == initial
    )
    assert set(tmp_path.rglob("*")) == files
    extended = set(encodings.extend_item_dictionary(spark, awkward, tmp_path).collect())
    assert initial < extended and sorted(row.code for row in extended) == list(
        range(len(extended))
    )


def test_each_property_column_maps_to_one_exact_property(spark, awkward, tmp_path):
    items.property_flag_table(spark, awkward, tmp_path)
    property_by_column = {
        row["column_name"]: row["property"]
        for row in read_csv_rows(tmp_path / "property_columns.csv")
    }
    assert {"Beach", "beach", "Beach "} <= set(property_by_column.values())
    flags_by_item = {
        row.item_id: row
        for row in spark.read.parquet(
            str(tmp_path / "property_flags.parquet")
        ).collect()
    }
    for item in read_table_rows(awkward, "item_metadata"):
        flagged = {
            prop
            for column, prop in property_by_column.items()
            if flags_by_item[item["item_id"]][column] == 1
        }
        assert flagged == set((item["properties"] or "").split("|")) - {""}


def test_genre_pivot_multi_hot_encodes_movie_genres(spark, awkward):
    pairs = {
        (row["movie_id"], row["genre"])
        for row in read_table_rows(awkward, "movie_genres")
    }
    genres = sorted({genre for _, genre in pairs} - {None})
    expected = {
        movie: [float((movie, genre) in pairs) for genre in genres]
        for movie, _ in pairs
    }
    assert {
        row.movie_id: list(row[2:])
        for row in ratings.movie_genre_pivot(spark, awkward).collect()
    } == expected


def test_selects_features_by_name_or_regex(spark):
    df = spark.range(1).selectExpr(
        "id", "1 AS `a.b`", "2 AS price_1", "3 AS price_2", "4 AS label"
    )
    selected_df = frames.select_features(
        df, ["a.b", r"price_\d"], exclude=["price_2"], casts={"a.b": "double"}
    )
    assert selected_df.dtypes == [("a.b", "double"), ("price_1", "int")]


def test_constant_values_are_not_binarized_as_above_mean(spark):
    df = spark.range(10).withColumn("rating", F.lit(0.1))
    assert set(
        collect_column(
            scaling.binarize_above_mean(df, "rating", "liked", otherwise=-1), "liked"
        )
    ) == {-1}


def test_session_sequences_support_left_padding(spark, awkward):
    session = (
        sessions.session_sequences(spark, awkward, pad=30)
        .where("session_id = 'early'")
        .first()
    )
    assert (
        session.n_events,
        len(session.item_sequence),
        session.action_sequence[:30],
    ) == (2, 32, [""] * 30)


def test_log_chunks_support_offset_and_limit(spark, awkward):
    assert collect_column(
        logs.numbered_log_chunks(spark, awkward, skip=95, take=10), "id"
    ) == list(range(95, 105))


def test_hash_buckets_are_uniform_and_depend_only_on_id(spark, small, medium):
    small_buckets, medium_buckets = (
        ratings.rating_hash_buckets(spark, data_dir).toPandas()
        for data_dir in (small, medium)
    )
    assert (
        medium_buckets.bucket.between(0, 9_999).all()
        and not medium_buckets.duplicated(["field", "id"]).any()
    )
    for _, group in medium_buckets.groupby("field"):
        assert group.n_rows.sum() == len(read_table_rows(medium, "movie_ratings"))
        assert group.bucket.nunique() >= 0.9 * 10_000 * (1 - 0.9999 ** len(group))
    joined = small_buckets.merge(medium_buckets, on=["field", "id"])
    assert len(joined) > 0 and (joined.bucket_x == joined.bucket_y).all()


@pytest.mark.parametrize("size", ["sf0.1", "awkward"])
def test_reach_estimates_are_within_tolerance(spark, sample_data, awkward, size):
    data_dir = awkward if size == "awkward" else str(sample_data / size)
    exact = run_sql_with_ctes(
        data_dir,
        """SELECT coalesce(day, 'all') AS period, count(*) AS n_rows, count(DISTINCT session_id) AS n_sessions,
            count(DISTINCT user_id) AS n_users,
            coalesce(list_unique(flatten(list(item_list) FILTER (is_clickout))), 0) AS n_items
        FROM (SELECT *, utc_time::DATE::VARCHAR AS day FROM parsed WHERE source = 'train') GROUP BY ROLLUP (day)""",
    ).set_index("period")
    estimate = logs.approx_daily_reach(spark, data_dir).toPandas().set_index("period")
    assert estimate.n_rows.to_dict() == exact.n_rows.to_dict()
    np.testing.assert_allclose(
        estimate.loc[exact.index], exact.astype(float), rtol=0.03
    )


def test_duplicate_rows_do_not_change_reach_estimates(spark, awkward, reshuffled):
    baseline, with_duplicates = (
        logs.approx_daily_reach(spark, data_dir).drop("n_rows").toArrow()
        for data_dir in (awkward, reshuffled)
    )
    assert_same_table(baseline, with_duplicates)


@pytest.mark.parametrize("size", ["sf0.1", "awkward"])
def test_price_quantiles_are_observed_prices_within_rank_tolerance(
    spark, sample_data, awkward, size
):
    data_dir = awkward if size == "awkward" else str(sample_data / size)
    offers = run_sql_with_ctes(
        data_dir,
        "SELECT city, unnest(price_list) AS price FROM parsed WHERE is_clickout AND len(item_list) = len(price_list)",
    )
    prices_by_city = {
        city: np.sort(group.price) for city, group in offers.groupby("city")
    }
    quantiles = (
        logs.approx_city_price_quantiles(spark, data_dir).orderBy("cut_no").toPandas()
    )
    assert set(quantiles.city) == set(prices_by_city)
    for city, group in quantiles.groupby("city"):
        prices = prices_by_city[city]
        frac_below, frac_at_or_below = (
            np.searchsorted(prices, group.cut_price, side) / len(prices)
            for side in ("left", "right")
        )
        assert list(group.cut_no) == list(range(1, 40)) and set(group.n_offers) == {
            len(prices)
        }
        assert (
            group.cut_price.is_monotonic_increasing
            and (frac_below < frac_at_or_below).all()
        )
        assert (frac_below <= group.cut_no / 40 + 0.01).all() and (
            frac_at_or_below >= group.cut_no / 40 - 0.01
        ).all()
