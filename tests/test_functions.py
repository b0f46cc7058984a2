"""Tests that compare column expressions with pure Python reference implementations."""

import math
from datetime import datetime, timedelta
from statistics import NormalDist

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from slatewise.functions import events, utc
from slatewise.functions.lists import parse_recommended_ids
from slatewise.functions.numeric import deterministic_uniform, erfinv
from tests.helpers import CLICKOUT, collect_column, make_event, make_dataframe

ID_TOKENS = st.one_of(st.integers(0, 10**19).map(str), st.text("01 -+.\n٣", max_size=3))
ID_LIST_STRINGS = st.one_of(
    st.lists(ID_TOKENS, max_size=4), st.lists(st.just("7"), min_size=24, max_size=27)
).map("|".join)


def reference_parse_ids(text: str) -> list[int] | None:
    tokens = text.split("|")
    is_valid = len(tokens) <= 25 and all(
        token.isascii() and token.isdigit() and len(token) <= 18 for token in tokens
    )
    return [int(token) for token in tokens] if is_valid else None


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(ID_LIST_STRINGS, min_size=1, max_size=40))
@example(texts=["", "|", "1|", "1\n", "007|0", "9" * 18, "1" * 19])
def test_parses_only_valid_impression_lists(spark, texts):
    log_df = make_dataframe(
        spark,
        [
            make_event(step, CLICKOUT, impressions=text)
            for step, text in enumerate(texts)
        ],
    )
    assert collect_column(
        log_df.withColumn("ids", events.get_impression_ids()), "ids", "step"
    ) == [reference_parse_ids(text) for text in texts]


def test_parse_recommended_ids_preserves_positions(spark):
    assert spark.range(1).select(
        parse_recommended_ids(F.lit(" 3  nan 05 -1 "))
    ).first()[0] == [3, None, 5, None]


def test_erfinv_matches_normal_quantile_in_all_three_regions(spark):
    points = [
        -1 + 1e-13,
        -1 + 1e-9,
        -0.99,
        -0.85,
        -0.3,
        0.0,
        1e-12,
        0.84,
        0.86,
        1 - 1e-9,
    ]
    result_df = (
        spark.range(1)
        .select(F.explode(F.lit(points)).alias("x"))
        .withColumn("y", erfinv(F.col("x")))
    )
    expected = [
        math.copysign(NormalDist().inv_cdf((1 - abs(x)) / 2), x) / math.sqrt(2)
        for x in points
    ]
    assert collect_column(result_df, "y", "x") == pytest.approx(expected, abs=1e-12)


def test_date_and_hour_are_utc_including_before_epoch(spark):
    timestamps = [-86_401, -1, 0, 86_399, 1_709_164_800]
    log_df = make_dataframe(
        spark, [make_event(1, timestamp=ts) for ts in timestamps]
    ).orderBy("timestamp")
    datetimes = [datetime(1970, 1, 1) + timedelta(seconds=ts) for ts in timestamps]
    assert log_df.select(utc.utc_date(), utc.utc_hour()).collect() == [
        (dt.date(), dt.hour) for dt in datetimes
    ]


def test_samples_are_uniform_and_uncorrelated_across_seeds(spark):
    samples_df = spark.range(20_000).select(
        deterministic_uniform(0, "id").alias("a"),
        deterministic_uniform(1, "id").alias("b"),
    )
    min_value, max_value, mean, correlation = samples_df.agg(
        F.min("a"), F.max("a"), F.avg("a"), F.corr("a", "b")
    ).first()
    assert 0 <= min_value < 0.001 and 0.999 < max_value < 1
    assert mean == pytest.approx(0.5, abs=0.01) and abs(correlation) < 0.03
