"""Range-sliced sorts and windows match their unsliced equivalents and distribute the work."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from slatewise.operators.frames import union_by_name
from slatewise.operators.groups import Running, split_groups_by_size
from slatewise.operators.ordering import (
    add_row_index,
    add_row_index_with_duplicates,
    select_row_range,
    add_running_totals,
)
from slatewise.operators.slices import MIN_SLICE_ROWS_SETTING
from slatewise.plans import sessions
from slatewise.sources.folders import materialize
from tests.helpers import assert_same_table, collect_column, settings


@pytest.fixture(scope="module")
def words(spark):
    rng = random.Random(1)
    texts = sorted(
        {"".join(rng.choices('aB "\\é😀Ｚ\n', k=rng.randrange(5))) for _ in range(400)}
    )
    return texts, materialize(
        spark.createDataFrame(
            [(text,) for text in rng.sample(texts, len(texts))], "word string"
        )
    )


def test_row_index_follows_code_point_order(words, tiny_slices):
    texts, df = words
    indexed_df, row_count = add_row_index(df, ["word"], "number")
    assert row_count == len(texts)
    assert indexed_df.orderBy("number").collect() == [
        (text, index) for index, text in enumerate(texts)
    ]


def test_running_totals_accumulate_across_slices(words, tiny_slices):
    texts, df = words
    cumulative_df, totals = add_running_totals(
        df, ["word"], {"letters": F.length("word")}
    )
    assert collect_column(cumulative_df, "letters", "word") == list(
        accumulate(map(len, texts))
    )
    assert totals == {"letters": sum(map(len, texts))}


def test_row_index_orders_nulls_nan_and_infinity(spark, tiny_slices):
    values = [None, float("-inf"), -1.5, 0.0, 1e-300, float("inf"), float("nan")]
    rows = [
        (value, tiebreaker, rank * 9 + tiebreaker)
        for rank, value in enumerate(values)
        for tiebreaker in range(9)
    ]
    df = materialize(spark.createDataFrame(rows, "x double, tie int, wanted int"))
    indexed_df, _ = add_row_index(df, ["x", "tie"], "got")
    assert indexed_df.filter("got != wanted").isEmpty()


@pytest.mark.parametrize(
    "offset, limit",
    [(0, 0), (0, 1), (0, 10**6), (17, 2), (5, 120), (150, 10**6), (10**6, 5)],
)
def test_row_range_applies_offset_and_limit_in_sort_order(
    words, tiny_slices, offset, limit
):
    texts, df = words
    assert (
        collect_column(select_row_range(df, ["word"], offset, limit), "word")
        == texts[offset : offset + limit]
    )


def test_row_index_handles_heavily_duplicated_rows(spark, tiny_slices):
    df = spark.range(3_000).select(
        F.when(F.col("id") < 2_000, 2_500).otherwise(F.col("id")).alias("value")
    )
    indexed_df, row_count = add_row_index_with_duplicates(df, ["value"], "number")
    assert row_count == 3_000 and collect_column(indexed_df, "number") == list(
        range(row_count)
    )
    assert collect_column(indexed_df, "value", "number") == collect_column(df, "value")


@pytest.fixture(scope="module")
def skewed(spark):
    """Return 120,000 rows, a third of which share one hot key and one timestamp."""
    return spark.range(120_000).selectExpr(
        "IF(id % 3 = 0, 'hot', string(id % 5000)) AS owner",
        "IF(id % 3 = 0, 0, hash(id)) AS time",
        "id",
        "nullif(id % 7, 0) AS value",
    )


def test_small_groups_are_not_sliced(skewed):
    (groups,) = split_groups_by_size(
        skewed.filter("owner != 'hot'"), ["owner"], ["time", "id"]
    )
    assert groups.slices is None


def test_skewed_group_is_isolated_and_sliced(skewed):
    _, large_groups = split_groups_by_size(skewed, ["owner"], ["time", "id"])
    sizes = collect_column(
        large_groups.collect(large_groups.rows, ["id"], "rows").select(
            F.size("rows").alias("size")
        ),
        "size",
    )
    assert sum(sizes) == 40_000 and max(sizes) < 20_000


def test_sliced_windows_match_native_windows(skewed):
    parts = split_groups_by_size(skewed, ["owner"], ["time", "id"])
    aggregates = {
        "sum": Running.sum("value"),
        "min": Running.min("value"),
        "bits": Running.bit_or("value"),
    }
    sliced_df = union_by_name(
        groups.before(groups.lag(groups.rows, {"third": ("value", 3)}), aggregates)
        for groups in parts
    )

    window = Window.partitionBy("owner").orderBy("time", "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    running_cols = {
        name: agg.aggregate("value").over(preceding_window)
        for name, agg in aggregates.items()
    }
    expected_df = skewed.withColumns(
        {"third": F.lag("value", 3).over(window), **running_cols}
    )
    assert parts[-1].slices
    assert_same_table(sliced_df.toArrow(), expected_df.toArrow())


def test_sequence_parts_concatenate_to_full_sessions(spark, awkward, tiny_slices):
    parts = (
        sessions.session_sequence_parts(spark, awkward, part_size=7)
        .orderBy("part", "session_id")
        .collect()
    )
    with settings(
        spark, {"spark.sql.shuffle.partitions": 2, MIN_SLICE_ROWS_SETTING: 10_000}
    ):
        unsliced_parts = (
            sessions.session_sequence_parts(spark, awkward, part_size=7)
            .orderBy("part", "session_id")
            .collect()
        )
    assert (
        parts == unsliced_parts and max(len(part.item_sequence) for part in parts) == 7
    )
    assert sum(part.session_id == "robot" for part in parts) > 5
    for session in sessions.session_sequences(spark, awkward).collect():
        part_numbers = [
            part.part for part in parts if part.session_id == session.session_id
        ]
        assert part_numbers == list(range(-(-session.n_events // 7)))
        for column in ("item_sequence", "action_sequence", "gap_sequence"):
            concatenated = [
                value
                for part in parts
                if part.session_id == session.session_id
                for value in part[column]
            ]
            assert concatenated == session[column]
