"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest
from pyspark.sql import functions as F

from slatewise.operators import frames
from slatewise.operators.encoders import dictionary_encode
from slatewise.operators.features import build_candidate_features
from slatewise.operators.frames import join_lookup
from slatewise.operators.history import session_item_history
from slatewise.operators.items import count_item_clicks
from slatewise.operators.logs import filter_recent_events
from slatewise.operators.sessions import SessionLog, session_context, time_gaps
from slatewise.plans.catalog import JOBS
from slatewise.sources.folders import materialize
from slatewise.sources.tables import read_table, read_tables
from tests.helpers import settings

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}
SMALL_PARTITIONS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.shuffle.partitions": 32,
}


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_recent_popularity_pushes_down_filters_and_prunes_columns(
    spark, small, plan_of
):
    plan = plan_of(
        count_item_clicks(filter_recent_events(read_table(spark, small, "train_log"))),
        "formatted",
    )
    assert re.search(
        r"PushedFilters: .*GreaterThan\(timestamp,\d+\).*EqualTo\(action_type,clickout item\)",
        plan,
    )
    assert (
        "ReadSchema: struct<timestamp:bigint,action_type:string,reference:string>"
        in plan
    )


@pytest.mark.parametrize(
    "job",
    [
        "clean_session_log",
        "longest_runs",
        "session_context",
        "session_ranks",
        "session_sequences",
        "time_gaps",
    ],
)
def test_job_uses_single_shuffle(spark, small, plan_of, job):
    assert plan_of(JOBS[job](spark, small)).count("Exchange") == 1


@pytest.mark.parametrize(
    "job",
    [
        "gauss_rank_time_gaps",
        "holdout_recommend_verify_score",
        "numbered_log_chunks",
        "roc_curve",
        "stratified_folds",
        "verify_submissions",
    ],
)
def test_job_avoids_single_partition_sorts_and_cross_joins(spark, medium, plan_of, job):
    with settings(spark, NO_BROADCAST):
        plan = plan_of(JOBS[job](spark, medium))
    assert not re.search(
        r"Sort .*\n.*Exchange SinglePartition|Cartesian|Broadcast|EvalPython", plan
    )


@pytest.mark.parametrize("bound", [None, "MAX_BROADCAST_BYTES", "MAX_BROADCAST_ROWS"])
def test_lookup_is_broadcast_only_within_byte_and_row_limits(
    spark, plan_of, monkeypatch, bound
):
    lookup_df = spark.range(200_000).withColumn("load", F.xxhash64("id"))
    if bound:
        monkeypatch.setattr(frames, bound, 100_000)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 1}):
        assert (
            "Broadcast" in plan_of(join_lookup(spark.range(10), lookup_df, "id"))
        ) == (bound is None)


def test_non_broadcast_lookup_uses_skew_join(spark, plan_of):
    ids_df = spark.range(300_000, numPartitions=8)
    facts_df = ids_df.selectExpr(
        "IF(id % 3 = 0, 0, id % 5000) AS key", "xxhash64(id) AS load"
    )
    with settings(spark, NO_BROADCAST | SMALL_PARTITIONS):
        joined_df = join_lookup(facts_df, facts_df.groupBy("key").count(), "key").agg(
            F.max("load"), F.count("count")
        )
        assert joined_df.collect()[0][1] == 300_000
        assert "skew=true" in plan_of(joined_df)


def test_cooccurrence_join_is_not_partitioned_by_session_id_alone(
    spark, small, plan_of
):
    with settings(spark, NO_BROADCAST):
        plan = plan_of(JOBS["item_cooccurrence"](spark, small))
    assert "Join" in plan and not re.search(
        r"hashpartitioning\(session_id#\d+, \d+\)", plan
    )


def test_dictionary_encode_broadcasts_only_low_cardinality_fields(
    spark, plan_of, monkeypatch
):
    columns = (
        "IF(id < 3, 'device', 'item') AS field",
        "md5(string(id)) AS value",
        "id AS code",
    )
    entries_df = spark.range(200_000).selectExpr(*columns)
    df = spark.range(10).selectExpr("string(id) AS device", "string(id) AS item")
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 100_000)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 1}):
        dictionary_df = materialize(entries_df)
        device_plan, item_plan = (
            plan_of(dictionary_encode(df, dictionary_df, [field]))
            for field in ("device", "item")
        )
    assert "hashpartitioning" not in device_plan and "Broadcast" not in item_plan


def test_operators_reuse_session_partitioning_within_shuffled_once(
    spark, small, plan_of
):
    log = SessionLog(read_table(spark, small, "train_log"), "impressions")
    with settings(spark, NO_BROADCAST), log.shuffled_once():
        for operator in (time_gaps, session_context, session_item_history):
            plan = plan_of(log.map(operator))
            assert "Exchange" not in plan[: plan.index("InMemoryRelation")]


def test_wide_feature_rows_are_not_shuffled(spark, awkward, plan_of):
    features_df = build_candidate_features(
        *read_tables(spark, awkward, "train_log", "test_log", "item_metadata")
    )
    plan = plan_of(features_df)
    assert plan.count("Generate") == 1 and "hashpartitioning" not in plan
