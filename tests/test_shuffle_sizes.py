"""Tests for the columns and partition counts of large shuffles."""

import re

import pytest
from pyspark.ml.functions import array_to_vector

from slatewise.models import incremental, likes
from slatewise.operators import frames
from slatewise.operators.encoders import build_item_dictionary
from slatewise.plans.catalog import JOBS
from slatewise.sources import folders
from slatewise.sources.tables import read_table
from tests.helpers import settings

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture
def shuffles_of(spark, small, monkeypatch, capsys):
    """Return a function listing (columns, partitioning) for each shuffle in a job's materialized tables and result."""
    original_store = folders._store
    monkeypatch.setattr(
        folders,
        "_store",
        lambda df, *args: df.explain("formatted") or original_store(df, *args),
    )

    def get_shuffles(job: str) -> list[tuple[str, str]]:
        with settings(spark, NO_BROADCAST):
            JOBS[job](spark, small).explain("formatted")
        return re.findall(
            r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: (.*)",
            capsys.readouterr().out,
        )

    return get_shuffles


@pytest.mark.parametrize("job", ["session_context", "session_ranks"])
def test_shuffle_partitions_scale_with_event_count(
    spark, small, shuffles_of, monkeypatch, job
):
    monkeypatch.setattr(
        frames, "ROWS_PER_TASK", read_table(spark, small, "train_log").count() // 100
    )
    matches = [
        re.match(r"hashpartitioning\(session_id#\d+, (\d+)\)", partitioning)
        for _, partitioning in shuffles_of(job)
    ]
    assert max(int(match[1]) for match in matches if match) > 25


def test_factorization_machine_partitions_scale_with_row_count(spark, monkeypatch):
    partition_counts = []
    monkeypatch.setattr(likes, "ROWS_PER_TASK", 50)
    monkeypatch.setattr(
        likes.FMRegressor,
        "fit",
        lambda _, df: partition_counts.append(df.rdd.getNumPartitions()),
    )
    train_df = spark.range(100, numPartitions=12).selectExpr(
        "id % 2 AS label", "array(double(id)) AS x"
    )
    likes.fit_wide_and_factor_model(
        train_df.withColumn("x", array_to_vector("x")), "x", "deep"
    )
    assert partition_counts == [2]


def test_batch_with_only_new_keys_skips_join(spark, tmp_path, monkeypatch, capsys):
    fitted_batches = []
    monkeypatch.setattr(
        incremental.IncrementalLogistic,
        "update",
        lambda model, df: fitted_batches.append(df) or model,
    )
    train_df = spark.range(40, numPartitions=2).selectExpr(
        "id div 2 AS key", "id AS x", "int(id % 2) AS label"
    )
    incremental.fit_incremental_logistic(
        [train_df.filter("key < 5"), train_df], ["key"], ["x"], str(tmp_path)
    )
    fitted_batches[0].explain()
    assert "Join" not in capsys.readouterr().out and [
        batch.count() for batch in fitted_batches
    ] == [10, 30]


@pytest.mark.parametrize("job", ["target_mean_encoding"])
def test_large_item_lookup_does_not_shuffle_exploded_candidates(shuffles_of, job):
    shuffles = shuffles_of(job)
    assert shuffles and not any(
        "item_id#" in columns and "impression_index#" in columns
        for columns, _ in shuffles
    )
    assert not any(
        "item_id#" in columns and "label#" in columns for columns, _ in shuffles
    )


def test_item_dictionary_uses_hash_aggregate_instead_of_sort_aggregate(
    spark, small, shuffles_of, capsys
):
    build_item_dictionary(read_table(spark, small, "train_log"))
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "SortAggregate" not in plan
