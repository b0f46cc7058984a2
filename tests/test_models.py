"""Tests that models learn from sample data, avoid leaking held-out labels, and handle edge-case or missing rows."""

import math
import random
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from slatewise.models import incremental
from slatewise.models.likes import (
    fit_rating_logistic,
    fit_wide_and_factor_model,
    add_indicator_vector,
)
from slatewise.operators.metrics import log_loss
from slatewise.operators.splits import random_split
from slatewise.plans.catalog import JOBS
from slatewise.schemas import EVENT_KEY, SUBMISSION_SCHEMA
from tests.helpers import make_clickout, read_csv_rows, write_tables

LABELLED_SQL = "SELECT * FROM train_offered WHERE number IS NOT NULL"
LABELLED_WITH_METADATA_SQL = (
    f"{LABELLED_SQL} AND item_id IN (SELECT item_id FROM item_metadata)"
)
HAS_GENRE = "movie_id IN (SELECT movie_id FROM movie_genres WHERE genre IS NOT NULL)"
SLATES_SQL = """SELECT user_id, session_id, timestamp, step, count(*) AS length,
    min(impression_index + 1) FILTER (label = 1) AS clicked_position
    FROM train_offered LEFT JOIN described USING (item_id)
    GROUP BY ALL HAVING max(label) = 1 AND count(tags) = count(*)"""
SLOT_MODELS = [
    JOBS[f"{kind}_slot_model"] for kind in ("neural", "boosted", "gradient", "tree")
]


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    n_positive = (labels == 1).sum()
    n_negative = (labels == 0).sum()
    return (scores.rank()[labels == 1].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def have_same_rows(left: pd.DataFrame, right: pd.DataFrame, columns) -> bool:
    return sorted(left[list(columns)].itertuples(index=False)) == sorted(
        right[list(columns)].itertuples(index=False)
    )


def report(output_dir, name: str) -> list[dict]:
    return read_csv_rows(output_dir / "report" / f"{name}.csv")


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic data whose label correlates with ``signal``. ``noise`` contains extreme outliers and nulls."""
    return spark.range(6_000).selectExpr(
        "id",
        "pmod(hash(id), 100) AS signal",
        "CASE WHEN id % 997 = 0 THEN 1e9 WHEN id % 10 != 0 THEN pmod(hash(id, 1), 100) END AS noise",
        "int(pmod(hash(id), 100) + pmod(hash(id, 2), 40) > 100) AS label",
    )


@pytest.fixture(scope="module")
def bargains(tmp_path_factory) -> str:
    """Write a log in which the clicked item is among the first four impressions and far cheaper than the rest."""
    rng, clickouts = random.Random(0), []
    for i in range(900):
        impressions = rng.sample(range(100), 25)
        prices = rng.choices(range(80, 120), k=25)
        clicked_index = rng.randrange(4)
        prices[clicked_index] = rng.randrange(5, 20)
        clickouts.append(
            make_clickout(
                i % 3 + 1,
                impressions[clicked_index],
                impressions,
                prices,
                session_id=f"s{i // 3}",
            )
        )
    metadata = [{"item_id": item_id, "properties": "Beach"} for item_id in range(100)]
    return write_tables(
        tmp_path_factory.mktemp("bargains"), train_log=clickouts, item_metadata=metadata
    )


def test_incremental_training_resumes_from_checkpoint(planted, tmp_path):
    df = planted.fillna(-1)
    feature_columns = ["signal", "noise"]
    batches = [df.where(F.col("id") % 4 == i) for i in range(4)]
    failing_label = F.raise_error(F.lit("an earlier batch was learnt again")).cast(
        "int"
    )
    incremental.fit_incremental_logistic(
        batches[:2], ["id"], feature_columns, str(tmp_path / "stopped")
    )
    resume_batches = [
        *[batch.withColumn("label", failing_label) for batch in batches[:2]],
        *batches[2:],
    ]
    resumed_model = incremental.fit_incremental_logistic(
        resume_batches, ["id"], feature_columns, str(tmp_path / "stopped")
    )
    uninterrupted_model = incremental.fit_incremental_logistic(
        batches, ["id"], feature_columns, str(tmp_path / "unbroken")
    )
    np.testing.assert_allclose(
        resumed_model.coefficients, uninterrupted_model.coefficients, rtol=1e-8
    )
    scored = resumed_model.score(df).toPandas()
    assert area_under_roc(scored.label, scored.probability) > 0.9


@pytest.mark.parametrize("job", SLOT_MODELS)
def test_slot_models_beat_majority_baseline_on_synthetic_signal(
    trial_on, bargains, job
):
    result, _ = trial_on(bargains)
    held_out = result[result.held_out]
    baseline_accuracy = held_out.clicked_position.value_counts(normalize=True).max()
    assert (
        held_out.predicted_position == held_out.clicked_position
    ).mean() > baseline_accuracy + 0.3


def test_each_feature_name_gets_unique_indicator_index(planted, tiny_slices):
    feature_names = F.array(F.col("signal").cast("string"), F.lit(None))
    df = add_indicator_vector(planted, feature_names, "x")
    scored = fit_rating_logistic(df, feature_names).score(df, feature_names).toPandas()
    signal_index_pairs = {
        (signal, *vector.indices) for signal, vector in zip(scored.signal, scored.x)
    }
    assert len(scored) == 6_000 and sorted(
        index for _, index in signal_index_pairs
    ) == list(range(100))
    assert area_under_roc(scored.label, scored.probability) > 0.9


def test_factor_model_learns_user_movie_interactions(spark):
    pairs_df = spark.range(1_600).selectExpr(
        "id div 40 AS user", "id % 40 AS movie", "pmod(hash(id), 5) = 0 AS held_out"
    )
    feature_names = F.expr("array(concat('user.', user), concat('movie.', movie))")
    df = add_indicator_vector(
        pairs_df.selectExpr("*", "int((user + movie) % 2) AS label"), feature_names, "x"
    )
    scored = fit_wide_and_factor_model(df.where("NOT held_out"), "x", "deep")(
        df.where("held_out")
    ).toPandas()
    assert area_under_roc(scored.label, scored.deep_score) > 0.95


@pytest.mark.parametrize(
    "job", sorted(name for name in JOBS if name.endswith("_model"))
)
def test_model_predictions_are_finite_on_edge_case_data(result_on, awkward, job):
    result = result_on(awkward).to_pandas()
    assert np.isfinite(result.select_dtypes("number")).all(axis=None)
