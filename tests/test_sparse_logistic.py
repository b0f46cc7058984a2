"""SparseLogistic, which stores its coefficients in a DataFrame, converges to the same optimum as MLlib."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer

from slatewise.models import sparse_logistic
from slatewise.models.sparse_logistic import INTERCEPT, SparseLogistic
from slatewise.sources.folders import RollingCheckpoint


@pytest.fixture(scope="module")
def ratings(spark):
    """Return ratings with one user in a third of the rows, many rare movies, and a genre determined by the movie."""
    ids_df = spark.range(3_000).selectExpr(
        "id", "IF(id % 3 = 0, 0, id % 100) AS user", "pmod(hash(id), 2500) AS movie"
    )
    return ids_df.selectExpr(
        "array(concat('user.', user), concat('movie.', movie), concat('genre.', movie % 3)) AS names",
        "int(user % 7 + 2 * (movie % 3) + pmod(hash(id, 1), 9) > 8) AS label",
    )


def test_coefficients_match_mllib_and_driver_collects_are_bounded(ratings, monkeypatch):
    row_counts = []
    original_collect = type(ratings).collect

    def collect_spy(df):
        row_counts.append(len(result := original_collect(df)))
        return result

    with monkeypatch.context() as patch:
        patch.setattr(type(ratings), "collect", collect_spy)
        model = SparseLogistic.fit(ratings, "names", tolerance=1e-9)

    vectorizer = CountVectorizer(inputCol="names", outputCol="features").fit(ratings)
    estimator = LogisticRegression(
        regParam=1 / 3_000, standardization=False, tol=1e-12, maxIter=500
    )
    mllib_model = estimator.fit(vectorizer.transform(ratings).coalesce(1))
    expected = dict(zip(vectorizer.vocabulary, mllib_model.coefficients.toArray())) | {
        INTERCEPT: mllib_model.intercept
    }
    assert dict(model.coefficients.collect()) == pytest.approx(expected, abs=5e-3)
    assert max(row_counts) <= (2 * sparse_logistic._MEMORY + 1) ** 2 + 1 < len(expected)


def test_score_ignores_unseen_null_and_duplicate_features(spark):
    model = SparseLogistic(
        spark.createDataFrame(
            [(INTERCEPT, -1.0), ("a", 3.0)], "feature string, coefficient double"
        )
    )
    df = spark.createDataFrame(
        list(enumerate([["a", "a", None], ["new"], [], None])),
        "id int, names array<string>",
    )
    scored_pdf = model.score(df, "names").orderBy("id").toPandas()
    np.testing.assert_allclose(scored_pdf.probability, 1 / (1 + np.exp([-2, 1, 1, 1])))


def test_single_class_input_fits_only_intercept(ratings):
    nonzero_df = SparseLogistic.fit(
        ratings.where("label = 1"), "names"
    ).coefficients.where("coefficient != 0")
    assert [(row.feature, row.coefficient > 5) for row in nonzero_df.collect()] == [
        (INTERCEPT, True)
    ]


def test_checkpoint_size_does_not_grow_with_optimizer_history(ratings, monkeypatch):
    checkpoint_sizes = []
    original_store = RollingCheckpoint.store

    def store_spy(checkpoint, df):
        checkpoint_sizes.append(
            (stored_df := original_store(checkpoint, df))
            .toArrow()
            .combine_chunks()
            .nbytes
        )
        return stored_df

    monkeypatch.setattr(RollingCheckpoint, "store", store_spy)
    monkeypatch.setattr(sparse_logistic, "_MEMORY", 2)
    model = SparseLogistic.fit(ratings, "names", max_passes=4)
    assert len(checkpoint_sizes) == 5 and max(checkpoint_sizes) < 1.1 * min(
        checkpoint_sizes
    )
    assert (
        model.coefficients.count()
        == ratings.selectExpr("explode(names)").distinct().count() + 1
    )
