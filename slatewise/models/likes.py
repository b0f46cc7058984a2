"""Linear and factorisation models that predict likes from user, movie and genre indicator features."""

import math
from collections.abc import Callable

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import FMRegressor, LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatewise.functions.vectors import indicator_vector
from slatewise.models.sparse_logistic import SparseLogistic
from slatewise.operators.frames import ROWS_PER_TASK, join_lookup
from slatewise.operators.ordering import add_row_index
from slatewise.sources.folders import materialize

EMBEDDING_SIZE = 100
MAX_STEPS = 1_000
TOLERANCE = 5e-3


def add_indicator_vector(
    rows: DataFrame, feature_names: Column, output: str
) -> DataFrame:
    """Add a sparse multi-hot vector encoding an array of feature names. Each name gets a unique index.

    The vocabulary is indexed in a DataFrame and joined back, so it is never collected into a single process.
    """
    indexed_df = materialize(
        rows.withColumns(
            {"_names": feature_names, "_row": F.monotonically_increasing_id()}
        )
    )
    exploded_df = indexed_df.select("_row", F.explode("_names").alias("_name")).dropna()
    vocab_df, vocab_size = add_row_index(
        materialize(exploded_df.select("_name").distinct()), ["_name"], "_place"
    )
    indices_df = (
        join_lookup(exploded_df, vocab_df, "_name")
        .groupBy("_row")
        .agg(F.sort_array(F.collect_set("_place")).alias("_places"))
    )
    vector = indicator_vector(F.coalesce("_places", F.array()), max(vocab_size, 1))
    return (
        indexed_df.drop("_names")
        .join(indices_df, "_row", "left")
        .select(*rows.columns, vector.alias(output))
    )


def fit_rating_logistic(
    train_df: DataFrame, feature_names: Column | str
) -> SparseLogistic:
    """Fit an L2-regularised logistic regression of ``label`` with one indicator per name in ``feature_names``."""
    return SparseLogistic.fit(train_df, feature_names)


def fit_wide_and_factor_model(
    train_df: DataFrame,
    features_col: str,
    mode: str,
    max_steps: int = MAX_STEPS,
    tolerance: float = TOLERANCE,
    seed: int = 0,
) -> Callable[[DataFrame], DataFrame]:
    """Fit a regressor on a binary ``label`` and return a function that adds a ``<mode>_score`` column.

    ``wide`` is linear in the indicators. ``deep`` learns an embedding per indicator and scores by their dot products,
    like a factorisation machine. ``combined`` uses both parts. All modes fit the mean-centred label, so an unseen
    id scores close to the mean. Training stops when the relative change in the weights falls below ``tolerance``,
    or after ``max_steps``.
    """
    if mode not in ("wide", "deep", "combined"):
        raise ValueError(f"Unknown mode {mode!r}; use 'wide', 'deep' or 'combined'")
    score_col = f"{mode}_score"
    n_rows, label_mean = train_df.agg(F.count("*"), F.avg("label")).first()
    if label_mean in (None, 0, 1):
        return lambda rows: rows.withColumn(score_col, F.lit(label_mean or 0.0))

    common_params = {
        "featuresCol": features_col,
        "predictionCol": score_col,
        "fitIntercept": False,
        "maxIter": max_steps,
    }
    fm_params = {"factorSize": EMBEDDING_SIZE, "tol": tolerance, "seed": seed}
    if mode == "wide":
        regressor = LinearRegression(
            regParam=2 / n_rows, standardization=False, solver="l-bfgs", **common_params
        )
    elif mode == "deep":
        # The interaction with a constant feature lets the model learn a bias for each id.
        assembler = VectorAssembler(
            inputCols=[features_col, "_one"], outputCol="_extended"
        )
        fm_regressor = FMRegressor(
            fitLinear=False, stepSize=0.01, **fm_params, **common_params
        ).setFeaturesCol("_extended")
        regressor = Pipeline(stages=[assembler, fm_regressor])
    else:
        # Plain gradient descent updates each id in proportion to its row count, which avoids overfitting rare ids.
        # The most frequent id determines the largest stable step size.
        max_frequency = (
            train_df.agg(Summarizer.sum(F.col(features_col))).first()[0].toArray().max()
        )
        step_size = n_rows / (2 * float(max_frequency) + 4)
        regressor = FMRegressor(
            solver="gd",
            stepSize=step_size,
            regParam=4 / n_rows,
            **fm_params,
            **common_params,
        )
    if mode != "wide":
        # Limit the partition count: each task shuffles a model-sized gradient per step, however few rows it has.
        train_df = train_df.coalesce(math.ceil(n_rows / ROWS_PER_TASK))
    model = regressor.fit(
        train_df.withColumns({"label": F.col("label") - label_mean, "_one": F.lit(1.0)})
    )
    uncentred_score = (F.col(score_col) + label_mean).alias(score_col)
    return lambda rows: model.transform(rows.withColumn("_one", F.lit(1.0))).select(
        *rows.columns, uncentred_score
    )
