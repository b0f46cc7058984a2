"""Jobs that validate and evaluate submissions and saved model scores."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatewise.functions.numeric import to_indicator
from slatewise.operators import metrics
from slatewise.operators.candidates import get_impression_lists
from slatewise.operators.frames import union_by_name
from slatewise.operators.logs import filter_clickouts, clicks, get_prediction_targets
from slatewise.operators.ranking import attach_scores, get_max_valid_scores
from slatewise.operators.submissions import (
    RowMetric,
    reciprocal_rank,
    score_submission,
    verify_submission,
)
from slatewise.schemas import EVENT_KEY, SUBMISSION_SCHEMA
from slatewise.sources.delimited import (
    read_ground_truth,
    read_sessions,
    read_submission,
    read_text_columns,
)
from slatewise.sources.folders import child, materialize
from slatewise.sources.tables import read_raw_table, read_table, read_tables

CUTOFF_PERCENTS = (50, 70)
CLASSES = (0, 1)

_log = logging.getLogger(__name__)


def verify_submissions(
    spark: SparkSession,
    data: str,
    submission_file: str | None = None,
    test_file: str | None = None,
) -> DataFrame:
    """Check that each submission has the expected columns, no duplicate sessions and exactly the target sessions.

    Checks the ``submissions`` table against ``test_log`` by default. Pass the names of CSV files in the data folder
    to use those instead.
    """
    test_df = (
        read_sessions(spark, child(data, test_file))
        if test_file
        else read_table(spark, data, "test_log")
    )
    targets_df = get_prediction_targets(test_df)
    if not submission_file:
        return verify_submission(read_raw_table(spark, data, "submissions"), targets_df)

    raw_df = read_text_columns(spark, child(data, submission_file))
    missing_cols = set(SUBMISSION_SCHEMA.names) - set(raw_df.columns)
    extra_cols = set(raw_df.columns) - set(SUBMISSION_SCHEMA.names)
    if missing_cols or extra_cols:
        _log.warning(
            "%s lacks the columns %s and should not have %s",
            submission_file,
            sorted(missing_cols),
            sorted(extra_cols),
        )
    submission_df = raw_df.withColumnRenamed("file_name", "own_file_name").withColumn(
        "file_name", F.lit(submission_file)
    )
    return verify_submission(submission_df, targets_df, [submission_file])


def score_submissions(
    spark: SparkSession,
    data: str,
    submission_file: str | None = None,
    ground_truth_file: str | None = None,
    metric: RowMetric = reciprocal_rank,
) -> DataFrame:
    """Score each submission against the ground truth by mean reciprocal rank (MRR) or another per-row ``metric``.

    Scores the ``submissions`` table against ``train_log`` by default. Pass the names of CSV files in the data folder
    to use those instead.
    """
    if submission_file:
        submissions_df = read_submission(
            spark, child(data, submission_file)
        ).withColumn("file_name", F.lit(submission_file))
    else:
        submissions_df = read_table(spark, data, "submissions")
    if ground_truth_file:
        ground_truth_df = read_ground_truth(spark, child(data, ground_truth_file))
    else:
        ground_truth_df = filter_clickouts(read_table(spark, data, "train_log"))
    return score_submission(submissions_df, ground_truth_df, metric)


def mrr_from_scores(spark: SparkSession, data: str) -> DataFrame:
    """Compute the mean reciprocal rank of the clicked item for the saved scores and for the display order baseline."""
    scores_df, log_df = read_tables(spark, data, "model_scores", "train_log")
    return metrics.mrr_from_scores(
        attach_scores(get_impression_lists(clicks(log_df)), scores_df)
    )


def _load_scored_examples(spark: SparkSession, data: str) -> DataFrame:
    """Return the ``score`` and ``label`` of every scored item in clickouts with a known click."""
    scores_df, log_df = read_tables(spark, data, "model_scores", "train_log")
    clicks_df = (
        clicks(log_df)
        .select(*EVENT_KEY, F.col("item_id").alias("clicked_item"))
        .distinct()
    )
    examples_df = get_max_valid_scores(scores_df).join(clicks_df, list(EVENT_KEY))
    return examples_df.select(
        "score", to_indicator(F.col("item_id") == F.col("clicked_item")).alias("label")
    )


def _confusion_matrix_at_cutoff(
    examples_df: DataFrame, cutoff: float = 0.5
) -> DataFrame:
    return metrics.confusion_matrix(
        examples_df.withColumn("prediction", to_indicator(F.col("score") > cutoff)),
        CLASSES,
    )


def confusion_matrix(spark: SparkSession, data: str) -> DataFrame:
    """Compute the confusion matrix of actual and predicted clicks for the saved scores at cutoffs of 50% and 70%."""
    examples_df = materialize(_load_scored_examples(spark, data))
    return union_by_name(
        _confusion_matrix_at_cutoff(examples_df, percent / 100).select(
            F.lit(percent).alias("cutoff_percent"), "*"
        )
        for percent in CUTOFF_PERCENTS
    )


def classification_report(spark: SparkSession, data: str) -> DataFrame:
    """Compute precision, recall, F1 and support for the saved scores, per class and as macro and weighted averages."""
    return metrics.classification_report(
        _confusion_matrix_at_cutoff(_load_scored_examples(spark, data))
    )


def threshold_metrics(spark: SparkSession, data: str) -> DataFrame:
    """Compute accuracy, precision, recall and F1 on the rounded saved scores, as monitored in neural network training."""
    return _load_scored_examples(spark, data).agg(*metrics.threshold_metrics())


def score_quality_summary(spark: SparkSession, data: str) -> DataFrame:
    """Compute accuracy, balanced accuracy, log loss and exact ROC AUC for the saved scores."""
    examples_df = materialize(_load_scored_examples(spark, data))
    return metrics.accuracy_summary(
        _confusion_matrix_at_cutoff(examples_df)
    ).withColumns(
        {
            "log_loss": examples_df.agg(metrics.log_loss()).scalar(),
            "roc_auc": metrics.roc_auc(examples_df).scalar(),
        }
    )


def roc_curve(spark: SparkSession, data: str) -> DataFrame:
    """Compute the true and false positive rates of the saved scores, using each distinct score as a threshold."""
    curve_df = metrics.roc_curve(_load_scored_examples(spark, data))
    return curve_df.select(
        "point_no", "threshold", "true_positives", "false_positives", "tpr", "fpr"
    )
