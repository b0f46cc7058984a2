"""Evaluation reports for holdout data, written as small CSV files to a model's ``report`` folder."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from slatewise.operators import metrics
from slatewise.session import run_concurrently
from slatewise.sources.folders import child
from slatewise.sources.sinks import write_report


def report_path(folder: str, name: str) -> str:
    return child(folder, "report", f"{name}.csv")


def write_reports(reports: Mapping[str, DataFrame], folder: str) -> None:
    spark = next(iter(reports.values())).sparkSession
    run_concurrently(
        spark,
        [
            lambda name=name: write_report(reports[name], report_path(folder, name))
            for name in reports
        ],
    )


def write_prediction_reports(predictions_df: DataFrame, folder: str) -> None:
    """Write the confusion matrix of ``label`` and ``prediction``, an accuracy summary and per-class metrics."""
    confusion_df = write_report(
        metrics.confusion_matrix(predictions_df),
        report_path(folder, "confusion_matrix"),
    )
    summaries = {
        "accuracy": metrics.accuracy_summary(confusion_df),
        "classes": metrics.classification_report(confusion_df),
    }
    write_reports(summaries, folder)
