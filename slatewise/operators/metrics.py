"""Exact evaluation metrics for rankings, class predictions and scores."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatewise.functions.numeric import coalesce_zero, safe_divide
from slatewise.operators.frames import create_literal_df, merge_counts
from slatewise.operators.ordering import add_running_totals
from slatewise.operators.ranking import collect_ranked_items
from slatewise.operators.submissions import first_reciprocal_rank, reciprocal_rank
from slatewise.schemas import event_key
from slatewise.sources.folders import materialize

# Lower clipping bound for log loss probabilities, and the epsilon added to threshold metric denominators.
MIN_PROBABILITY = 1e-15
DIVISOR_EPSILON = 1e-7


def mrr_from_scores(scored_df: DataFrame, score_col: str = "score") -> DataFrame:
    """Return one row with the list count and the mean reciprocal rank of ``clicked_item`` by score and display order."""
    clicked_item = F.col("clicked_item")
    lists_df = scored_df.groupBy(*event_key(scored_df), "clicked_item").agg(
        collect_ranked_items(F.col(score_col)).alias("ranked"),
        F.min(
            F.when(F.col("item_id") == clicked_item, F.col("impression_index") + 1)
        ).alias("shown_at"),
    )
    return lists_df.agg(
        F.count("*").alias("n_lists"),
        F.avg(first_reciprocal_rank(clicked_item, F.col("ranked"))).alias("mrr"),
        F.avg(safe_divide(F.lit(1.0), "shown_at")).alias("display_mrr"),
    )


def compare_rankers(
    candidates_df: DataFrame, scores: Mapping[str, Column]
) -> DataFrame:
    """Return one row per named score with its MRR and ``coverage``, the fraction of candidates scored above 0."""
    list_aggs = [
        F.struct(
            reciprocal_rank(F.col("clicked_item"), collect_ranked_items(score)).alias(
                "earned"
            ),
            F.count_if(score > 0).alias("covered"),
        ).alias(name)
        for name, score in scores.items()
    ]
    lists_df = candidates_df.groupBy(*event_key(candidates_df), "clicked_item").agg(
        F.count("*").alias("positions"), *list_aggs
    )
    ranker_aggs = [
        F.struct(
            F.lit(name).alias("ranker"),
            F.count("*").alias("n_lists"),
            (F.sum(F.col(name)["covered"]) / F.sum("positions")).alias("coverage"),
            F.avg(F.col(name)["earned"]).alias("mrr"),
        )
        for name in scores
    ]
    return lists_df.agg(F.array(*ranker_aggs).alias("rankers")).select(
        F.inline("rankers")
    )


def confusion_matrix(
    predictions_df: DataFrame, classes: Sequence[int] = ()
) -> DataFrame:
    """Count ``n_examples`` per ``label`` and ``prediction``, zero-filling missing pairs of ``classes``."""
    counts_df = predictions_df.groupBy("label", "prediction").agg(
        F.count("*").alias("n_examples")
    )
    if not classes:
        return counts_df
    cells = [
        {"label": label, "prediction": prediction, "n_examples": 0}
        for label in classes
        for prediction in classes
    ]
    zero_counts_df = create_literal_df(
        predictions_df.sparkSession,
        cells,
        "label: int, prediction: int, n_examples: bigint",
    )
    return merge_counts([counts_df, zero_counts_df], ["label", "prediction"])


def _count_by_class(confusion_df: DataFrame) -> DataFrame:
    """Aggregate a confusion matrix into ``support``, ``predicted`` and true positive (``hits``) counts per class."""
    n_examples = F.col("n_examples")
    is_label = F.col("role") == 0
    exploded_df = confusion_df.select(
        "*", F.posexplode(F.array("label", "prediction")).alias("role", "class")
    )
    return exploded_df.groupBy("class").agg(
        coalesce_zero(F.sum(F.when(is_label, n_examples))).alias("support"),
        coalesce_zero(F.sum(F.when(~is_label, n_examples))).alias("predicted"),
        coalesce_zero(
            F.sum(
                F.when(is_label & (F.col("label") == F.col("prediction")), n_examples)
            )
        ).alias("hits"),
    )


def accuracy_summary(confusion_df: DataFrame) -> DataFrame:
    """Summarize a confusion matrix in one row. Balanced accuracy is the mean recall over the observed labels."""
    return _count_by_class(confusion_df).agg(
        coalesce_zero(F.sum("support")).alias("n_examples"),
        coalesce_zero(F.sum(F.col("support") - F.col("hits"))).alias("n_misclassified"),
        F.try_divide(F.sum("hits"), F.sum("support")).alias("accuracy"),
        F.avg(F.try_divide("hits", "support")).alias("balanced_accuracy"),
    )


def classification_report(confusion_df: DataFrame) -> DataFrame:
    """Compute per-class precision, recall, F1 and support from a confusion matrix, plus macro and weighted averages."""
    metrics = {
        "precision": safe_divide("hits", "predicted"),
        "recall": safe_divide("hits", "support"),
        "f1": safe_divide(2 * F.col("hits"), F.col("predicted") + F.col("support")),
    }
    scopes = F.explode(
        F.array(F.col("class").cast("string"), F.lit("macro"), F.lit("weighted"))
    )
    weight = F.when(F.col("scope") == "weighted", F.col("support")).otherwise(1)
    averages = [
        safe_divide(F.sum(weight * metric), F.sum(weight)).alias(name)
        for name, metric in metrics.items()
    ]
    scoped_df = _count_by_class(confusion_df).withColumn("scope", scopes)
    return scoped_df.groupBy("scope").agg(*averages, F.sum("support").alias("support"))


def threshold_metrics(score_col: str = "score") -> list[Column]:
    """Return aggregate expressions for accuracy, precision, recall and F1, predicting 1 for scores above 0.5."""
    predicted_positive = F.col(score_col) > 0.5
    actual_positive = F.col("label") == 1
    true_positives = F.count_if(predicted_positive & actual_positive)
    precision = true_positives / (F.count_if(predicted_positive) + DIVISOR_EPSILON)
    recall = true_positives / (F.count_if(actual_positive) + DIVISOR_EPSILON)
    return [
        F.avg((predicted_positive == actual_positive).cast("int")).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        (2 * precision * recall / (precision + recall + DIVISOR_EPSILON)).alias("f1"),
    ]


def log_loss(score: Column | str = "score") -> Column:
    """Return an aggregate expression for the mean cross-entropy of a probability against the binary ``label``."""
    score = F.col(score) if isinstance(score, str) else score
    true_class_prob = F.when(F.col("label") == 1, score).otherwise(1 - score)
    return F.avg(-F.log(F.greatest(true_class_prob, F.lit(MIN_PROBABILITY)))).alias(
        "log_loss"
    )


def roc_curve(scored_df: DataFrame, score_col: str = "score") -> DataFrame:
    """Return one ROC point per distinct score, numbered highest first, with per-threshold and cumulative counts."""
    points_df = scored_df.groupBy(F.col(score_col).alias("threshold")).agg(
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"),
    )
    counts = {
        "point_no": F.lit(1),
        "true_positives": F.col("positives"),
        "false_positives": F.col("negatives"),
    }
    curve_df, totals = add_running_totals(
        materialize(points_df).withColumn("_order", -F.col("threshold")),
        ["_order"],
        counts,
    )
    return curve_df.drop("_order").withColumns(
        {
            "tpr": F.try_divide("true_positives", F.lit(totals["true_positives"])),
            "fpr": F.try_divide("false_positives", F.lit(totals["false_positives"])),
        }
    )


def area_under_curve(curve_df: DataFrame) -> DataFrame:
    """Return one row with the exact area under a ``roc_curve``. The area is null unless both labels are present."""
    u_statistic = F.sum(
        F.col("negatives") * (F.col("true_positives") - F.col("positives") / 2)
    )
    return curve_df.agg(
        F.try_divide(
            u_statistic, F.sum("positives").cast("double") * F.sum("negatives")
        ).alias("roc_auc")
    )


def roc_auc(scored_df: DataFrame, score_col: str = "score") -> DataFrame:
    """Return one row with the ROC AUC: the fraction of positive-negative pairs ranked correctly, with ties as half."""
    return area_under_curve(roc_curve(scored_df, score_col))
