"""Score-based ranking of impression lists, and baseline rankers that need no training.

Every ranking is a permutation of its list: descending score, null scores last, ties broken by display order.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slatewise.functions.lists import list_sum, format_submission_ids
from slatewise.functions.numeric import coalesce_zero
from slatewise.operators.candidates import (
    attach_item_features,
    explode_candidates,
    add_list_statistics,
    get_priced_lists,
    get_impression_lists,
)
from slatewise.operators.frames import group_concat
from slatewise.operators.items import count_item_clicks, add_time_weights
from slatewise.operators.logs import get_prediction_targets, filter_recent_events
from slatewise.operators.properties import add_property_counts
from slatewise.operators.scaling import Scaler
from slatewise.schemas import EVENT_KEY, LIST_WIDTH, event_key, log_key

BLEND_WEIGHTS = {"n_clicks": 1.0, "sum_of_properties": 1.0, "price": -1.0}


def _ranking_sort_keys(score: Column) -> list[Column]:
    return [
        score.isNull().alias("unscored"),
        (-score).alias("deficit"),
        F.col("impression_index"),
    ]


def collect_ranked_items(score: Column) -> Column:
    """Return an aggregate expression that collects a list's candidate item IDs in rank order."""
    return F.sort_array(
        F.collect_list(F.struct(*_ranking_sort_keys(score), "item_id"))
    )["item_id"]


def rank_candidates(
    candidates_df: DataFrame,
    score: Column,
    k: int = LIST_WIDTH,
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per list with ``keep_cols``, the event key and the top ``k`` IDs as ``item_recommendations``."""
    ranked_df = group_concat(
        candidates_df,
        [*event_key(candidates_df), *keep_cols],
        "item_id",
        _ranking_sort_keys(score),
    )
    top_k_items = F.substring_index("item_id", " ", k).alias("item_recommendations")
    return ranked_df.select(
        *keep_cols, *log_key(candidates_df), *EVENT_KEY, top_k_items
    )


def add_candidate_rank(candidates_df: DataFrame, score_col: str) -> DataFrame:
    """Add ``place``, each candidate's 1-based rank within its list."""
    window = Window.partitionBy(*event_key(candidates_df)).orderBy(
        F.desc_nulls_last(score_col), "impression_index"
    )
    return candidates_df.withColumn("place", F.row_number().over(window))


def rank_by_item_score(
    lists_df: DataFrame, item_scores_df: DataFrame, score_col: str
) -> DataFrame:
    """Rank lists by a score from a lookup table with one row per item. Unmatched items score 0."""
    return rank_candidates(
        attach_item_features(explode_candidates(lists_df), item_scores_df),
        coalesce_zero(score_col),
    )


def recommend_display_order(test: DataFrame) -> DataFrame:
    """Recommend each masked clickout's impressions in their original display order."""
    lists_df = get_impression_lists(get_prediction_targets(test))
    return lists_df.select(
        *EVENT_KEY,
        format_submission_ids(F.col("item_list")).alias("item_recommendations")
    )


def recommend_popular(train: DataFrame, test: DataFrame, days: float = 7) -> DataFrame:
    """Rank the masked clickouts of ``test`` by item click counts over the last ``days`` days of ``train``."""
    return rank_by_item_score(
        get_impression_lists(get_prediction_targets(test)),
        count_item_clicks(filter_recent_events(train, days)),
        "n_clicks",
    )


def recommend_recent(train: DataFrame, test: DataFrame) -> DataFrame:
    """Rank the masked clickouts by recency-weighted click counts. Integer weights keep ties exact."""
    weights_df = (
        add_time_weights(train)
        .groupBy("item_id")
        .agg(F.sum("time_bucket").alias("weight"))
    )
    return rank_by_item_score(
        get_impression_lists(get_prediction_targets(test)), weights_df, "weight"
    )


def recommend_blend(
    train: DataFrame,
    test: DataFrame,
    items: DataFrame,
    weights: Mapping[str, float] = BLEND_WEIGHTS,
) -> DataFrame:
    """Rank the masked clickouts by a weighted sum of the z-scores of clicks, property count and price.

    A candidate missing any of these features gets a null score.
    """
    property_counts_df = add_property_counts(items).select(
        "item_id", "sum_of_properties"
    )
    candidates_df = attach_item_features(
        explode_candidates(get_priced_lists(get_prediction_targets(test))),
        count_item_clicks(train).join(property_counts_df, "item_id", "full"),
    )
    scaler = Scaler.fit(candidates_df, list(weights), sample=True)
    return rank_candidates(
        candidates_df,
        sum(
            weight * scaler.z_score(feature, None)
            for feature, weight in weights.items()
        ),
    )


def recommend_typical_price(test: DataFrame) -> DataFrame:
    """Rank the masked clickouts by how close each price is to the mean of its list."""
    # Scale the distance by the list length to keep it an integer, so that ties stay exact.
    entries = F.transform(
        "price_list",
        lambda price, index: F.struct(
            F.abs(price.cast("bigint") * F.size("price_list") - F.col("_total")).alias(
                "distance"
            ),
            index.alias("index"),
            F.get("item_list", index).alias("item_id"),
        ),
    )
    lists_df = get_priced_lists(get_prediction_targets(test)).withColumn(
        "_total", list_sum("price_list")
    )
    return lists_df.select(
        *EVENT_KEY,
        format_submission_ids(F.sort_array(entries)["item_id"]).alias(
            "item_recommendations"
        )
    )


def get_max_valid_scores(scores_df: DataFrame) -> DataFrame:
    """Return the maximum ``score`` per clickout and item, ignoring nulls, NaNs and values outside [0, 1]."""
    return (
        scores_df.filter(F.col("score").between(0.0, 1.0))
        .groupBy(*EVENT_KEY, "item_id")
        .agg(F.max("score").alias("score"))
    )


def attach_scores(lists_df: DataFrame, scores_df: DataFrame) -> DataFrame:
    """Join saved scores to candidates, keeping only the lists in which at least one item has a valid ``score``."""
    matched_df = lists_df.join(
        scores_df.select(*EVENT_KEY).distinct(), list(EVENT_KEY), "left_semi"
    )
    scored_df = explode_candidates(matched_df).join(
        get_max_valid_scores(scores_df), [*EVENT_KEY, "item_id"], "left"
    )
    return (
        add_list_statistics(scored_df, {"_scored": F.count("score")})
        .filter(F.col("_scored") > 0)
        .drop("_scored")
    )


def fill_submission(template_df: DataFrame, ranked_df: DataFrame) -> DataFrame:
    """Deduplicate the template and replace its recommendations with the ranked lists, dropping unmatched rows."""
    deduplicated_df = template_df.drop("item_recommendations").distinct()
    return deduplicated_df.join(
        ranked_df.select(*EVENT_KEY, "item_recommendations"), list(EVENT_KEY)
    ).select(*template_df.columns)
