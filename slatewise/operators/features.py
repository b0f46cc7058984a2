"""Build training tables with the six click model features and the 84 boosted ranker features."""

from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatewise.functions.events import CLICKOUT, is_action
from slatewise.operators import candidates, history, items, logs, properties, sessions
from slatewise.operators.candidates import LIST_NO
from slatewise.operators.cooccurrence import AFFINITY, cooccurrence_affinity
from slatewise.operators.encoders import (
    add_catalogue_codes,
    dictionary_encode,
    build_first_seen_dictionary,
    build_item_dictionary,
    extract_item_mentions,
    mean_encode,
    mean_table,
    split_means_by_key,
)
from slatewise.operators.feature_state import ITEM_COUNTS, FeatureState
from slatewise.operators.frames import broadcast_if_small, lookup_table, union_by_name
from slatewise.operators.ordering import add_row_index
from slatewise.operators.profiles import explode_prices
from slatewise.operators.scaling import add_gauss_rank, compute_quantile_bins
from slatewise.operators.sessions import SessionLog, Sessions
from slatewise.operators.splits import MAX_VALIDATION_LISTS, validation_split
from slatewise.schemas import IS_TEST, EVENT_KEY, LOG_ORDER, NO_ITEM, event_key, log_key
from slatewise.session import run_concurrently
from slatewise.sources.folders import materialize

CLICK_INPUTS = (
    "list_position",
    "mean_price_difference",
    "n_clicks",
    "clicks_views_ratio",
    "stars",
    "rating_level",
)

CONTEXT_CATEGORIES = (
    "city",
    "platform",
    "device",
    "country",
    "country_platform",
    "device_platform",
)
CATEGORIES = (*CONTEXT_CATEGORIES, "action")

# Mean encodings used by the ranker, as feature name: (group key, averaged column).
LABEL_MEANS = {
    f"{key}_label_avg": (key, "label")
    for key in (
        "price_rank",
        "city",
        "platform",
        "device",
        "country",
        "impression_index",
        "star",
    )
}
PRICE_MEANS = {
    f"{key}_price_avg": (key, "price")
    for key in ("city", "impression_index", "platform")
}
TRAINING_MEANS = LABEL_MEANS | PRICE_MEANS | {"city_td_avg": ("city", "rg_time_diff")}

# The ranker uses item codes because ids of up to 18 digits lose precision when cast to floating point.
_ITEM_CODE_COLUMNS = {"item_id": "item_code", "last_click_item": "last_click_item_code"}
# The list-level columns to encode, with the dictionary field of each categorical column.
_CATEGORY_FIELDS = {name: name for name in CONTEXT_CATEGORIES} | {
    "last_action": "action"
}
_ENCODED_COLUMNS = (*_CATEGORY_FIELDS, "last_click_item")

ITEM_INPUTS = ("num_properties", "star", "rating", *properties.AMENITY_TAGS)
_ITEM_HISTORY_INPUTS = (
    *[
        name
        for name in history.LOCAL_COUNTS
        if name != "local_interaction_rating_count"
    ],
    "is_interacted",
    "equal_max_liic",
    *history.LOCAL_MEANS,
    *history.DWELL_AND_RECENCY_FEATURES,
)

# Features that depend only on the list, the item metadata and earlier events in the session.
POINT_IN_TIME_INPUTS = (
    "item_id",
    "impression_index",
    "list_len",
    "price",
    "price_rank",
    "step_log",
    *ITEM_INPUTS,
    *sessions.TIME_GAPS,
    *[name for name in sessions.SESSION_CONTEXT if name != "last_action"],
    *_ITEM_HISTORY_INPUTS,
    *history.TRAJECTORY_FEATURES,
    *history.PREVIOUS_CLICKOUT_FEATURES,
    "price_diff",
    "price_ratio",
)
CODED_POINT_IN_TIME_INPUTS = tuple(
    _ITEM_CODE_COLUMNS.get(name, name) for name in POINT_IN_TIME_INPUTS
)
RANKER_INPUTS = (
    *CODED_POINT_IN_TIME_INPUTS,
    *history.USER_HISTORY_FEATURES,
    *CONTEXT_CATEGORIES,
    "last_action",
    "impression_count",
    *items.ENGAGEMENT_COUNTS,
    *items.ENGAGEMENT_STATISTICS,
    *AFFINITY,
    "rg_time_diff",
    "rg_price",
    "city_price_bin",
    *TRAINING_MEANS,
)


def build_click_item_inputs(log: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return the log counts (0 if absent), stars and rating level of each item in the impressions or metadata."""
    quality = properties.add_ordinal_quality(metadata).select(
        "item_id", "stars", "rating_level"
    )
    item_features = items.compute_item_counts(log).join(quality, "item_id", "full")
    return item_features.fillna(0, ["n_clicks", "views", "clicks_views_ratio"])


def build_category_dictionary(log: DataFrame) -> DataFrame:
    """Build a first-seen dictionary for the ``CATEGORIES`` of a log processed by ``add_derived_categories``."""
    return build_first_seen_dictionary(log, CATEGORIES, [*log_key(log), *LOG_ORDER])


def rank_time_gaps(events: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return each event's key, ``extra_cols``, ``time_diff``, the gap's global rank and ``rg_time_diff``."""
    gaps = events.select(*event_key(events), *extra_cols, "time_diff")
    return add_gauss_rank(
        gaps, "time_diff", "gap_order", [*log_key(events), *EVENT_KEY]
    )


def _build_list_features(log_sessions: Sessions) -> DataFrame:
    """Return one row per valid clickout with the list-level features derived from its session."""
    events = log_sessions.apply(
        sessions.previous_items, sessions.time_gaps, sessions.session_context
    )
    lists = logs.add_log1p(
        history.add_previous_clickout_features(events), "step"
    ).withColumn("list_len", F.size("item_list"))
    return lists.drop("item_id", "action", "action_type", "impressions", "prices")


def _build_labelled_candidates(lists: DataFrame) -> DataFrame:
    return candidates.price_rank(
        candidates.label_candidates(candidates.explode_candidates(lists))
    )


def _add_session_inputs(cands: DataFrame) -> DataFrame:
    """Add session features to candidates that already have list features and ``session_item_history`` columns."""
    for transform in (
        history.session_item_counts,
        history.item_dwell,
        history.item_recency,
        history.position_trajectory,
        history.price_against_last_click,
    ):
        cands = transform(cands)
    return cands


def _build_item_inputs(metadata: DataFrame) -> DataFrame:
    return properties.add_item_quality(properties.add_property_counts(metadata)).select(
        "item_id", *ITEM_INPUTS
    )


def build_point_in_time_features(
    log: DataFrame, metadata: DataFrame, *extra_cols: str
) -> DataFrame:
    """Build candidates with ``label`` and ``POINT_IN_TIME_INPUTS`` for lists that contain their clicked item.

    No feature depends on later rows or on other sessions, so any prefix of the log yields the same rows as if it
    had been processed alone. ``extra_cols`` names additional log columns to pass through.
    """
    log_sessions = SessionLog(log, "impressions", "prices", *extra_cols)
    histories = log_sessions.map(history.session_item_history)
    lists = candidates.attach_event_features(
        log_sessions.map(_build_list_features), histories
    )
    cands = _add_session_inputs(
        _build_labelled_candidates(lists.filter(F.col("target_index").isNotNull()))
    )
    enriched = candidates.attach_item_features(cands, _build_item_inputs(metadata))
    return enriched.select(
        *event_key(log), *extra_cols, "clicked_item", "label", *POINT_IN_TIME_INPUTS
    )


def encode_catalogue_items(cands: DataFrame, metadata: DataFrame) -> DataFrame:
    """Add log-independent item codes for ``CODED_POINT_IN_TIME_INPUTS``. Items without metadata get null."""
    codes = lookup_table(
        add_catalogue_codes(metadata.select("item_id")).select("item_id", "item_code")
    )
    for id_col, code_col in _ITEM_CODE_COLUMNS.items():
        cands = cands.join(codes.toDF(id_col, code_col), id_col, "left")
    return cands


def _assign_test_splits(lists: DataFrame) -> DataFrame:
    has_target = F.col("target_index").isNotNull()
    test = lists.filter(F.col(IS_TEST) & (has_target | F.col("reference").isNull()))
    return test.withColumn(
        "side", F.when(has_target, "labelled_test").otherwise("test")
    )


def _assign_splits(lists: DataFrame, validation_lists: int) -> DataFrame:
    """Keep lists that contain their clicked item or are masked in the test log, and add their split as ``side``."""
    non_test_lists = lists.filter(~F.col(IS_TEST)) if log_key(lists) else lists
    train = validation_split(
        non_test_lists.filter(F.col("target_index").isNotNull()), validation_lists
    ).drop("is_last")
    return train.unionByName(_assign_test_splits(lists)) if log_key(lists) else train


def _fit_price_encodings(log: DataFrame) -> DataFrame:
    bins = materialize(
        compute_quantile_bins(explode_prices(log, "city"), "city", "price")
    )
    ranks = add_gauss_rank(bins.select("price").distinct(), "price", "price_order")
    return bins.join(ranks.select("price", "rg_price"), "price")


class _FeatureTables(NamedTuple):
    """Intermediate tables joined to build the ranker's feature table. All except ``contexts`` are materialized.

    ``contexts`` holds the list-level lookup results, keyed by ``LIST_NO``. Each lookup may require a shuffle, so the
    other list columns are excluded from it.
    """

    lists: DataFrame
    contexts: DataFrame
    prices: DataFrame
    items: DataFrame


def _make_materializers(
    *builders: Callable[[], DataFrame]
) -> list[Callable[[], DataFrame]]:
    return [lambda build=build: materialize(build()) for build in builders]


def _build_session_log(log: DataFrame) -> SessionLog:
    return SessionLog(log, "impressions", "prices", "city", "platform", "device")


def _build_session_lists(log_sessions: SessionLog) -> DataFrame:
    return logs.add_category_crosses(
        logs.split_location(log_sessions.map(_build_list_features))
    )


def _build_lists_with_history(log_sessions: SessionLog) -> DataFrame:
    histories = log_sessions.map(history.session_item_history)
    return materialize(
        candidates.attach_event_features(_build_session_lists(log_sessions), histories)
    )


def _encode_contexts(
    contexts: DataFrame, dictionary: DataFrame, encoded_items: DataFrame
) -> DataFrame:
    """Dictionary-encode the categorical columns and add the code of the last clicked item."""
    item_lookup = broadcast_if_small(encoded_items)
    last_click_codes = item_lookup.selectExpr(
        "item_id AS last_click_item", "item_code AS last_click_item_code"
    )
    return dictionary_encode(contexts, dictionary, _CATEGORY_FIELDS).join(
        last_click_codes, "last_click_item", "left"
    )


def _fit_feature_tables(
    log: DataFrame, log_sessions: SessionLog, metadata: DataFrame, validation_lists: int
) -> tuple[_FeatureTables, DataFrame, DataFrame]:
    """Return the feature tables, the category dictionary and the ranked time gaps of all events.

    The ``contexts`` table is materialized and does not include history features yet.
    """

    def build_item_features() -> DataFrame:
        encoded_items = items.compute_item_engagement(log).join(
            build_item_dictionary(log), "item_id"
        )
        return encoded_items.join(_build_item_inputs(metadata), "item_id", "left")

    def build_lists_and_splits() -> tuple[DataFrame, DataFrame]:
        lists = candidates.materialize_numbered_lists(
            _build_session_lists(log_sessions)
        )
        pruned = lists.select(
            LIST_NO, *event_key(lists), *_ENCODED_COLUMNS, "reference", "target_index"
        )
        return lists, _assign_splits(pruned, validation_lists).drop(
            "reference", "target_index"
        )

    is_clickout = is_action(CLICKOUT).alias("is_clickout")
    lookup_builders = _make_materializers(
        lambda: rank_time_gaps(log_sessions.map(sessions.time_gaps), is_clickout).drop(
            "gap_order"
        ),
        lambda: _fit_price_encodings(log),
        lambda: build_category_dictionary(logs.add_derived_categories(log)),
        build_item_features,
    )
    (lists, splits), gaps, prices, dictionary, item_features = run_concurrently(
        log.sparkSession, [build_lists_and_splits, *lookup_builders]
    )
    list_gaps = gaps.filter("is_clickout").drop("is_clickout", "time_diff")
    contexts = _encode_contexts(
        candidates.attach_event_features(splits, list_gaps), dictionary, item_features
    )
    return (
        _FeatureTables(lists, materialize(contexts), prices, item_features),
        dictionary,
        gaps,
    )


def _fit_training_means(
    parts: _FeatureTables, dictionary: DataFrame, validation_lists: int
) -> DataFrame:
    """Compute the ``train`` split's ``mean_table``, keyed by encoded categories, without shuffling candidates or lists.

    Labels are counted per item before the join with star ratings, and each list's time gap is weighted by its number
    of candidates.
    """
    labelled_lists = parts.lists.filter(F.col("target_index").isNotNull())
    non_test_lists = (
        labelled_lists.filter(~F.col(IS_TEST))
        if log_key(parts.lists)
        else labelled_lists
    )
    validation_ids = parts.contexts.filter(F.col("side") == "validation").select(
        LIST_NO
    )
    # The default cap keeps the validation ids small enough to broadcast, regardless of the log's size.
    validation_ids = (
        F.broadcast(validation_ids)
        if validation_lists <= MAX_VALIDATION_LISTS
        else lookup_table(validation_ids)
    )
    # A list with a null city has no price bins and therefore produces no candidates.
    train = non_test_lists.filter(F.col("city").isNotNull()).join(
        validation_ids, LIST_NO, "left_anti"
    )
    cands = _build_labelled_candidates(train)
    stars = (
        cands.groupBy("item_id", "label")
        .count()
        .join(parts.items.select("item_id", "star"), "item_id")
    )
    gaps = train.select(LIST_NO, "city", "list_len").join(
        parts.contexts.select(LIST_NO, "rg_time_diff"), LIST_NO
    )

    mean_specs = dict(TRAINING_MEANS)
    star_spec, gap_spec = (
        {name: mean_specs.pop(name)} for name in ("star_label_avg", "city_td_avg")
    )
    fit_args = (
        (cands, mean_specs),
        (stars, star_spec, "count"),
        (gaps, gap_spec, "list_len"),
    )
    other_means, star_means, gap_means = run_concurrently(
        train.sparkSession, [partial(mean_table, *args) for args in fit_args]
    )
    fitted_means = union_by_name(
        [other_means.join(gap_means, "city", "left"), star_means]
    )
    return materialize(
        dictionary_encode(
            fitted_means,
            dictionary,
            [name for name in fitted_means.columns if name in _CATEGORY_FIELDS],
        )
    )


def _look_up_feature_tables(
    state: FeatureState, log: DataFrame, metadata: DataFrame
) -> _FeatureTables:
    """Build the feature tables for a new log by looking up its values in the fitted state."""

    def build_lists() -> DataFrame:
        # A constant column in the session key would make Spark reshuffle the sessions for each operator.
        log_sessions = _build_session_log(log.drop(IS_TEST))
        with log_sessions.shuffled_once():
            test_lists = _build_lists_with_history(log_sessions).withColumn(
                IS_TEST, F.lit(True)
            )
        return candidates.materialize_numbered_lists(
            state.with_gap_ranks(_assign_test_splits(test_lists))
        )

    log_items = state.with_items(
        extract_item_mentions(log).select("item_id").distinct()
    )
    earlier_clicks = state.clicks.join(
        log.select("user_id").distinct(), "user_id", "left_semi"
    )
    lookup_builders = _make_materializers(
        lambda: state.price_scales(explode_prices(log, "city")),
        lambda: log_items.join(_build_item_inputs(metadata), "item_id", "left"),
        lambda: history.build_user_item_history(
            union_by_name([materialize(earlier_clicks), log])
        ),
    )
    lists, prices, item_features, user_history = run_concurrently(
        log.sparkSession, [build_lists, *lookup_builders]
    )
    key_cols = event_key(lists)
    contexts = candidates.attach_event_features(
        lists.select(LIST_NO, *key_cols, *_ENCODED_COLUMNS), user_history
    ).drop(*key_cols)
    return _FeatureTables(
        lists,
        _encode_contexts(contexts, state.dictionary, item_features),
        prices,
        item_features,
    )


def _slots(parts: _FeatureTables, item_features: DataFrame) -> DataFrame:
    """Collect each list's item and price features into a ``slots`` array and compute its engagement statistics."""
    fields = [
        "impression_index",
        "price_rank",
        "label",
        *item_features.columns,
        *parts.prices.drop("city").columns,
    ]
    cands = (
        _build_labelled_candidates(
            parts.lists.select(
                LIST_NO, "city", "item_list", "price_list", "clicked_item"
            )
        )
        .join(broadcast_if_small(parts.prices), ["city", "price"])
        .join(item_features, "item_id")
        .select(LIST_NO, *fields)
    )
    statistics = [
        expr.alias(name) for name, expr in items.engagement_statistics().items()
    ]
    return candidates.aggregate_by_list(
        parts.lists,
        cands,
        F.collect_list(F.struct(*fields)).alias("slots"),
        *statistics,
    )


def _join_feature_tables(parts: _FeatureTables) -> DataFrame:
    """Join the feature tables into one row per list, with encoded categories and items, user history and ``slots``."""
    lists = _slots(parts, broadcast_if_small(parts.items)).join(
        parts.lists.drop(*_ENCODED_COLUMNS).hint("merge"), LIST_NO
    )
    lists = lists.join(parts.contexts.hint("merge"), LIST_NO).drop(LIST_NO)
    last_click_code = F.when(F.col("last_click_item") == NO_ITEM, NO_ITEM).otherwise(
        F.col("last_click_item_code")
    )
    return lists.withColumns(
        {
            "last_click_item_code": last_click_code,
            "number_of_impressions": F.col("list_len"),
        }
    )


def _fit_list_features(
    log: DataFrame, metadata: DataFrame, validation_lists: int, store: bool
) -> tuple[DataFrame, FeatureState]:
    """Return the log's lists, as joined by ``_join_feature_tables``, and the fitted feature state.

    The state does not depend on the joined lists. They are materialized if ``store`` is set, and lazy otherwise.
    """
    log_sessions = _build_session_log(log)

    def build_joined_lists() -> DataFrame:
        builders = [
            lambda: add_row_index(
                gaps.select(*event_key(gaps)), [*log_key(gaps), *LOG_ORDER], "id"
            )[0],
            lambda: log_sessions.map(history.session_item_history),
            lambda: history.build_user_item_history(log),
        ]
        contexts = reduce(
            candidates.attach_event_features,
            run_concurrently(log.sparkSession, builders),
            parts.contexts,
        )
        lists = _join_feature_tables(
            parts._replace(contexts=contexts.drop(*event_key(log)))
        )
        return materialize(lists) if store else lists

    with log_sessions.shuffled_once():
        parts, dictionary, gaps = _fit_feature_tables(
            log, log_sessions, metadata, validation_lists
        )
        compute_means = partial(
            _fit_training_means, parts, dictionary, validation_lists
        )
        lists, means = run_concurrently(
            log.sparkSession, [build_joined_lists, compute_means]
        )
    gap_bounds = (
        gaps.dropna()
        .groupBy("time_diff")
        .agg(F.array(F.min("rg_time_diff"), F.max("rg_time_diff")).alias("ends"))
    )
    return lists, FeatureState(
        dictionary=dictionary,
        items=parts.items.select("item_id", "item_code", *ITEM_COUNTS),
        prices=parts.prices,
        gaps=gap_bounds.select(
            "time_diff", F.explode(F.array_distinct("ends")).alias("rg_time_diff")
        ),
        means=means,
        clicks=logs.deduplicate_events(
            logs.filter_clickouts(log, [*event_key(log), "action_type", "reference"])
        ),
    )


def _expand_to_candidates(
    lists: DataFrame, state: FeatureState, affinity: DataFrame | None, *extra_cols: str
) -> DataFrame:
    """Explode the output of ``_join_feature_tables`` into candidates. Exploding last avoids shuffling wide rows."""
    means = split_means_by_key(state.means, TRAINING_MEANS)
    list_level_means = {
        key: table for key, table in means.items() if key in lists.columns
    }
    cands = mean_encode(lists, list_level_means).select("*", F.inline("slots"))
    cands = mean_encode(
        cands,
        {key: table for key, table in means.items() if key not in list_level_means},
    )
    if affinity is None:
        cands = cands.withColumns({name: F.lit(0.0) for name in AFFINITY})
    else:
        cands = cands.join(
            affinity.drop("item_id"), [*event_key(lists), "impression_index"]
        )

    features = history.add_user_click_history(_add_session_inputs(cands))
    non_feature_cols = (
        "side",
        *EVENT_KEY,
        *extra_cols,
        *_ITEM_CODE_COLUMNS,
        "clicked_item",
        "label",
        *candidates.CLICKED_ITEM_CONTEXT,
    )
    return features.select(*non_feature_cols, *RANKER_INPUTS)


def build_candidate_features(
    train: DataFrame,
    test: DataFrame,
    metadata: DataFrame,
    validation_lists: int = MAX_VALIDATION_LISTS,
    with_affinity: bool = False,
) -> DataFrame:
    """Build the boosted ranker's table: ``side``, event key, ``id``, item ids, ``label``, click context, 84 features.

    ``side`` is the split: ``train`` or ``validation`` for the training log, and ``test`` (masked) or
    ``labelled_test`` for the test log. Clickouts on an item outside their impression list are dropped first. Target
    encodings are fitted on the ``train`` split only. The four co-occurrence features are 0 unless ``with_affinity``
    is set, because their cost is quadratic in session length.
    """
    log = logs.drop_invalid_clickouts(
        logs.union_with_test_flag(train, test), as_text=False
    )
    affinity = cooccurrence_affinity(log) if with_affinity else None
    return _expand_to_candidates(
        *_fit_list_features(log, metadata, validation_lists, store=True), affinity, "id"
    )


def fit_features(
    train: DataFrame, metadata: DataFrame, validation_lists: int = MAX_VALIDATION_LISTS
) -> tuple[DataFrame, FeatureState]:
    """Like ``build_candidate_features`` for a training log alone; also return the fitted state for ``apply_features``.

    The candidates are lazy and their joins rerun on every action, so materialize them before reusing them.
    """
    log = logs.drop_invalid_clickouts(train.drop(IS_TEST), as_text=False)
    lists, state = _fit_list_features(log, metadata, validation_lists, store=False)
    state = state._replace(clicks=state.clicks.select(F.lit(False).alias(IS_TEST), "*"))
    return _expand_to_candidates(lists, state, None, "id"), state


def apply_features(
    state: FeatureState, log: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Build the ``test`` and ``labelled_test`` splits of a later log, with ``price_bin`` instead of ``id``.

    Nothing is refitted: codes, counts, means, ranks and bins all come from ``state``. Other rows of the log therefore
    affect a list only if they are earlier events of the same session or user.
    """
    log = logs.drop_invalid_clickouts(
        log.withColumn(IS_TEST, F.lit(True)), as_text=False
    )
    return _expand_to_candidates(
        materialize(
            _join_feature_tables(_look_up_feature_tables(state, log, metadata))
        ),
        state,
        None,
        "price_bin",
    )
