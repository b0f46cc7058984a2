"""Jobs that turn log columns into model inputs using dictionary, one-hot and target encoding, and feature scaling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from slatewise.functions.events import source
from slatewise.operators import encoders, features, scaling, slates
from slatewise.operators.candidates import (
    explode_candidates,
    explode_with_item_features,
    materialize_pruned_lists,
    add_price_deviation,
    price_rank,
    get_priced_lists,
    get_impression_lists,
    build_training_candidates,
)
from slatewise.operators.flags import one_hot
from slatewise.operators.frames import value_distribution
from slatewise.operators.logs import (
    filter_clickouts,
    deduplicate_events,
    get_prediction_targets,
    split_location,
    union_with_test_flag,
    add_derived_categories,
)
from slatewise.operators.profiles import explode_prices
from slatewise.operators.properties import add_item_quality
from slatewise.operators.sessions import SessionLog, time_gaps
from slatewise.schemas import CANDIDATE_KEY, IS_TEST, EVENT_KEY
from slatewise.sources.batches import BatchedTable
from slatewise.sources.folders import child, materialize, resolve_output_folder
from slatewise.sources.sinks import write_parquet
from slatewise.sources.tables import read_table, read_tables

ITEM_DICTIONARY_SCHEMA = StructType(
    [
        StructField("item_id", LongType()),
        StructField("code", LongType()),
        StructField("added_from", StringType()),
    ]
)


def _read_combined_logs(spark: SparkSession, data: str) -> DataFrame:
    return union_with_test_flag(*read_tables(spark, data, "train_log", "test_log"))


def first_seen_dictionaries(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Dictionary-encode the logs' seven categorical columns in order of first appearance and count rows per value.

    Writes ``dictionaries.parquet`` and ``encoded_logs.parquet``. Counts are computed on the encoded logs, then
    joined to the dictionary to recover the original values.
    """
    log_df = add_derived_categories(_read_combined_logs(spark, data))
    output_dir = resolve_output_folder(spark, output)
    dictionary_df = write_parquet(
        features.build_category_dictionary(log_df),
        child(output_dir, "dictionaries.parquet"),
    )
    categories_df = log_df.select(source(), *EVENT_KEY, *features.CATEGORIES)
    encoded_df = encoders.dictionary_encode(
        categories_df, dictionary_df, features.CATEGORIES
    )
    saved_df = write_parquet(encoded_df, child(output_dir, "encoded_logs.parquet"))
    counts_df = value_distribution(saved_df, features.CATEGORIES).toDF(
        "field", "code", "n_rows"
    )
    return counts_df.join(dictionary_df, ["field", "code"]).select(
        "field", "value", "code", "n_rows"
    )


def extend_item_dictionary(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Append new items from the training log, then the test log, to ``item_dictionary``; existing codes never change."""
    dictionary_table = BatchedTable(
        spark,
        child(resolve_output_folder(spark, output), "item_dictionary"),
        ITEM_DICTIONARY_SCHEMA,
    )
    for split in ("train", "test"):
        mentions_df = encoders.extract_item_mentions(
            read_table(spark, data, f"{split}_log")
        )
        new_entries_df = materialize(
            encoders.get_new_dictionary_entries(
                dictionary_table.read(), mentions_df, "item_id", "place"
            )
        )
        if not new_entries_df.isEmpty():
            dictionary_table.append(
                new_entries_df.withColumn("added_from", F.lit(split))
            )
    return dictionary_table.read()


def sorted_label_codes(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Label-encode platforms, devices and items in sorted order; all slots and the clicked item share one vocabulary.

    Writes the dictionary to ``label_codes.parquet`` and the encoded impression lists to ``encoded_slates.parquet``.
    """
    log_df = read_table(spark, data, "train_log")
    output_dir = resolve_output_folder(spark, output)
    lists_df = materialize(
        get_impression_lists(log_df).select(
            *EVENT_KEY, "platform", "device", "clicked_item", "item_list"
        )
    )
    dictionary_df = write_parquet(
        slates.slate_dictionary(lists_df), child(output_dir, "label_codes.parquet")
    )
    write_parquet(
        slates.encode_slates(lists_df, dictionary_df),
        child(output_dir, "encoded_slates.parquet"),
    )
    return dictionary_df


def one_hot_context(
    spark: SparkSession, data: str, as_columns: bool = False, as_vectors: bool = False
) -> DataFrame:
    """One-hot encode the platform and device of all clickouts, fitting the levels on the training log only.

    For model input, ``as_columns`` adds a numeric 0/1 column per level and ``as_vectors`` adds a sparse vector per field.
    """
    clickouts_df = filter_clickouts(
        _read_combined_logs(spark, data), [IS_TEST, *EVENT_KEY, "platform", "device"]
    )
    encoded_df = one_hot(
        clickouts_df.filter(~F.col(IS_TEST)),
        deduplicate_events(clickouts_df),
        ["platform", "device"],
        as_columns,
    )
    drop_cols = [] if as_vectors else ["platform_vector", "device_vector"]
    return encoded_df.select(
        source(),
        *EVENT_KEY,
        *encoded_df.drop(*clickouts_df.columns, *drop_cols).columns,
    )


def target_mean_encoding(spark: SparkSession, data: str) -> DataFrame:
    """Target-encode masked test candidates with each category's click rate and mean price from the training log."""
    train_df, test_df, metadata_df = read_tables(
        spark, data, "train_log", "test_log", "item_metadata"
    )
    stars_df = materialize(add_item_quality(metadata_df).select("item_id", "star"))
    train_candidates_df = build_training_candidates(
        split_location(train_df), stars_df, ["platform", "device", "country"]
    )
    mean_specs = features.LABEL_MEANS | features.PRICE_MEANS
    list_lookups = encoders.fit_means(train_candidates_df, mean_specs)
    # Broadcast the lookups with at most one row per slot or star class. The rest are joined before the lists are exploded.
    candidate_lookups = {
        key: F.broadcast(list_lookups.pop(key))
        for key in ("price_rank", "impression_index", "star")
    }
    targets_df = encoders.mean_encode(
        get_priced_lists(split_location(get_prediction_targets(test_df))), list_lookups
    )
    targets_df = materialize_pruned_lists(
        targets_df,
        *[name for name, (key, _) in mean_specs.items() if key in list_lookups],
    )
    encoded_df = encoders.mean_encode(
        price_rank(explode_with_item_features(targets_df, stars_df)), candidate_lookups
    )
    return encoded_df.select(*CANDIDATE_KEY, "item_id", *mean_specs)


def gauss_rank_prices(spark: SparkSession, data: str) -> DataFrame:
    """Apply Gauss rank normalisation to the distinct impression prices in both logs."""
    return scaling.add_gauss_rank(
        explode_prices(_read_combined_logs(spark, data)).distinct(),
        "price",
        "price_order",
    )


def gauss_rank_time_gaps(spark: SparkSession, data: str) -> DataFrame:
    """Apply Gauss rank normalisation to each event's time gap, ranking across all events in both logs."""
    ranked_df = features.rank_time_gaps(
        SessionLog(_read_combined_logs(spark, data)).map(time_gaps)
    )
    return ranked_df.select(
        source(), *EVENT_KEY, "time_diff", "gap_order", "rg_time_diff"
    )


def city_price_bins(spark: SparkSession, data: str, bins: int = 40) -> DataFrame:
    """Split each city's distinct prices into quantile bins and assign a code to each (city, bin) pair."""
    return scaling.compute_quantile_bins(
        explode_prices(_read_combined_logs(spark, data), "city"), "city", "price", bins
    )


def scaled_candidate_features(spark: SparkSession, data: str) -> DataFrame:
    """Standardise each candidate's four price features using training log statistics, then L2-normalise them."""
    feature_cols = ("price", "list_length", "mean_price", "price_distance")
    candidates_df = add_price_deviation(
        explode_candidates(get_priced_lists(_read_combined_logs(spark, data)))
    ).withColumnsRenamed(
        {
            "number_of_impressions": "list_length",
            "mean_price_difference": "price_distance",
        }
    )
    z_score_cols = [f"z_{name}" for name in feature_cols]
    normalized_cols = [f"unit_{name}" for name in feature_cols]
    scaled_df = scaling.standardize(
        candidates_df.filter(~F.col(IS_TEST)), candidates_df, feature_cols, prefix="z_"
    )
    return scaling.l2_normalize(scaled_df, z_score_cols, normalized_cols).select(
        source(), *CANDIDATE_KEY, *z_score_cols, *normalized_cols
    )
