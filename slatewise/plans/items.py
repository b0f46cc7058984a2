"""Jobs that build feature tables and statistics for items and their properties."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatewise.operators import cooccurrence, items, properties
from slatewise.operators.flags import Levels
from slatewise.operators.frames import (
    merge_counts,
    repartition_for_parallelism,
    union_by_name,
)
from slatewise.operators.logs import union_with_test_flag
from slatewise.schemas import EVENT_KEY
from slatewise.sources.batches import BatchedTable, batch_number
from slatewise.sources.delimited import read_items
from slatewise.sources.folders import (
    child,
    discard_scratch,
    qualify_path,
    materialize,
    resolve_output_folder,
)
from slatewise.sources.sinks import read_vocabulary, write_vocabulary, write_table
from slatewise.sources.tables import find_table_path, read_table, read_tables

# A property needs more than this many clicks for its click rate to be considered reliable.
MIN_SUPPORT_CLICKS = 20_000


def property_vocabulary(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Every property with its number of items; the names go to ``properties.json`` and are read back from there."""
    path = child(resolve_output_folder(spark, output), "properties.json")
    vocabulary_df = materialize(
        properties.build_property_vocabulary(read_table(spark, data, "item_metadata"))
    )
    write_vocabulary(vocabulary_df, "property", path)
    return read_vocabulary(spark, "property", path).join(vocabulary_df, "property")


def _build_property_flags(
    metadata: DataFrame, output_dir: str
) -> tuple[Levels, DataFrame]:
    """Write the column-to-property mapping, and return the property levels and each item's flags."""
    levels = properties.get_property_levels(metadata)
    write_table(levels.legend(), child(output_dir, "property_columns.csv"))
    flags_df = properties.add_property_counts(
        properties.property_flags(metadata, levels)
    )
    return levels, flags_df.select("item_id", "flags", "sum_of_properties")


def property_flag_table(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Multi-hot encode each item's properties as 0/1 flags and add their sum.

    Writes ``property_flags.parquet`` with one column per property; if there are many, the remaining column groups go
    to ``property_flags_<group>.parquet``. ``property_columns.csv`` maps each column to its property and group.
    """
    metadata_df = read_table(spark, data, "item_metadata")
    output_dir = resolve_output_folder(spark, output)
    with discard_scratch(spark):
        levels, flags_df = _build_property_flags(metadata_df, output_dir)
        return levels.write_wide(
            flags_df, "item_id", "flags", child(output_dir, "property_flags.parquet")
        )


def item_feature_table(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Compute clicks, impressions, click-through rate and property count for each item with impressions.

    Writes these and the property flags, grouped as in ``property_flag_table``, to ``item_features.parquet``, and the
    column-to-property mapping to ``property_columns.csv``. Use ``read_items`` to load selected feature columns.
    """
    log_df, metadata_df = read_tables(spark, data, "train_log", "item_metadata")
    output_dir = resolve_output_folder(spark, output)
    path = child(output_dir, "item_features.parquet")
    with discard_scratch(spark):
        levels, flags_df = _build_property_flags(metadata_df, output_dir)
        features_df = items.compute_item_ctr(log_df).join(flags_df, "item_id", "left")
        levels.write_wide(
            repartition_for_parallelism(features_df, "item_id"),
            "item_id",
            "flags",
            path,
        )
    return read_items(spark, path, features_df.drop("flags").columns)


def item_quality(spark: SparkSession, data: str) -> DataFrame:
    """Compute star class, rating and amenity features for items that have metadata and appear in either log."""
    metadata_df, train_df, test_df = read_tables(
        spark, data, "item_metadata", "train_log", "test_log"
    )
    observed_df = items.filter_observed_items(
        metadata_df, union_with_test_flag(train_df, test_df)
    )
    quality_df = properties.add_ordinal_quality(
        properties.add_item_quality(properties.add_property_counts(observed_df))
    )
    quality_cols = ("rating_level", "rating", "star", "stars")
    return quality_df.select(
        "item_id", "num_properties", *quality_cols, *properties.AMENITY_TAGS
    )


def clickouts_with_property_count(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Join training clicks to the clicked item's property count; write ``clicks_with_property_count.csv``."""
    log_df, metadata_df = read_tables(spark, data, "train_log", "item_metadata")
    counts_df = properties.add_property_counts(metadata_df).select(
        "item_id", F.col("sum_of_properties").alias("properties_sum")
    )
    path = child(resolve_output_folder(spark, output), "clicks_with_property_count.csv")
    return write_table(items.attach_clicked_item(log_df, counts_df), path).select(
        *EVENT_KEY, "item_id", "properties_sum"
    )


def clickouts_with_item_properties(spark: SparkSession, data: str) -> DataFrame:
    """Join training clicks to the clicked item's property flags, dropping clicks on items without metadata."""
    log_df, metadata_df = read_tables(spark, data, "train_log", "item_metadata")
    flags_df = properties.property_flags(
        metadata_df, properties.get_property_levels(metadata_df)
    ).select("item_id", "flags")
    clicks_df = items.attach_clicked_item(log_df, flags_df, unknown="drop")
    return clicks_df.select(
        *EVENT_KEY, "platform", "city", "device", "item_id", "flags"
    )


def property_click_rates(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    batch: str | None = None,
    withdraw: bool = False,
) -> DataFrame:
    """Incrementally compute the click-through rate of items with each property.

    Each run stores its log's counts as one batch in ``property_counts``; the rates cover all stored batches.
    A batch may contain any rows, including late-arriving ones, and is identified by ``batch`` or, by default, its log
    path. Rerunning a batch overwrites its counts, but only once the new ones are complete. ``withdraw`` removes the
    batch from the rates.
    """
    log_df, metadata_df = read_tables(spark, data, "train_log", "item_metadata")
    counts_df = properties.property_counts(log_df, metadata_df)
    counts_table = BatchedTable(
        spark,
        child(resolve_output_folder(spark, output), "property_counts"),
        counts_df.schema,
    )
    batch_id = batch_number(
        batch or qualify_path(spark, find_table_path(spark, data, "train_log"))
    )
    counts_table.write(counts_df.limit(0) if withdraw else counts_df, batch_id)
    return properties.compute_property_click_rates(
        merge_counts([counts_table.read()], ["property"]), metadata_df
    )


def top_properties(
    spark: SparkSession, data: str, min_clicks: int = MIN_SUPPORT_CLICKS
) -> DataFrame:
    """List the top properties by click rate, by click rate with minimum support ``min_clicks``, and by click count."""
    rates_df = materialize(
        properties.property_click_rates(
            *read_tables(spark, data, "train_log", "item_metadata")
        )
    )
    rankings = {
        "ratio": properties.get_top_properties(rates_df, "clicked_to_all_ratio", 10),
        "supported_ratio": properties.get_top_properties(
            rates_df, "clicked_to_all_ratio", 20, min_clicks
        ),
        "clicks": properties.get_top_properties(rates_df, "clicked_occurrences", 20),
    }
    report_df = union_by_name(
        top_df.withColumn("ranking", F.lit(name)) for name, top_df in rankings.items()
    )
    return report_df.select(
        "ranking", "place", "property", "clicked_occurrences", "clicked_to_all_ratio"
    )


def item_coverage(spark: SparkSession, data: str) -> DataFrame:
    """List every item shown or referenced in the logs and flag those missing from the metadata."""
    train_df, test_df, metadata_df = read_tables(
        spark, data, "train_log", "test_log", "item_metadata"
    )
    return items.flag_missing_items(
        union_with_test_flag(train_df, test_df), metadata_df
    )


def item_engagement(spark: SparkSession, data: str) -> DataFrame:
    """Count each item's impressions and the sessions with image, deal or any other interactions with it."""
    return items.compute_item_engagement(
        union_with_test_flag(*read_tables(spark, data, "train_log", "test_log"))
    )


def item_cooccurrence(spark: SparkSession, data: str) -> DataFrame:
    """Build the co-occurrence graph of items viewed in the same session, across both logs."""
    return cooccurrence.item_cooccurrence(
        union_by_name(read_tables(spark, data, "train_log", "test_log"))
    )
