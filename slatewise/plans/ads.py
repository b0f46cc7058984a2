"""Jobs that prepare the categorical columns of the ad click log for modelling."""

from pyspark.sql import DataFrame, SparkSession

from slatewise.operators import profiles
from slatewise.operators.encoders import build_one_hot_schema
from slatewise.sources.folders import child, materialize, resolve_output_folder
from slatewise.sources.sinks import write_vocabulary
from slatewise.sources.tables import read_table

# Plain columns are passed to the model unchanged; category columns are one-hot encoded.
PLAIN_COLUMNS = (
    "sale",
    "sales_amount_in_euro",
    "time_delay_for_conversion",
    "click_timestamp",
    "nb_clicks_1week",
)
CATEGORY_COLUMNS = (
    "product_age_group",
    "device_type",
    "product_gender",
    *[f"product_category_{level}" for level in range(1, 8)],
    "product_country",
    "partner_id",
)


def ad_one_hot_columns(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """The column names that a one-hot encoding of the ad log needs; write them in order to ``ad_columns.txt``."""
    log_df = read_table(spark, data, "ad_click_log")
    column_names_df = materialize(
        build_one_hot_schema(log_df, CATEGORY_COLUMNS, PLAIN_COLUMNS, "click_timestamp")
    )
    write_vocabulary(
        column_names_df,
        "column_name",
        child(resolve_output_folder(spark, output), "ad_columns.txt"),
        "text",
        ["line_no"],
    )
    return column_names_df


def audit_negative_codes(spark: SparkSession, data: str) -> DataFrame:
    """Report negative codes, nulls and cardinality for each categorical column of the ad log."""
    return profiles.audit_negative_codes(
        read_table(spark, data, "ad_click_log"), CATEGORY_COLUMNS
    )
