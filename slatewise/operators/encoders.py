"""Categorical encoders. Fitted encodings are DataFrames, so they support any cardinality.

A *dictionary* has the columns ``field``, ``value`` (string) and ``code``, and can encode multiple fields.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slatewise.functions import events
from slatewise.operators.frames import (
    create_literal_df,
    join_lookup,
    prepare_lookup_tables,
    union_by_name,
)
from slatewise.operators.groups import add_group_row_index
from slatewise.operators.ordering import add_row_index
from slatewise.operators.slices import SLICE_COLUMN, Slices
from slatewise.schemas import LIST_WIDTH, LOG_ORDER
from slatewise.sources.folders import materialize

HASH_BUCKETS = 10_000


def _assign_codes_per_field(values: DataFrame, order_by: Sequence[str]) -> DataFrame:
    return add_group_row_index(materialize(values), ["field"], order_by, "code")


def build_first_seen_dictionary(
    df: DataFrame, fields: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Build a dictionary with 0-based codes for each string field, by first occurrence in ``order_by`` order."""
    # Aggregate to distinct combinations first to avoid unpivoting every input row.
    combinations = df.groupBy(*fields).agg(F.min(F.struct(*order_by)).alias("first"))
    unpivoted = combinations.unpivot("first", list(fields), "field", "value").filter(
        F.col("value").isNotNull()
    )
    values = unpivoted.groupBy("field", "value").agg(F.min("first").alias("first"))
    return _assign_codes_per_field(values, ["first", "value"]).drop("first")


def build_sorted_dictionary(values: DataFrame) -> DataFrame:
    """Build a dictionary from (field, value) rows, with 0-based codes for each field in code point order."""
    return _assign_codes_per_field(
        values.select("field", "value").dropna().distinct(), ["value"]
    )


def _apply_dictionary(
    df: DataFrame,
    dictionary: DataFrame,
    fields: Mapping[str, str],
    source_col: str,
    target_col: str,
) -> DataFrame:
    columns = df.columns
    entries_by_field = {
        field: dictionary.filter(F.col("field") == field).select(source_col, target_col)
        for field in fields.values()
    }
    lookups = prepare_lookup_tables(dictionary, entries_by_field)
    for column, field in fields.items():
        entries = lookups[field].toDF("_from", column)
        keyed = df.withColumn(
            "_from", F.col(column).cast(dictionary.schema[source_col].dataType)
        ).drop(column)
        df = keyed.join(entries, "_from", "left")
    return df.select(*columns)


def _to_field_mapping(fields: Sequence[str] | Mapping[str, str]) -> Mapping[str, str]:
    return fields if isinstance(fields, Mapping) else {field: field for field in fields}


def dictionary_encode(
    df: DataFrame, dictionary: DataFrame, fields: Sequence[str] | Mapping[str, str]
) -> DataFrame:
    """Replace values with their codes from a materialized dictionary; unseen values become null.

    ``fields`` is a list of columns, or a mapping from column to dictionary field if the names differ.
    """
    return _apply_dictionary(df, dictionary, _to_field_mapping(fields), "value", "code")


def dictionary_decode(
    df: DataFrame, dictionary: DataFrame, fields: Sequence[str] | Mapping[str, str]
) -> DataFrame:
    """Replace codes with their values; the inverse of ``dictionary_encode``."""
    return _apply_dictionary(df, dictionary, _to_field_mapping(fields), "code", "value")


def label_encode(
    df: DataFrame, columns: Sequence[str], shared: bool = False
) -> DataFrame:
    """Replace values with their lexicographic rank, per column or, if ``shared``, across all ``columns``."""
    fields = {column: "shared" if shared else column for column in columns}
    entries = [
        F.struct(
            F.lit(field).alias("field"), F.col(column).cast("string").alias("value")
        )
        for column, field in fields.items()
    ]
    dictionary = materialize(
        build_sorted_dictionary(df.select(F.inline(F.array(*entries))))
    )
    return dictionary_encode(df, dictionary, fields)


def add_catalogue_codes(items: DataFrame) -> DataFrame:
    """Add ``item_code``, each distinct item's index by id. Unlike an 18-digit id, it casts to float losslessly."""
    return add_row_index(materialize(items), ["item_id"], "item_code")[0]


def _mentioned_items() -> Column:
    return F.array_append(
        F.coalesce(events.get_impression_ids(), F.array()),
        events.get_referenced_item_id(*events.ITEM_ACTIONS),
    )


def extract_item_mentions(log: DataFrame) -> DataFrame:
    """Return every ``item_id`` occurrence with its sort key ``place``. A row's impressions precede its reference."""
    mentions = log.select(
        *LOG_ORDER, F.posexplode(_mentioned_items()).alias("position", "item_id")
    )
    return mentions.dropna(subset="item_id").select(
        "item_id", F.struct(*LOG_ORDER, "position").alias("place")
    )


def get_new_dictionary_entries(
    existing: DataFrame, df: DataFrame, column: str, order_by: str
) -> DataFrame:
    """Return (column, code) entries for values missing from ``existing``, continuing its codes in first-seen order."""
    first_seen = df.groupBy(column).agg(F.min(order_by).alias(order_by))
    indexed, _ = add_row_index(
        materialize(first_seen.join(existing, column, "left_anti")),
        [order_by, column],
        "code",
    )
    return indexed.select(column, (F.col("code") + existing.count()).alias("code"))


def build_item_dictionary(log: DataFrame) -> DataFrame:
    """Return (item_id, item_code) for every item in the log, with 0-based codes in first-seen order.

    Spark uses a sort aggregate for the minimum of a composite key, but a hash aggregate for the minimum of a number.
    Rows are therefore ranked before they are exploded, which avoids sorting all item occurrences.
    """
    sliced = Slices.of(log, LOG_ORDER, log.count()).assign(
        log.select(*LOG_ORDER, _mentioned_items().alias("items"))
    )
    rank_in_slice = F.dense_rank().over(
        Window.partitionBy(SLICE_COLUMN).orderBy(*LOG_ORDER)
    )
    ranked = sliced.withColumn(
        "rank", F.shiftleft(F.col(SLICE_COLUMN).cast("bigint"), 32) + rank_in_slice
    )
    mentions = ranked.select(
        "rank", F.posexplode_outer("items").alias("position", "item_id")
    ).dropna()
    sort_key = F.col("rank") * (LIST_WIDTH + 1) + F.col("position")
    first_seen = materialize(
        mentions.groupBy("item_id").agg(F.min(sort_key).alias("place"))
    )
    return add_row_index(first_seen, ["place", "item_id"], "item_code")[0].drop("place")


def build_one_hot_schema(
    df: DataFrame, columns: Sequence[str], fixed_cols: Sequence[str], order_by: str
) -> DataFrame:
    """Return a one-hot schema as (line_no, column_name): ``fixed_cols``, then ``<column>_<value>`` in first-seen order.

    Each column's first value is dropped as the baseline category. Null is treated as the string ``nan``.
    """
    string_values = F.array(
        *[F.coalesce(F.col(column).cast("string"), F.lit("nan")) for column in columns]
    )
    exploded = df.select(order_by, F.posexplode(string_values).alias("place", "value"))
    values = materialize(
        exploded.groupBy("place", "value").agg(F.min(order_by).alias("first"))
    )
    baselines = values.groupBy("place").agg(
        F.min(F.struct("first", "value"))["value"].alias("value")
    )
    dummies = join_lookup(
        values, baselines, ["place", "value"], "left_anti"
    ).withColumn(
        "column_name", F.concat_ws("_", F.get(F.lit(list(columns)), "place"), "value")
    )
    indexed, _ = add_row_index(dummies, ["place", "first", "value"], "line_no")
    fixed_rows = [
        {"line_no": line_no, "column_name": name}
        for line_no, name in enumerate(fixed_cols, 1)
    ]
    return union_by_name(
        [
            create_literal_df(
                df.sparkSession, fixed_rows, "line_no: bigint, column_name: string"
            ),
            indexed.select(
                (F.col("line_no") + len(fixed_cols) + 1).alias("line_no"), "column_name"
            ),
        ]
    )


def hash_bucket(
    field: Column, value: Column | str, num_buckets: int = HASH_BUCKETS
) -> Column:
    """Deterministically hash the field name and value into one of ``num_buckets`` buckets."""
    return F.pmod(F.xxhash64(field, value), F.lit(num_buckets)).cast("int")


def add_hash_buckets(
    df: DataFrame, columns: Sequence[str], num_buckets: int = HASH_BUCKETS
) -> DataFrame:
    """Add ``<column>_bucket``, which hashes ids into a bounded range without a dictionary."""
    return df.withColumns(
        {
            f"{column}_bucket": hash_bucket(F.lit(column), column, num_buckets)
            for column in columns
        }
    )


def fit_means(
    train: DataFrame, means: Mapping[str, tuple[str, str]]
) -> dict[str, DataFrame]:
    """Fit a mean encoding for each ``name: (key, value)`` in one pass. Returns one materialized table per key."""
    return split_means_by_key(mean_table(train, means), means)


def mean_table(
    train: DataFrame, means: Mapping[str, tuple[str, str]], weight: str | None = None
) -> DataFrame:
    """Compute all ``means`` in a single materialized table, with one grouping set per key.

    ``weight`` optionally names a frequency weight column: the number of identical rows that each row represents.
    """

    def mean_expr(value_col: str) -> Column:
        if weight is None:
            return F.avg(value_col)
        return F.try_divide(
            F.sum(F.col(value_col) * F.col(weight)),
            F.sum(F.when(F.isnotnull(value_col), F.col(weight))),
        )

    keys = list(dict.fromkeys(key for key, _ in means.values()))
    values = dict.fromkeys(value for _, value in means.values())
    grouped = train.groupingSets([[key] for key in keys], *keys)
    return materialize(
        grouped.agg(*[mean_expr(value).alias(f"_mean_{value}") for value in values])
    )


def split_means_by_key(
    fitted_means: DataFrame, means: Mapping[str, tuple[str, str]]
) -> dict[str, DataFrame]:
    """Split the output of ``mean_table`` into one lookup table per key, for use with ``mean_encode``."""
    tables_by_key = {
        key: fitted_means.filter(F.col(key).isNotNull()).select(
            key,
            *[
                F.col(f"_mean_{value}").alias(name)
                for name, (group_key, value) in means.items()
                if group_key == key
            ],
        )
        for key, _ in means.values()
    }
    return prepare_lookup_tables(fitted_means, tables_by_key)


def mean_encode(df: DataFrame, means_by_key: Mapping[str, DataFrame]) -> DataFrame:
    """Add the training means from ``fit_means``; they are null for a null or unseen key."""
    for key, table in means_by_key.items():
        df = df.join(table, key, "left")
    return df
