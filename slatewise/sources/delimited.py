"""CSV and TSV readers with explicit schemas."""

from collections.abc import Mapping, Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slatewise import schemas
from slatewise.functions.lists import is_full_match
from slatewise.sources.folders import exists
from slatewise.sources.versions import resolve_published_path

# Quotes are escaped by doubling, so backslashes are literal; leading and trailing whitespace is preserved.
CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Possessive quantifiers keep matching iterative, so long fields cannot overflow the stack.
_CSV_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_OPTIONAL_LOG_FIELDS = ("reference", "current_filters", "impressions", "prices")


def quote_column_name(name: str) -> str:
    """Quote a column name with backticks so that Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"


def read_text_columns(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    encoding: str = "UTF-8",
    multiline: bool = False,
) -> DataFrame:
    """Read a delimited file as string columns named by its header. Empty fields become null."""
    reader = spark.read.options(**CSV_OPTIONS)
    if multiline:
        reader = reader.options(multiLine=True, lineSep="\n")
    return reader.csv(
        resolve_published_path(spark, path), header=True, sep=sep, encoding=encoding
    )


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType,
    sep: str = ",",
    header: bool = True,
    encoding: str = "UTF-8",
    multiline: bool = False,
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a file, or a directory of files with the same layout, into exactly the columns of ``schema``.

    With a header, columns are matched by name (``aliases`` maps alternative names to schema names) and
    extra columns are ignored; otherwise they are matched by position. Malformed numbers become null.
    ``multiline`` allows line breaks in quoted fields, at the cost of reading each file in a single task.
    """
    if not header:
        return spark.read.options(**CSV_OPTIONS).csv(
            path, schema, sep=sep, encoding=encoding, multiLine=multiline
        )
    raw_df = read_text_columns(
        spark, path, sep, encoding, multiline
    ).withColumnsRenamed(dict(aliases or {}))
    missing_cols = [name for name in schema.names if name not in raw_df.columns]
    if missing_cols:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_cols)}")
    return raw_df.select(
        [F.col(field.name).try_cast(field.dataType) for field in schema]
    )


def read_sessions(spark: SparkSession, path: str) -> DataFrame:
    """Read a session log from CSV with a header."""
    return read_delimited(spark, path, schemas.SESSION_LOG_SCHEMA)


def column_group_path(path: str, group_index: int) -> str:
    """Return the path of an additional column group of a wide Parquet table. Groups are numbered from 1."""
    return f"{path.removesuffix('.parquet')}_{group_index}.parquet"


def read_items(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read item metadata from CSV with a header or, if given, ``columns`` from a Parquet item feature table."""
    if columns is None:
        return read_delimited(spark, path, schemas.ITEM_METADATA_SCHEMA)
    items_df = spark.read.parquet(resolve_published_path(spark, path))
    group_paths = (
        resolve_published_path(spark, column_group_path(path, group_index))
        for group_index in count(1)
    )
    while (missing_cols := set(columns) - set(items_df.columns)) and exists(
        spark, group_path := next(group_paths)
    ):
        group_df = spark.read.parquet(group_path)
        if matched_cols := missing_cols & set(group_df.columns):
            items_df = items_df.join(
                group_df.select("item_id", *matched_cols), "item_id"
            )
    return items_df.select(*dict.fromkeys(["item_id", *columns]))


def read_submission(spark: SparkSession, path: str) -> DataFrame:
    """Read a submission from CSV with a header. Item lists remain strings; see ``parse_recommended_ids``."""
    return read_delimited(spark, path, schemas.SUBMISSION_SCHEMA)


def read_ground_truth(spark: SparkSession, path: str) -> DataFrame:
    """Read a holdout's ground-truth clicks from CSV with a header."""
    return read_delimited(spark, path, schemas.GROUND_TRUTH_SCHEMA)


def parse_log_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each CSV ``line_text`` into typed log columns, adding a ``problem`` column that is null for valid lines.

    Spark's CSV parser silently accepts misplaced quotes and signed numbers. Exports need strict validation,
    so each line is matched independently and a malformed line cannot corrupt adjacent records.
    """
    schema = schemas.SESSION_LOG_SCHEMA

    def unquote_field(raw_value):
        unescaped = F.replace(
            raw_value.substr(F.lit(2), F.length(raw_value) - 2), F.lit('""'), F.lit('"')
        )
        return (
            F.when(raw_value.isin("", '""'), None)
            .when(raw_value.startswith('"'), unescaped)
            .otherwise(raw_value)
        )

    def parse_field(position, field):
        value = unquote_field(F.get("_fields", position))
        if field.dataType.typeName() == "string":
            return value
        return F.when(is_full_match(value, "[0-9]++"), value.try_cast(field.dataType))

    terminated_line = F.concat("line_text", F.lit(","))
    fields = F.when(
        is_full_match(terminated_line, f"(?:(?:{_CSV_FIELD_PATTERN}),)++"),
        F.regexp_extract_all(terminated_line, F.lit(f"({_CSV_FIELD_PATTERN}),"), 1),
    )
    error_reason = F.when(F.col("_fields").isNull(), "misplaced quote").when(
        F.size("_fields") != len(schema), "wrong number of fields"
    )
    for name in schema.names:
        if name not in _OPTIONAL_LOG_FIELDS:
            error_reason = error_reason.when(
                F.col(name).isNull(), f"missing or broken {name}"
            )
    return (
        lines_df.withColumn("_fields", fields)
        .withColumns(
            {
                field.name: parse_field(position, field)
                for position, field in enumerate(schema)
            }
        )
        .withColumn("problem", error_reason)
        .drop("_fields")
    )
