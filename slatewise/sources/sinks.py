"""Writers for job outputs. Each output is a directory of part files, written in parallel.

A rerun replaces an output only once the new one is complete; see ``versions``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatewise import schemas
from slatewise.session import apply_default_settings
from slatewise.sources.delimited import CSV_OPTIONS
from slatewise.sources.versions import resolve_published_path, replacing

# A string that never occurs in the data. Using it as ``nullValue`` stops quoted empty fields from being read as null.
_NULL_SENTINEL = "\0null\0"


def write_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table for downstream jobs and read it back."""
    apply_default_settings(rows.sparkSession)
    with replacing(rows.sparkSession, path) as version_path:
        rows.write.partitionBy(*partition_by).parquet(version_path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def write_table(
    rows: DataFrame,
    path: str,
    sep: str = ",",
    encoding: str = "UTF-8",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write delimited text with a header and read it back."""
    options = {
        **CSV_OPTIONS,
        "header": True,
        "sep": sep,
        "encoding": encoding,
        "lineSep": "\n",
    }
    with replacing(rows.sparkSession, path) as version_path:
        rows.write.partitionBy(*partition_by).options(**options).csv(version_path)
    reader = rows.sparkSession.read.options(
        **options, multiLine=True, nullValue=_NULL_SENTINEL
    )
    return reader.csv(path, rows.schema).select(*rows.columns)


def write_submission(ranked_df: DataFrame, path: str) -> DataFrame:
    """Write only the five submission columns as CSV with a header."""
    return write_table(ranked_df.select(*schemas.SUBMISSION_SCHEMA.names), path)


def write_report(report_df: DataFrame, path: str) -> DataFrame:
    """Write a small table, such as model metrics, as a single human-readable CSV file."""
    return write_table(report_df.repartition(1), path)


def write_scores(
    scored_df: DataFrame, path: str, score_col: str = "probability"
) -> DataFrame:
    """Write candidate scores with their original IDs, using the ``model_scores`` schema."""
    return write_parquet(
        scored_df.select(
            *schemas.EVENT_KEY, "item_id", F.col(score_col).alias("score")
        ),
        path,
    )


def write_vocabulary(
    vocabulary_df: DataFrame,
    column: str,
    path: str,
    fmt: str = "json",
    order_by: Sequence[str] | None = None,
) -> None:
    """Write distinct terms one per line, as ``text`` or a ``json`` array, sorted by ``order_by`` or else ``column``.

    Concatenating the part files in name order gives the same document regardless of the partition count.
    """
    entries_df = vocabulary_df.select(
        F.lit(0).alias("section"),
        F.struct(*order_by or [column]).alias("place"),
        column,
    )
    if fmt == "json":
        min_sort_key = entries_df.agg(F.min("place")).scalar()
        json_term = F.regexp_extract(F.to_json(F.array(column)), r"(?s)^\[(.*)\]$", 1)
        terms_df = entries_df.withColumn(
            column,
            F.concat(
                F.when(F.col("place") == min_sort_key, " ").otherwise(","), json_term
            ),
        )
        brackets_df = vocabulary_df.sparkSession.range(1).selectExpr(
            f"stack(2, -1, '[', 1, ']') AS (section, {column})"
        )
        entries_df = terms_df.unionByName(brackets_df, allowMissingColumns=True)
    elif fmt != "text":
        raise ValueError(f"Unknown vocabulary format {fmt!r}; use 'json' or 'text'")
    lines_df = (
        entries_df.repartitionByRange("section", "place")
        .sortWithinPartitions("section", "place")
        .select(column)
    )
    with replacing(vocabulary_df.sparkSession, path) as version_path:
        lines_df.write.text(version_path)


def read_vocabulary(
    spark: SparkSession, column: str, path: str, fmt: str = "json"
) -> DataFrame:
    """Read the terms written by ``write_vocabulary``, one per row."""
    lines_df = spark.read.text(resolve_published_path(spark, path), lineSep="\n")
    if fmt != "json":
        return lines_df.toDF(column)
    json_array = F.expr("concat('[', substr(value, 2), ']')")
    return lines_df.select(
        F.explode(F.from_json(json_array, "array<string>")).alias(column)
    )
