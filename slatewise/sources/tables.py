"""Readers for the named input tables of a data directory, each stored as Parquet or delimited text."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from slatewise import schemas
from slatewise.sources.delimited import CSV_OPTIONS, read_delimited, read_text_columns
from slatewise.sources.folders import base_name, child, exists, is_folder
from slatewise.sources.versions import resolve_published_path

# Limits the micro-batch size, and therefore the input of any single task, regardless of the backlog.
MAX_BYTES_PER_BATCH = 8 * 2**30


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and delimited-text format options."""

    schema: StructType
    text_files: tuple[str, ...]
    sep: str = ","
    header: bool = True
    encoding: str = "UTF-8"


TABLES = {
    "train_log": TableSpec(schemas.SESSION_LOG_SCHEMA, ("train.csv",)),
    "test_log": TableSpec(schemas.SESSION_LOG_SCHEMA, ("test.csv",)),
    "log_csv_lines": TableSpec(schemas.LOG_LINES_SCHEMA, ()),
    "item_metadata": TableSpec(schemas.ITEM_METADATA_SCHEMA, ()),
    "platform_zones": TableSpec(schemas.PLATFORM_ZONES_SCHEMA, ()),
    "submissions": TableSpec(schemas.SUBMISSION_FILES_SCHEMA, ()),
    "model_scores": TableSpec(schemas.MODEL_SCORES_SCHEMA, ()),
    "movie_ratings": TableSpec(
        schemas.MOVIE_RATINGS_SCHEMA, ("user_ratedmovies.dat",), sep="\t"
    ),
    "movie_genres": TableSpec(schemas.MOVIE_GENRES, ("movie_genres.dat",), sep="\t"),
    "movie_actors": TableSpec(
        schemas.MOVIE_ACTORS, ("movie_actors.dat",), sep="\t", encoding="ISO-8859-1"
    ),
    "ad_click_log": TableSpec(schemas.AD_CLICK_LOG, (), sep="\t", header=False),
}

# Maps the ID column headers of the public movie rating files to their schema names.
_COLUMN_ALIASES = {"userID": "user_id", "movieID": "movie_id", "actorID": "actor_id"}


def find_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Find a table's path, trying ``<name>.parquet``, then ``<name>.csv`` or ``.tsv``, then its fallback file names."""
    spec = TABLES[name]
    file_names = [
        f"{name}.parquet",
        f"{name}.csv" if spec.sep == "," else f"{name}.tsv",
        *spec.text_files,
    ]
    for file_name in file_names:
        if exists(spark, resolve_published_path(spark, child(data_dir, file_name))):
            return child(data_dir, file_name)
    raise FileNotFoundError(f"{data_dir} holds none of {', '.join(file_names)}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory with its declared schema."""
    spec = TABLES[name]
    path = find_table_path(spark, data_dir, name)
    if path.endswith(".parquet"):
        return spark.read.schema(spec.schema).parquet(
            resolve_published_path(spark, path)
        )
    return read_delimited(
        spark,
        path,
        spec.schema,
        spec.sep,
        spec.header,
        spec.encoding,
        aliases=_COLUMN_ALIASES,
    )


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table without enforcing its schema, for jobs that validate its columns."""
    path = find_table_path(spark, data_dir, name)
    if path.endswith(".parquet"):
        return spark.read.parquet(resolve_published_path(spark, path))
    return read_text_columns(spark, path, TABLES[name].sep)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream, including files that are added later."""
    spec = TABLES[name]
    path = find_table_path(spark, data_dir, name)
    reader = spark.readStream.schema(spec.schema).options(
        **batch_limit_options(files_per_batch)
    )
    # A file stream requires a directory or a glob, so a single file is wrapped in a glob that matches only that file.
    source_path = (
        path if is_folder(spark, path) else child(data_dir, "{" + base_name(path) + "}")
    )
    if path.endswith(".parquet"):
        return reader.parquet(source_path)
    return reader.options(**CSV_OPTIONS).csv(
        source_path, sep=spec.sep, header=spec.header, encoding=spec.encoding
    )


def batch_limit_options(files_per_batch: int | None) -> dict[str, int]:
    """Return the reader option that limits the micro-batch size of a file stream."""
    if files_per_batch:
        return {"maxFilesPerTrigger": files_per_batch}
    return {"maxBytesPerTrigger": MAX_BYTES_PER_BATCH}
