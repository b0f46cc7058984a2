"""Jobs that load movie ratings and prepare them for modelling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatewise.operators import ratings
from slatewise.operators.encoders import HASH_BUCKETS, hash_bucket
from slatewise.operators.flags import Levels, pivot_attributes
from slatewise.operators.frames import union_by_name, value_distribution
from slatewise.sources.delimited import read_delimited
from slatewise.sources.folders import child, resolve_output_folder
from slatewise.sources.sinks import write_table
from slatewise.sources.tables import TABLES, read_table, read_tables


def load_movie_files(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Export ratings, genres and actors as TSV files (actors in Latin-1) and read them back."""
    output_dir = resolve_output_folder(spark, output)

    def export_and_reload(source: str) -> DataFrame:
        table_name = f"movie_{source}"
        table_spec = TABLES[table_name]
        path = child(output_dir, f"{table_name}.tsv")
        write_table(
            read_table(spark, data, table_name),
            path,
            table_spec.sep,
            table_spec.encoding,
        )
        loaded_df = read_delimited(
            spark,
            path,
            table_spec.schema,
            table_spec.sep,
            encoding=table_spec.encoding,
            multiline=True,
        )
        return loaded_df.withColumn("source", F.lit(source)).withColumnsRenamed(
            {"genre": "name", "actor_id": "name"}
        )

    combined_df = union_by_name(
        export_and_reload(source) for source in ("ratings", "genres", "actors")
    )
    return combined_df.select(
        "source", "movie_id", "user_id", "rating", "name", "ranking"
    )


def movie_genre_pivot(spark: SparkSession, data: str) -> DataFrame:
    """Pivot the genre table to one row per movie and one 0/1 column per genre."""
    return pivot_attributes(
        read_table(spark, data, "movie_genres"), "movie_id", "genre"
    )


def rating_genre_matrix(
    spark: SparkSession, data: str, as_columns: bool = False, as_vector: bool = False
) -> DataFrame:
    """Label each rating as a like or dislike and add its movie's genre flags.

    ``as_columns`` adds a 0/1 column per genre, and ``as_vector`` adds the sparse ``genre_vector``.
    """
    ratings_df, genres_df = read_tables(spark, data, "movie_ratings", "movie_genres")
    levels = Levels(genres_df, "genre")
    labeled_df = ratings.with_likes(ratings.with_genres(ratings_df, genres_df))
    matrix_df = levels.flags(
        labeled_df,
        F.col("genres"),
        "genre_flags",
        "genre_vector" if as_vector else None,
    ).drop("genres")
    return levels.widen(matrix_df, "genre_flags") if as_columns else matrix_df


def rating_sparse_features(spark: SparkSession, data: str) -> DataFrame:
    """Encode the user, movie, actors and genres of each rated pair as sparse features with a shared index."""
    return ratings.sparse_features(
        *read_tables(spark, data, "movie_ratings", "movie_genres", "movie_actors")
    )


def rating_hash_buckets(
    spark: SparkSession, data: str, buckets: int = HASH_BUCKETS
) -> DataFrame:
    """Compute the hash bucket and row count of each user ID and movie ID."""
    id_counts_df = value_distribution(
        read_table(spark, data, "movie_ratings"), ratings.PAIR
    ).toDF("field", "id", "n_rows")
    return id_counts_df.withColumn("bucket", hash_bucket(F.col("field"), "id", buckets))


def long_tail_ratings(spark: SparkSession, data: str) -> DataFrame:
    """Return the 5% of ratings that belong to the movies with the fewest ratings."""
    long_tail_df = ratings.long_tail(
        ratings.with_likes(read_table(spark, data, "movie_ratings"))
    )
    return long_tail_df.select(*ratings.PAIR, "rating", "movie_count", "liked")
