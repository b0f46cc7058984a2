"""Corpus table schemas and reader, plus helpers for attaching computed results to documents."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slatewise.sources.folders import child

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<double>, label bigint",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``folder`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        child(folder, f"{name}.parquet")
    )


def text_or_empty(text: Column | str) -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def document_key(docs: DataFrame) -> Column:
    """Build a join key that identifies a document without its full text, even if ``doc_id`` is null or not unique.

    Keys sort by ``doc_id``, nulls last.
    """
    doc_id = docs["doc_id"].cast("bigint")
    return F.struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("doc_id"),
        F.xxhash64(docs["text"]).alias("text_hash"),
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as columns, replacing any existing columns with the same names."""
    temp_name = f"_{uuid.uuid4().hex}"
    df = df.withColumn(temp_name, struct_col)
    return df.withColumns(
        {
            field: F.col(temp_name)[field]
            for field in df.schema[temp_name].dataType.names
        }
    ).drop(temp_name)
