"""Small test corpora. All texts, addresses and numbers in this directory are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slatewise.llm.tables import TABLE_SCHEMAS

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t",
    "!!! ???",
    "one",
    "  two  blanks \n",
    "Straße İstanbul ǅ \u212a é\u0301",
    "没有空格的句子。" * 40,
    "emoji 🙂🙃 and a \x00 byte",
    "the mark ▁ itself, <s> and <|endoftext|>  <|endoftext|>x",
    "no\u00a0break\u2003 spaces\u0085 here .\n\n,it's",
    "a" * 3_000,
    "long text with many words. " * 45_000,
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words, so that texts with different seeds have no phrases in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioubcdfglmnprstv", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def make_arrow_table(rows: list[tuple], schema_ddl: str) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(spark, rows: list[tuple], schema_ddl: str):
    return spark.createDataFrame(make_arrow_table(rows, schema_ddl), schema_ddl)


def documents(
    spark, texts: list, ids: list | None = None, clashing: tuple[str, ...] = ()
):
    """Build a (doc_id, text) DataFrame with a constant column, set to "extra", for each name in ``clashing``."""
    df = table(
        spark, list(zip(ids or range(len(texts)), texts)), "doc_id bigint, text string"
    )
    return df.select("*", *[F.lit("extra").alias(name) for name in clashing])


def write_corpus(data_dir: Path, **tables) -> str:
    for name, schema_ddl in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema_ddl),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def run_corpus_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def collect_by_id(df, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.toArrow().to_pylist()}


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
