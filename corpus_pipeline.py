"""Corpus pipeline from raw documents to training tokens: filter, deduplicate, decontaminate, redact and tokenize.

Each stage takes the previous stage's output and the data directory that holds the labels and the benchmark. All
stages but the last preserve the input columns. Null texts are treated as empty, and empty input gives empty output.
Extra columns pass through regardless of name, unless a stage documents that it overwrites them. Texts are never
truncated, and each is processed within a single task.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatewise.llm.contamination import drop_contaminated
from slatewise.llm.jobs import (
    MIN_QUALITY_SCORE,
    PIECE_MODEL,
    train_quality_model_from_labels,
)
from slatewise.llm.near_duplicates import drop_near_duplicates
from slatewise.llm.personal_data import fit_span_model, redact_personal_data
from slatewise.llm.pieces import sample_pieces
from slatewise.llm.quality import filter_by_min_quality
from slatewise.llm.span_examples import generate_annotated_examples
from slatewise.llm.tables import read_corpus_table
from slatewise.llm.tokenizing import resolve_tokenizer_path
from slatewise.sources.folders import (
    RollingCheckpoint,
    discard_scratch,
    new_scratch_path,
)


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the labels in ``sf_dir``. Keep all if there are none.

    The score threshold is inclusive, and duplicate rows are kept or dropped together.
    """
    return filter_by_min_quality(
        docs, train_quality_model_from_labels(spark, sf_dir), MIN_QUALITY_SCORE
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates, including duplicate rows.

    Ties on id are broken by the lowest text hash, then by the lowest hash of the whole row.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a passage of the benchmark in ``sf_dir``. Duplicate rows get the same outcome."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``<EMAIL>`` and recompute the character count.

    Overwrites ``text`` and ``n_chars``; both are null for a null text. Duplicate rows are redacted identically.
    """
    redacted_df = redact_personal_data(
        docs, fit_span_model(generate_annotated_examples(spark))
    )
    return redacted_df.withColumn("n_chars", F.length("text").cast("bigint"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add a sampled SentencePiece segmentation to every document.

    Overwrites any existing ``piece_ids``, ``n_pieces`` and ``round_trip`` columns. Duplicate rows get the same pieces.
    """
    return sample_pieces(docs, resolve_tokenizer_path(PIECE_MODEL))


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is checkpointed to Parquet, read by the next stage, and deleted once that stage's output is
    fully written.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    checkpoint = RollingCheckpoint(new_scratch_path(spark, "stages"))
    for _, stage in STAGES:
        with discard_scratch(spark):
            docs = checkpoint.store(stage(spark, docs, sf_dir))
    return docs
