"""Jobs that run on the corpus tables in a data folder, each called as ``job(spark, data)``.

The ``*_SQL`` constants are unoptimized DuckDB reference queries for the output columns that do not depend on a fitted
model. The tests compare job output against them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slatewise.llm.bpe import CHUNK_BYTES, encode_and_decode
from slatewise.llm.contamination import ContaminationConfig, flag_contamination
from slatewise.llm.conversations import repair_conversations
from slatewise.llm.hard_negatives import MiningConfig, mine_hard_negatives
from slatewise.llm.licenses import scan_licenses
from slatewise.llm.near_duplicates import JaccardJoinConfig, find_jaccard_classes
from slatewise.llm.personal_data import find_personal_data, fit_span_model
from slatewise.llm.pieces import sample_pieces
from slatewise.llm.quality import (
    MAX_TRAINING_ROWS,
    FactorizationMachine,
    fit_quality_model,
    score_quality,
)
from slatewise.llm.search import max_score_search, quantize_vectors
from slatewise.llm.sharding import assign_hilbert_shards
from slatewise.llm.span_examples import generate_annotated_examples
from slatewise.llm.tables import read_corpus_table, text_or_empty
from slatewise.llm.token_store import write_token_store
from slatewise.llm.tokenizing import resolve_tokenizer_path
from slatewise.llm.urls import ALLOW, BLOCK, UrlRule, filter_urls
from slatewise.sources.folders import child, resolve_output_folder
from slatewise.sources.sinks import write_parquet

MIN_QUALITY_SCORE = 0.3
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS weights
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.weights, v.weights)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id % 50 = 0 AND v.vec_id <> q.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def nearest_embeddings(
    spark: SparkSession, data: str, k: int = 5, query_every: int = 50, scale: int = 256
) -> DataFrame:
    """Return the top ``k`` other embeddings by inner product for each id that is a multiple of ``query_every``.

    Components are multiplied by ``scale`` and rounded down, so scores are exact integers.
    """
    vectors_df = quantize_vectors(
        read_corpus_table(spark, data, "embeddings"), "vec_id", "embedding", scale
    )
    neighbors_df = max_score_search(
        vectors_df.filter(F.col("id") % query_every == 0), vectors_df, k, skip_own=True
    )
    return neighbors_df.withColumnRenamed("id", "vec_id")


def document_shards(spark: SparkSession, data: str, n_shards: int = 16) -> DataFrame:
    """Assign each document a shard and slot along a Hilbert curve over language, source and size.

    ``law`` names the balancing guarantee: equal row counts. Adding a shard rebalances all shards, so ``grown_shard``
    is null. ``size`` is the text length in bytes plus one for a separator. Identical texts in a cell are adjacent.
    """
    text = text_or_empty("text")
    size = F.octet_length(text).cast("bigint") + 1
    checksum = F.crc32(text.cast("binary"))
    metadata_df = read_corpus_table(spark, data, "documents").select(
        "doc_id", "lang", "source", size.alias("size"), checksum.alias("text_crc32")
    )
    sharded_df = assign_hilbert_shards(
        metadata_df, ["lang", "source", "size"], n_shards, ties=["text_crc32", "doc_id"]
    )
    balance_guarantee = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id",
        "size",
        "text_crc32",
        balance_guarantee,
        "shard",
        "slot",
        grown_shard,
        "curve",
    )


URL_RULES_SQL = """
WITH parts AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), rules(site, prefix) AS (
    VALUES ('org', '/'), ('example.org', '/es/'), ('example.org', '/en/1'), ('com', '/fr/'), ('com', '/de/')
)
SELECT page_id, host, path, arg_max(site || prefix, length(site || prefix)) AS rule
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
GROUP BY ALL
"""


def url_verdicts(
    spark: SparkSession,
    data: str,
    rules: Sequence[UrlRule] = URL_RULES,
    order: int = 6,
    block_above: float = 0.5,
) -> DataFrame:
    """Allow or block each page by the longest matching rule, falling back to the character-level models."""
    pages_df = read_corpus_table(spark, data, "pages").select("page_id", "url")
    return filter_urls(pages_df, rules, order=order, block_above=block_above).drop(
        "url"
    )


def _is_holdout() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def train_quality_model_from_labels(
    spark: SparkSession, data: str, sample_rows: int = MAX_TRAINING_ROWS
) -> FactorizationMachine:
    """Train the quality classifier on a data folder's labels, holding out a fifth of the ids for evaluation."""
    docs_df, labels_df = (
        read_corpus_table(spark, data, name) for name in ("documents", "labels")
    )
    return fit_quality_model(
        docs_df, labels_df.filter(~_is_holdout()), sample_rows=sample_rows
    )


def quality_scores(
    spark: SparkSession, data: str, sample_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Predict each document's probability of being high quality, training on at most ``sample_rows`` labels."""
    model = train_quality_model_from_labels(spark, data, sample_rows)
    scored_df = score_quality(read_corpus_table(spark, data, "documents"), model)
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scored_df.select(
        "doc_id", _is_holdout().alias("held_out"), "score", predicted.alias("predicted")
    )


def personal_data_spans(
    spark: SparkSession, data: str, miss_cost: float = 2.0
) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest of those marked ``certain``."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(certain_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    model = fit_span_model(generate_annotated_examples(spark))
    certain_spans = F.filter("spans", lambda span: span["certain"])
    return find_personal_data(
        read_corpus_table(spark, data, "documents"), model, miss_cost
    ).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def stored_token_ids(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    tokenizers: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write all token ids to ``tokens/`` and return each document's location, length and checksum as read back."""
    docs_df = read_corpus_table(spark, data, "documents")
    path = child(resolve_output_folder(spark, output), "tokens")
    return write_token_store(
        docs_df, path, resolve_tokenizer_path(BYTE_TOKENIZER, tokenizers), end_id
    ).documents(with_ids=False)


def sampled_pieces(
    spark: SparkSession,
    data: str,
    tokenizers: str | None = None,
    alpha: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Sample a SentencePiece segmentation of each document and report whether it decodes to the original text."""
    docs_df = read_corpus_table(spark, data, "documents").select("doc_id", "text")
    return sample_pieces(
        docs_df, resolve_tokenizer_path(PIECE_MODEL, tokenizers), alpha=alpha, seed=seed
    ).drop("text")


CORE_LICENSE_PHRASES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(range(len(words))) AS start, unnest(words) AS word FROM split
), ahead AS (
    SELECT doc_id, start,
        list(word) OVER (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS next_words
    FROM placed
), phrases(label, phrase) AS (
    VALUES ('mit', ['under', 'the', 'mit', 'license']), ('apache-2', ['apache', 'license', 'version', '2']),
        ('cc-by-nc', ['cc', 'by', 'nc'])
), found AS (
    SELECT doc_id, start, label
    FROM ahead JOIN phrases ON next_words[1] = phrase[1] AND next_words[:len(phrase)] = phrase
)
SELECT doc_id, len(words) AS n_words, count(start) AS n_base, min(start) AS first_word, max(start) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN found USING (doc_id)
GROUP BY ALL
"""


def license_labels(spark: SparkSession, data: str) -> DataFrame:
    """Return the licenses detected in each document and, separately, the positions of the pinned core phrases."""
    core_detections = F.filter("detections", lambda detection: detection["pinned"])
    return scan_licenses(read_corpus_table(spark, data, "documents")).select(
        "doc_id",
        "n_words",
        F.size(core_detections).cast("bigint").alias("n_base"),
        F.array_min(core_detections["start"]).cast("bigint").alias("first_word"),
        F.array_max(core_detections["start"]).cast("bigint").alias("last_word"),
        F.array_join(
            F.sort_array(F.array_distinct(core_detections["label"])), ","
        ).alias("base_labels"),
        F.array_join("licenses", ",").alias("labels"),
        F.col("license_score").alias("score"),
    )


def near_duplicate_classes(
    spark: SparkSession,
    data: str,
    n_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of others with at least ``threshold`` similarity."""
    return find_jaccard_classes(
        read_corpus_table(spark, data, "documents"),
        JaccardJoinConfig(n_words, threshold, recall),
    )


def benchmark_leaks(
    spark: SparkSession,
    data: str,
    edit_rate: float = 0.1,
    q: int = 8,
    min_tokens: int = ContaminationConfig.min_tokens,
) -> DataFrame:
    """Flag whether each document contains a benchmark passage, allowing an edit rate of up to ``edit_rate``.

    A very short item counts as a leak only if it has at least ``min_tokens`` tokens; otherwise it is listed in
    ``echoed_ids``.
    """
    docs_df, benchmark_df = (
        read_corpus_table(spark, data, name) for name in ("documents", "benchmark")
    )
    return flag_contamination(
        docs_df,
        benchmark_df,
        ContaminationConfig(edit_rate=edit_rate, q=q, min_tokens=min_tokens),
    )


def conversation_repairs(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Repair every conversation, write ``repaired_turns.parquet``, and report each one's faults and edits."""
    repairs = repair_conversations(read_corpus_table(spark, data, "conversations"))
    write_parquet(
        repairs.turns(),
        child(resolve_output_folder(spark, output), "repaired_turns.parquet"),
    )
    return repairs.report()


def hard_negatives(
    spark: SparkSession,
    data: str,
    anchor_every: int = 50,
    n_positives: int = 5,
    n_negatives: int = 3,
) -> DataFrame:
    """Mine training triples from all embeddings, using those whose id is a multiple of ``anchor_every`` as anchors."""
    embeddings_df = read_corpus_table(spark, data, "embeddings").selectExpr(
        "vec_id AS id", "label", "embedding AS vector"
    )
    return mine_hard_negatives(
        embeddings_df.filter(F.col("id") % anchor_every == 0),
        embeddings_df,
        MiningConfig(n_positives, n_negatives),
    )


def bpe_round_trip(
    spark: SparkSession,
    data: str,
    tokenizers: str | None = None,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, returning its token count and digests of both results."""
    docs_df = read_corpus_table(spark, data, "documents").select("doc_id", "text")
    return encode_and_decode(
        docs_df, resolve_tokenizer_path(BYTE_TOKENIZER, tokenizers), chunk_bytes
    ).select(
        "doc_id",
        F.expr("length(id_bytes) div 4 AS n_tokens"),
        F.sha2("id_bytes", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "reused_bytes",
    )


JOBS = (
    nearest_embeddings,
    document_shards,
    url_verdicts,
    quality_scores,
    personal_data_spans,
    stored_token_ids,
    sampled_pieces,
    license_labels,
    near_duplicate_classes,
    benchmark_leaks,
    conversation_repairs,
    hard_negatives,
    bpe_round_trip,
)
