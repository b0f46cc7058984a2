"""Exact top-k search by inner product with MaxScore (Turtle and Flood, 1995).

A vector is a list of terms with signed integer weights. The corpus is hash-partitioned into shards and the queries
into blocks, both of bounded size. Each task builds an inverted index of one shard and runs one query block against
it; the per-shard results are then merged. No vectors are collected to the driver.
"""

import math
from bisect import bisect_right
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from slatewise.llm.arrays import flatten_list_array, offsets_to_row_indices
from slatewise.llm.exact_scores import (
    fail_on_overflow,
    scale_and_floor,
    clip_to_int64,
    to_python_ints,
)
from slatewise.operators.frames import repartition_for_parallelism
from slatewise.sources.folders import materialize

POSTINGS_PER_TASK = 2**20

# A shard is searched in segments of growing size, so that a cheap first segment sets a threshold for the later ones.
_INITIAL_SEGMENT_ROWS = 256
_SEGMENT_GROWTH_FACTOR = 8
# The score of two vectors with squared norms below this fits in int64. Larger vectors are flagged as ``wide``.
_OVERFLOW_THRESHOLD = 2.0**62


class _PostingList:
    """One term's weights in a segment: dense if at least half the rows have the term, otherwise binary-searched."""

    def __init__(self, rows: np.ndarray, weights: np.ndarray, n_rows: int):
        self.highest = max(int(weights.max()), 0)
        self.lowest = min(int(weights.min()), 0)
        self.rows, self.weights = rows, weights
        if 2 * len(rows) >= n_rows:
            self.rows = None
            self.weights = np.zeros(n_rows, weights.dtype)
            self.weights[rows] = weights

    def bound(self, query_weight: int) -> int:
        """Return an upper bound on this term's contribution to a score."""
        return query_weight * (self.highest if query_weight > 0 else self.lowest)

    def traverse(self, query_weight: int, scores: np.ndarray) -> None:
        if self.rows is None:
            scores += query_weight * self.weights
        else:
            scores[self.rows] += query_weight * self.weights

    def probe(self, rows: np.ndarray) -> np.ndarray:
        if self.rows is None:
            return self.weights[rows]
        positions = np.searchsorted(self.rows, rows).clip(max=len(self.rows) - 1)
        return np.where(self.rows[positions] == rows, self.weights[positions], 0)


class IndexSegment:
    """An inverted index over vectors sorted by id. With ``wide``, scores use arbitrary-precision integers."""

    def __init__(self, vectors: pa.Table, wide: bool = False):
        self.ids = vectors["id"].to_numpy()
        self.kind = object if wide else np.int64
        terms, offsets = flatten_list_array(vectors["terms"].combine_chunks())
        order = np.argsort(terms, kind="stable")
        rows, weights = (
            offsets_to_row_indices(offsets)[order],
            flatten_list_array(vectors["weights"].combine_chunks())[0][order],
        )
        weights = to_python_ints(weights) if wide else weights.astype(np.int64)
        unique_terms, starts = np.unique(terms[order], return_index=True)
        self.postings = {
            term: _PostingList(rows[start:end], weights[start:end], len(self.ids))
            for term, start, end in zip(
                unique_terms.tolist(), starts, [*starts[1:], len(order)]
            )
        }

    def above(
        self, query: dict[int, int], threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the rows that score more than ``threshold``."""
        terms = [
            (self.postings[term], query_weight)
            for term, query_weight in query.items()
            if term in self.postings
        ]
        terms.sort(key=lambda term: term[0].bound(term[1]))
        cumulative_bounds = list(
            accumulate(
                (postings.bound(query_weight) for postings, query_weight in terms),
                initial=0,
            )
        )
        # Non-essential terms are those whose combined upper bound cannot exceed the threshold.
        n_non_essential = max(bisect_right(cumulative_bounds, threshold) - 1, 0)

        scores = np.zeros(len(self.ids), self.kind)
        for postings, query_weight in terms[n_non_essential:]:
            postings.traverse(query_weight, scores)
        rows = np.flatnonzero(scores > threshold - cumulative_bounds[n_non_essential])
        scores = scores[rows]
        for i in reversed(range(n_non_essential)):
            if not len(rows):
                break
            postings, query_weight = terms[i]
            scores += query_weight * postings.probe(rows)
            competitive = np.flatnonzero(scores > threshold - cumulative_bounds[i])
            rows = rows[competitive]
            scores = scores[competitive]
        return self.ids[rows], scores


def _build_segments(shard: pa.Table, wide: bool) -> list[IndexSegment]:
    shard = shard.sort_by("id")
    segments = []
    start = 0
    size = _INITIAL_SEGMENT_ROWS
    while start < shard.num_rows:
        segments.append(IndexSegment(shard.slice(start, size), wide))
        start = start + size
        size = size * _SEGMENT_GROWTH_FACTOR
    return segments


def _search_top_k(
    segments: list[IndexSegment], query: dict[int, int], k: int, excluded_id: int | None
) -> tuple[np.ndarray, np.ndarray]:
    ids = scores = np.zeros(0, np.int64)
    for segment in segments:
        # Later segments hold larger ids, which lose ties, so a strict threshold is safe.
        new_ids, new_scores = segment.above(
            query, int(scores[-1]) if len(scores) == k else -math.inf
        )
        eligible = slice(None) if excluded_id is None else new_ids != excluded_id
        ids = np.append(ids, new_ids[eligible])
        scores = np.append(scores, new_scores[eligible])
        top_k = np.argsort(-scores, kind="stable")[:k]
        ids, scores = ids[top_k], scores[top_k]
    return ids, clip_to_int64(scores)


def _search_shard(
    queries: pa.Table, shard: pa.Table, k: int, skip_own: bool
) -> pa.Table:
    @cache
    def get_segments(wide_rows: bool, wide: bool) -> list[IndexSegment]:
        return _build_segments(shard.filter(pc.equal(shard["wide"], wide_rows)), wide)

    results = [(np.zeros(0, np.int64),) * 3]
    for row in zip(*queries.select(["id", "terms", "weights", "wide"]).columns):
        query_id, terms, weights, wide = (value.as_py() for value in row)
        query = dict(zip(terms, map(int, weights)))
        for wide_rows in (False, True):
            ids, scores = _search_top_k(
                get_segments(wide_rows, wide or wide_rows),
                query,
                k,
                query_id if skip_own else None,
            )
            results.append((np.full(len(ids), query_id, np.int64), ids, scores))
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "id", "score"],
    )


def _prepare_vectors(
    vectors: DataFrame, postings_per_task: int
) -> tuple[DataFrame, int]:
    """Drop malformed vectors, deduplicate by id, and return the result with the number of partitions to use."""
    is_fractional = isinstance(
        vectors.schema["weights"].dataType.elementType, FractionalType
    )
    vectors = vectors.select(
        F.col("id").cast("bigint"),
        F.col("terms").cast("array<bigint>"),
        (
            scale_and_floor("weights", 1)
            if is_fractional
            else F.col("weights").cast("array<bigint>")
        ).alias("weights"),
    )
    squared_norm = F.aggregate(
        "weights", F.lit(0.0), lambda acc, weight: acc + weight.cast("double") * weight
    )
    n_terms = F.size(F.array_distinct(F.array_compact("terms")))
    well_formed = (n_terms == F.size("terms")) & (n_terms == F.size("weights"))
    valid_df = materialize(
        vectors.filter(F.col("id").isNotNull() & well_formed & squared_norm.isNotNull())
        .groupBy("id")
        .agg(F.max(F.struct("terms", "weights")).alias("vector"))
        .select("id", "vector.*")
        .withColumn("wide", squared_norm >= _OVERFLOW_THRESHOLD)
    )
    n_postings = valid_df.agg(F.sum(F.size("terms") + 1)).first()[0] or 1
    return valid_df, math.ceil(n_postings / postings_per_task)


def _hash_partition_id(n_partitions: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(n_partitions)).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))


def max_score_search(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    skip_own: bool = False,
    postings_per_task: int = POSTINGS_PER_TASK,
) -> DataFrame:
    """Return each query's top ``k`` corpus rows as (query_id, rank, id, score), with ranks starting at 1.

    Both inputs have an ``id`` and the parallel arrays ``terms`` and ``weights``; other columns are ignored. The
    smaller id wins ties. A row that shares no term with the query scores 0 and can still be returned. With
    ``skip_own``, a query's own id is excluded from its results.

    A vector is dropped if it has any null, a duplicate term, arrays of unequal length or a non-finite weight.
    Fractional weights are rounded down. Vectors of any magnitude are ranked exactly; the job fails only if a returned
    score overflows int64. Rows are deduplicated by id, keeping the maximum vector. If either input is empty, so is
    the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, n_blocks = _prepare_vectors(queries, postings_per_task)
    corpus, n_shards = _prepare_vectors(corpus, postings_per_task)
    blocks = queries.select(
        "*",
        _hash_partition_id(n_blocks).alias("block"),
        _explode_partition_ids(n_shards).alias("shard"),
    )
    shards = corpus.select(
        "*",
        _explode_partition_ids(n_blocks).alias("block"),
        _hash_partition_id(n_shards).alias("shard"),
    )
    grouped_queries, grouped_corpus = (
        repartition_for_parallelism(df, "block", "shard").groupBy("block", "shard")
        for df in (blocks, shards)
    )
    candidates = grouped_queries.cogroup(grouped_corpus).applyInArrow(
        lambda block, shard: _search_shard(block, shard, k, skip_own),
        "query_id bigint, id bigint, score bigint",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return (
        candidates.withColumn("rank", rank)
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "id", fail_on_overflow("score"))
    )


def quantize_vectors(
    rows: DataFrame, id_column: str, vector_column: str, scale: int
) -> DataFrame:
    """Convert dense vectors to (id, terms, weights). Weight i is ``floor(scale * x[i])``, or null if not finite."""
    terms = F.transform(vector_column, lambda _, index: index)
    return rows.select(
        F.col(id_column).alias("id"),
        terms.alias("terms"),
        scale_and_floor(vector_column, scale).alias("weights"),
    )
