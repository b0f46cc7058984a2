import math
import random

import pytest
from pyspark.errors import PySparkException

from slatewise.llm.jobs import NEAREST_EMBEDDINGS_SQL, nearest_embeddings
from slatewise.llm.search import IndexSegment, _PostingList, max_score_search
from tests.helpers import assert_same_table
from tests.llm.corpus import make_arrow_table, run_corpus_sql, table, write_corpus

VECTOR_SCHEMA = "id bigint, terms array<bigint>, weights array<bigint>"


def brute_force_top_k(queries, corpus, k):
    for query_id, terms, weights in queries:
        query = dict(zip(terms, weights))
        scores = [
            (-sum(query.get(t, 0) * w for t, w in zip(*row[1:])), row[0])
            for row in corpus
            if row[0] != query_id
        ]
        yield from (
            (query_id, rank, neighbor_id, -score)
            for rank, (score, neighbor_id) in enumerate(sorted(scores)[:k], 1)
        )


@pytest.mark.parametrize("weights", [(-1, 1), (1, 40), (-30, 30)])
def test_sparse_search_matches_brute_force_across_shards(spark, weights):
    rng, corpus = random.Random(1), []
    for vector_id in range(1_500):
        terms = sorted({int(rng.paretovariate(0.6)) for _ in range(rng.randrange(12))})
        corpus.append((vector_id, terms, [rng.randint(*weights) for _ in terms]))
    queries = [*corpus[::50], (-1, [1, 2], [-5, -7]), (-2, [10**12 + 1], [3])]
    result_df = max_score_search(
        table(spark, queries, VECTOR_SCHEMA),
        table(spark, corpus, VECTOR_SCHEMA),
        5,
        True,
        4_000,
    )
    assert sorted(map(tuple, result_df.collect())) == sorted(
        brute_force_top_k(queries, corpus, 5)
    )


def test_ties_are_broken_by_id_across_query_blocks(spark):
    corpus = [(vector_id, [0], [2]) for vector_id in range(20)]
    vectors_df = table(spark, corpus, VECTOR_SCHEMA)
    result_df = max_score_search(
        vectors_df, vectors_df, 3, skip_own=True, postings_per_task=12
    )
    assert sorted(map(tuple, result_df.collect())) == sorted(
        brute_force_top_k(corpus, corpus, 3)
    )


def test_only_essential_terms_are_traversed(spark, monkeypatch):
    rows = [(vector_id, [0], [1]) for vector_id in range(99)] + [(99, [0, 1], [1, 50])]
    segment = IndexSegment(make_arrow_table(rows, VECTOR_SCHEMA))
    traversed = []
    original_traverse = _PostingList.traverse
    monkeypatch.setattr(
        _PostingList,
        "traverse",
        lambda self, *args: (traversed.append(self), original_traverse(self, *args)),
    )
    ids, scores = segment.above({0: 1, 1: 1}, threshold=10)
    assert (list(ids), list(scores), traversed) == ([99], [51], [segment.postings[1]])


def test_skips_malformed_vectors_and_removes_duplicates(spark):
    valid_rows = [
        (1, [0], [2]),
        (2, [0], [3]),
        (2, [0], [3]),
        (3, [], []),
        (8, [0], [2**40]),
    ]
    malformed_rows = [
        (None, [0], [9]),
        (4, None, None),
        (5, [0], [None]),
        (6, [0, 0], [9, 9]),
        (7, [0], []),
    ]
    vectors_df = table(spark, valid_rows + malformed_rows, VECTOR_SCHEMA).selectExpr(
        "*", "'extra' AS score", "'extra' AS shard"
    )
    result_df = max_score_search(vectors_df.filter("id = 1"), vectors_df, 5)
    assert sorted(map(tuple, result_df.collect())) == [
        (1, 1, 8, 2**41),
        (1, 2, 2, 6),
        (1, 3, 1, 4),
        (1, 4, 3, 0),
    ]
    assert (
        max_score_search(vectors_df, vectors_df.limit(0), 5).count()
        == max_score_search(vectors_df.limit(0), vectors_df, 5).count()
        == 0
    )


def test_embeddings_are_floor_quantized_and_must_be_finite(spark, tmp_path):
    vectors = [
        [0.5, -0.001],
        [1.0, 1.0],
        None,
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
        [-1.0, 0.0],
    ]
    result_df = nearest_embeddings(
        spark, write_corpus(tmp_path, embeddings=list(enumerate(vectors)))
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (0, 1, 1, 128 * 256 - 256),
        (0, 2, 6, -128 * 256),
    ]


def test_search_is_exact_for_large_norm_queries_and_candidates(spark, tmp_path):
    rng = random.Random(2)
    vectors = [[rng.random(), rng.uniform(-1, 1), 0.0] for _ in range(400)]
    vectors[0], vectors[50], vectors[100] = (
        [1.0, 0.0, 0.0],
        [0.0, 1e7, 0.0],
        [0.3, 0.1, 1e300],
    )
    vectors[1:4] = [1e7, 0.0, 0.0], [1e13, 1 / 256, 0.0], [-1e30, 0.0, -1.0]
    corpus = [
        (vector_id, range(3), [math.floor(256 * x) for x in vector])
        for vector_id, vector in enumerate(vectors)
    ]
    result_df = nearest_embeddings(
        spark, write_corpus(tmp_path, embeddings=list(enumerate(vectors)))
    )
    assert sorted(map(tuple, result_df.collect())) == sorted(
        brute_force_top_k(corpus[::50], corpus, 5)
    )

    overflow_df = table(spark, [(1, [0], [2**40])], VECTOR_SCHEMA)
    with pytest.raises(PySparkException, match="does not fit"):
        max_score_search(overflow_df, overflow_df, 1).collect()


def test_nearest_embeddings_matches_reference_sql(spark, small):
    assert_same_table(
        nearest_embeddings(spark, small).toArrow(),
        run_corpus_sql(small, NEAREST_EMBEDDINGS_SQL),
    )
