"""Test mined triples against a brute-force reference that scores every pair."""

import math
import random

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from slatewise.llm import jobs
from slatewise.llm.hard_negatives import mine_hard_negatives
from slatewise.llm.rtree import Points, RTree, ScoreWindows, sort_tile_recursive
from tests.helpers import read_table_rows
from tests.llm.corpus import table

CORPUS_SCHEMA = "id bigint, vector array<double>, label string"


def reference_triples(rows: list[tuple], anchor_every: int) -> list[tuple]:
    valid_rows = sorted(
        (id_, label, [math.floor(256 * x) for x in vector])
        for id_, vector, label in rows
        if None not in (id_, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    )
    corpus = {id_: rest for id_, *rest in valid_rows}
    triples = []
    for anchor in (id_ for id_ in corpus if id_ % anchor_every == 0):
        anchor_label, query = corpus[anchor]
        scores = {
            id_: sum(a * b for a, b in zip(query, vector))
            for id_, (_, vector) in corpus.items()
        }
        ranked = sorted(set(corpus) - {anchor}, key=lambda id_: (-scores[id_], id_))
        for positive in [id_ for id_ in ranked if corpus[id_][0] == anchor_label][:5]:
            candidates = [
                id_
                for id_ in ranked
                if 50 * scores[positive] <= 100 * scores[id_] <= 95 * scores[positive]
            ]
            for rank, negative in enumerate(
                [id_ for id_ in candidates if corpus[id_][0] != anchor_label][:3], 1
            ):
                triples.append(
                    (
                        anchor,
                        positive,
                        rank,
                        negative,
                        scores[positive],
                        scores[negative],
                    )
                )
    return sorted(triples)


def collect_mined_triples(
    spark, rows: list[tuple], anchor_every: int, **options
) -> list[tuple]:
    corpus_df = table(spark, rows, CORPUS_SCHEMA).withColumns(
        {name: F.lit("extra") for name in ("shard", "score", "rank")}
    )
    return sorted(
        mine_hard_negatives(
            corpus_df.filter(F.col("id") % anchor_every == 0), corpus_df, **options
        ).collect()
    )


def test_tiles_are_full_and_do_not_overlap():
    grid = np.array([(x, y) for x in range(16) for y in range(16)], float)
    tiles = sort_tile_recursive(grid, 16)
    assert sorted(np.concatenate(tiles)) == list(range(256))
    assert {(len(tile), *np.ptp(grid[tile], axis=0)) for tile in tiles} == {(16, 3, 3)}


@pytest.mark.parametrize("low, high", [(-np.inf, np.inf), (100_000, 200_000)])
def test_search_prunes_nodes_outside_window_or_below_kth_score(low, high):
    vectors = (
        np.random.default_rng(0).integers(-1_000, 1_000, (20_000, 2)).astype(float)
    )
    tree = RTree(Points(np.arange(20_000), np.ones(20_000), vectors), leaf_rows=16)
    anchor = Points(np.array([-1]), np.zeros(1), np.array([[300.0, -200.0]]))
    _, ids, _ = tree.search(
        anchor,
        ScoreWindows(np.array([0]), np.array([low], float), np.array([high], float)),
        3,
        False,
    )
    scores = vectors @ anchor.vectors[0]
    assert (
        list(ids)
        == [
            row
            for row in np.argsort(-scores, kind="stable")
            if low <= scores[row] <= high
        ][:3]
    )
    assert tree.n_scored < 20_000 / 10


@pytest.mark.parametrize("values_per_task", [150, 2**19])
def test_handles_ties_skew_and_edge_cases(spark, values_per_task):
    rng = random.Random(1)
    rows = [
        (id_, [rng.randint(-4, 4) / 256 for _ in range(3)], rng.choice("aaabcd"))
        for id_ in range(-20, 500)
    ]
    rows += [
        (id_, [3 / 256, 0.0, 2 / 256], rng.choice("ab")) for id_ in range(500, 760)
    ]
    vectors = [
        None,
        [],
        [0.01],
        [0.0] * 3,
        [None, 1.0],
        [math.nan],
        [math.inf],
        [0.01] * 5,
        [1e7, 3.0],
        [-1e9, 1e-3],
    ]
    rows += [(800 + 10 * index, vector, "a") for index, vector in enumerate(vectors)]
    rows += [
        (None, [1.0], "a"),
        (910, [1.0], None),
        (920, [0.01], "alone"),
        (0, [0.02], "d"),
        *rows[:30],
    ]
    expected = reference_triples(rows, 10)
    assert (
        collect_mined_triples(spark, rows, 10, values_per_task=values_per_task)
        == expected
    )
    assert {880, 890} <= {row[0] for row in expected} and len(expected) > 500


def test_scores_beyond_double_precision_are_exact(spark):
    big = 2.0**21
    rows = [
        (0, [big, 1 / 256], "a"),
        (1, [big, 0.0], "a"),
        (2, [big / 2, 0.0], "b"),
        (3, [big / 2, 1 / 256], "b"),
    ]
    rows += [
        (4, [big / 2, -1 / 256], "b"),
        (5, [1e30, 0.0], "b"),
        (6, [-1e30, 0.0], "c"),
    ]
    triples = collect_mined_triples(spark, rows, 10)
    assert triples == reference_triples(rows, 10) and [
        row.negative_id for row in triples
    ] == [3, 2]
    with pytest.raises(PySparkException, match="does not fit"):
        collect_mined_triples(spark, [*rows, (7, [1e30], "a")], 10)


def test_empty_input_returns_no_triples(spark):
    assert (
        collect_mined_triples(spark, [], 10)
        == collect_mined_triples(spark, [(1, [1.0], "a")], 10)
        == []
    )


def test_job_matches_reference_on_sample_data(spark, medium):
    rows = [tuple(row.values()) for row in read_table_rows(medium, "embeddings")]
    assert sorted(jobs.hard_negatives(spark, medium).collect()) == reference_triples(
        rows, 50
    )
