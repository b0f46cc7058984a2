"""Set similarity join using the Chosen Path algorithm (Christiani, Pagh and Sivertsen, 2018).

Each run starts with all sets in one bucket. A bucket samples ``1 / threshold`` sketch positions on average and is
split by the token at each, so a pair at the threshold shares one child bucket in expectation, while less similar
pairs are quickly separated. Small buckets are compared by brute force and large ones are split again. The target
recall determines the number of runs, and all runs are processed together.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatewise.functions.numeric import deterministic_uniform
from slatewise.llm.arrays import flatten_string_array
from slatewise.llm.components import EDGE_SCHEMA, compute_star_edges
from slatewise.llm.shingles import SKETCH_TOKENS, TOKEN_BYTES
from slatewise.llm.tiles import (
    collect_tiles,
    split_groups_into_tiles,
    iter_tile_sides,
    tile_whole_groups,
)
from slatewise.operators.frames import join_lookup
from slatewise.sources.folders import materialize

# Bucket sizes are checked after every second split. Buckets still oversized at the last level are compared in tiles.
_SPLITS_PER_LEVEL = 2
_NUM_LEVELS = 3
_PAIRS_PER_BATCH = 2**17


def plan_runs(threshold: float, recall: float) -> tuple[int, int]:
    """Return the number of runs and the minimum matching tokens that achieve ``recall`` for pairs at ``threshold``.

    A tenth of the false-negative budget goes to the sketch comparison, and the rest to pairs separated by splits.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
    n = SKETCH_TOKENS
    match_pmf = np.array(
        [
            math.comb(n, k) * threshold**k * (1 - threshold) ** (n - k)
            for k in range(n + 1)
        ],
        float,
    )
    min_matches = int(np.searchsorted(np.cumsum(match_pmf), (1 - recall) / 10))

    match_rate = np.arange(n + 1) / n
    extinction_prob = np.zeros(n + 1)
    min_children, extra_child_prob = divmod(1 / threshold, 1)
    for _ in range(_NUM_LEVELS * _SPLITS_PER_LEVEL):
        child_miss_prob = 1 - match_rate * (1 - extinction_prob)
        extinction_prob = child_miss_prob**min_children * (
            1 - extra_child_prob + extra_child_prob * child_miss_prob
        )
    n_runs = 1
    while (match_pmf * (1 - extinction_prob**n_runs))[min_matches:].sum() < recall:
        n_runs += 1
    return n_runs, min_matches


def _get_sketch_token(sketch_col: str, position: Column) -> Column:
    return F.substring(sketch_col, position.cast("int") * TOKEN_BYTES + 1, TOKEN_BYTES)


def _split_buckets(members_df: DataFrame, threshold: float) -> DataFrame:
    """Assign members to next-level buckets. The bucket id, ``group``, is a hash of its path and seeds its sampling."""
    n_children = F.floor(1 / threshold + deterministic_uniform(0, "group")).cast("int")
    position = F.pmod(F.xxhash64("group", "child"), F.lit(SKETCH_TOKENS))
    for _ in range(_SPLITS_PER_LEVEL):
        members_df = members_df.withColumn(
            "child", F.explode(F.sequence(F.lit(1), n_children))
        ).select(
            "set_id",
            "sketch",
            F.xxhash64("group", "child", _get_sketch_token("sketch", position)).alias(
                "group"
            ),
        )
    return members_df


def _drop_singleton_buckets(members_df: DataFrame) -> DataFrame:
    """Drop single-member buckets and add the bucket size as ``n_members``."""
    sizes_df = members_df.groupBy("group").agg(F.count("*").alias("n_members"))
    return join_lookup(
        members_df, sizes_df.filter(F.col("n_members") > 1), "group", "inner"
    )


def _link_similar_sketches(
    batches: Iterator[pa.RecordBatch], min_matches: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges connecting the members of each tile whose sketches match in at least ``min_matches`` positions."""
    for batch in batches:
        members = batch["members"].flatten()
        ids = members.field("set_id").to_numpy()
        tokens = (
            flatten_string_array(members.field("sketch"))[0]
            .view("<u2")
            .reshape(-1, SKETCH_TOKENS)
        )
        edges = [(ids[:0], ids[:0])]
        for left, right in iter_tile_sides(batch):
            step = max(1, _PAIRS_PER_BATCH // len(right))
            for start in range(0, len(left), step):
                left_slice = left[start : start + step]
                left_idx, right_idx = np.nonzero(
                    (tokens[left_slice, None] == tokens[right]).sum(2, np.uint8)
                    >= min_matches
                )
                pairs = ids[left_slice[left_idx]], ids[right[right_idx]]
                edges.append(
                    compute_star_edges(*pairs)
                    if len(left_idx) > 8 * len(right)
                    else pairs
                )
        yield pa.record_batch(
            list(compute_star_edges(*map(np.concatenate, zip(*edges)))),
            ["node", "other"],
        )


def _compare_to_pivots(members_df: DataFrame, min_matches: int) -> DataFrame:
    """Compare each member with its bucket's pivot. Matches are already connected through it and flagged ``settled``."""
    pivots_df = members_df.groupBy("group").agg(
        F.min("set_id").alias("pivot"), F.min_by("sketch", "set_id").alias("centre")
    )
    positions = F.sequence(F.lit(0), F.lit(SKETCH_TOKENS - 1))
    n_matches = F.size(
        F.filter(
            positions,
            lambda pos: _get_sketch_token("sketch", pos)
            == _get_sketch_token("centre", pos),
        )
    )
    compared_df = join_lookup(members_df, pivots_df, "group", "inner").withColumn(
        "settled", n_matches >= min_matches
    )
    return materialize(compared_df.drop("centre"))


def find_candidate_edges(
    sets_df: DataFrame,
    threshold: float,
    recall: float,
    max_bucket_size: int,
    block_size: int,
    seed: int,
) -> DataFrame:
    """Return candidate edges (node, other) for a materialized (set_id, sketch) table, a few per set, not one per pair.

    Two sets at the threshold are connected with probability ``recall``; more similar sets with higher probability.
    """
    n_runs, min_matches = plan_runs(threshold, recall)
    sets_df = sets_df.select("set_id", "sketch")
    run_ids = F.explode(F.sequence(F.lit(1), F.lit(n_runs)))
    root_buckets_df = sets_df.withColumn("run", run_ids).withColumn(
        "group", F.xxhash64(F.lit(seed), "run")
    )

    # Most sets are in singleton buckets after the first level, so drop those before joining the sketches back.
    members_df = materialize(
        _drop_singleton_buckets(
            _split_buckets(root_buckets_df, threshold).drop("sketch")
        ).join(sets_df, "set_id")
    )
    is_small = F.col("n_members") <= max_bucket_size
    tile_dfs = []
    for _ in range(_NUM_LEVELS - 1):
        if members_df.filter(~is_small).isEmpty():
            break
        tile_dfs.append(tile_whole_groups(members_df.filter(is_small)))
        members_df = materialize(
            _drop_singleton_buckets(
                _split_buckets(members_df.filter(~is_small), threshold)
            )
        )
    tile_dfs.append(tile_whole_groups(members_df.filter(is_small)))

    def compare_tiles(dfs: list[DataFrame]) -> DataFrame:
        tiles_df = collect_tiles(dfs, ["set_id", "sketch"])
        return tiles_df.mapInArrow(
            lambda batches: _link_similar_sketches(batches, min_matches), EDGE_SCHEMA
        )

    if members_df.filter(~is_small).isEmpty():
        return compare_tiles(tile_dfs)
    oversized_df = _compare_to_pivots(members_df.filter(~is_small), min_matches)
    pivot_edges_df = oversized_df.filter("settled").select("set_id", "pivot")
    return compare_tiles(
        [*tile_dfs, split_groups_into_tiles(oversized_df, F.lit(1 / block_size))]
    ).union(pivot_edges_df)
