"""Tiled pairwise comparison within groups, using tasks of bounded size and without materializing a row per pair.

A small group is a single tile. A large group is hash-partitioned into blocks, and each pair of blocks forms a tile.
Members already known to be linked to each other (``settled``) are never compared among themselves, so a very large
group of near-duplicates takes linear time. The same applies to members known *not* to be linked to each other
(``aloof``). All remaining members are ``open``.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatewise.llm.arrays import lengths_to_offsets
from slatewise.operators.frames import broadcast_if_small, repartition_for_parallelism
from slatewise.sources.folders import materialize

_MEMBER_KINDS = ("settled", "open", "aloof")
# Beyond this limit, the cost of replicating members outweighs the benefit of smaller tiles.
_MAX_PARTS_PER_BLOCK = 16


def tile_whole_groups(members: DataFrame) -> DataFrame:
    """Assign each ``group`` to a single tile."""
    return members.withColumns(
        {"low": F.lit(0), "high": F.lit(0), "second": F.lit(False)}
    )


def _choose_parts_per_block(group_loads: DataFrame) -> int:
    """Choose a block split factor that gives about one tile per task, or 1 if there are already enough tiles."""
    n_tasks = int(group_loads.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_full_tiles = group_loads.selectExpr(
        "sum(open * (open / 2 + settled + aloof) + settled * aloof)"
    ).first()[0]
    return (
        min(max(int(math.sqrt(n_tasks / n_full_tiles)), 1), _MAX_PARTS_PER_BLOCK)
        if n_full_tiles
        else 1
    )


def split_groups_into_tiles(
    members: DataFrame, load: Column, aloof: Column | None = None
) -> DataFrame:
    """Replicate each member to every tile of its block. ``load`` is the fraction of a block that the member occupies.

    Blocks are ordered by member kind: settled, open, then ``aloof`` (members that cannot be linked to each other).
    The block size is reduced if full-size blocks would concentrate the work of all groups in a few tasks.
    """
    kind_expr = (
        F.when(F.col("settled"), 0)
        .when(F.lit(False) if aloof is None else aloof, 2)
        .otherwise(1)
    )
    kind = F.col("kind")
    block = F.col("block")
    partner = F.col("partner")
    members = members.withColumn("kind", kind_expr)
    load_aggs = [
        F.sum(F.when(kind == kind_id, load).otherwise(0)).alias(name)
        for kind_id, name in enumerate(_MEMBER_KINDS)
    ]
    group_loads = materialize(members.groupBy("group").agg(*load_aggs))
    n_parts = _choose_parts_per_block(group_loads)
    block_counts = [F.ceil(F.col(name) * n_parts).cast("int") for name in _MEMBER_KINDS]
    block_offsets = broadcast_if_small(group_loads).select(
        "group", F.array(*accumulate(block_counts, initial=F.lit(0))).alias("starts")
    )
    block_start = F.get("starts", kind)
    block_end = F.get("starts", kind + 1)
    partner_start = F.expr("starts[IF(kind = 0, 1, 0)]")
    partner_end = F.expr("starts[IF(kind = 2, 2, 3)]")
    return (
        members.join(block_offsets, "group")
        .withColumn(
            "block", block_start + F.pmod(F.hash("set_id"), block_end - block_start)
        )
        .withColumn(
            "partner",
            F.explode(
                F.when(
                    partner_start < partner_end,
                    F.sequence(partner_start, partner_end - 1),
                )
            ),
        )
        .withColumns(
            {
                "low": F.least(block, partner),
                "high": F.greatest(block, partner),
                "second": block > partner,
            }
        )
    )


def collect_tiles(tiled_dfs: Sequence[DataFrame], columns: Sequence[str]) -> DataFrame:
    """Union the inputs and return one row per tile, with its members' ``columns`` collected into a list."""
    tile_key = ["group", "low", "high"]
    members = tiled_dfs[0].select(*tile_key, "second", *columns)
    for df in tiled_dfs[1:]:
        members = members.union(df.select(*members.columns))
    tiles = (
        repartition_for_parallelism(members, *tile_key)
        .groupBy(*tile_key)
        .agg(F.collect_list(F.struct("second", *columns)).alias("members"))
    )
    return tiles.select((F.col("low") == F.col("high")).alias("one_block"), "members")


def iter_tile_sides(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each tile's left and right indices into the batch's flattened members.

    A single-block tile uses the same array for both sides. Tiles with an empty side are skipped.
    """
    is_right = batch["members"].flatten().field("second").to_numpy(zero_copy_only=False)
    offsets = lengths_to_offsets(batch["members"].value_lengths().to_numpy()).tolist()
    for is_single_block, start, end in zip(
        batch["one_block"].to_pylist(), offsets, offsets[1:]
    ):
        indices = np.arange(start, end)
        left, right = (
            (indices, indices)
            if is_single_block
            else (indices[~is_right[indices]], indices[is_right[indices]])
        )
        if len(left) and len(right):
            yield left, right
