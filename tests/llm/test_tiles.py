from collections import Counter
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from slatewise.llm.tiles import collect_tiles, split_groups_into_tiles
from tests.helpers import settings

KINDS = ["settled"] * 300 + ["open"] * 60 + ["aloof"] * 40


def enumerate_tile_pairs(tile) -> list[tuple[int, int]]:
    blocks = [
        [member.set_id for member in tile.members if member.second == is_second]
        for is_second in (False, True)
    ]
    return [
        tuple(sorted(pair))
        for pair in (combinations(blocks[0], 2) if tile.one_block else product(*blocks))
    ]


@pytest.mark.parametrize("n_tasks, n_tiles", [(1, range(6, 7)), (32, range(32, 65))])
def test_tiles_cover_each_required_pair_once_and_scale_with_task_count(
    spark, n_tasks, n_tiles
):
    members_df = spark.range(len(KINDS)).selectExpr(
        "7 AS group", "id AS set_id", f"id < {KINDS.index('open')} AS settled"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": n_tasks}):
        tiled = split_groups_into_tiles(
            members_df, F.lit(1 / 256), aloof=F.col("set_id") >= KINDS.index("aloof")
        )
        pairs_per_tile = [
            enumerate_tile_pairs(tile)
            for tile in collect_tiles([tiled], ["set_id"]).collect()
        ]
    expected_pairs = [
        (a, b)
        for a, b in combinations(range(len(KINDS)), 2)
        if KINDS[a] != KINDS[b] or KINDS[a] == "open"
    ]
    assert Counter(pair for pairs in pairs_per_tile for pair in pairs) == Counter(
        expected_pairs
    )
    assert (
        len(pairs_per_tile) in n_tiles
        and max(map(len, pairs_per_tile)) < 3 * len(expected_pairs) / n_tasks
    )
