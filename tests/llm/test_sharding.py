import itertools
import random
import zlib
from collections import defaultdict

import pytest

from slatewise.llm.jobs import document_shards
from slatewise.llm.sharding import (
    add_hilbert_index,
    assign_hilbert_shards,
    quantize_by_rank,
    write_shards,
)
from tests.helpers import read_table_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, table, write_corpus


def assert_shards_balanced_and_contiguous(rows, n_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    sizes = [len(slots_by_shard[shard]) for shard in range(n_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    hilbert_indices = [
        row["curve"]
        for row in sorted(rows, key=lambda row: (row["shard"], row["slot"]))
    ]
    assert hilbert_indices == sorted(hilbert_indices)


@pytest.mark.parametrize("axes, bits", [("x", 3), ("xy", 4), ("xyz", 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, axes, bits):
    cells = [
        (list(cell), *cell)
        for cell in itertools.product(range(2**bits), repeat=len(axes))
    ]
    grid_df = table(
        spark, cells, "cell array<int>, " + ", ".join(f"{axis} bigint" for axis in axes)
    )
    curve = (
        add_hilbert_index(grid_df, list(axes), bits, "place").orderBy("place").collect()
    )
    assert [row.place for row in curve] == list(range(len(cells)))
    assert all(
        sum(abs(a - b) for a, b in zip(prev.cell, curr.cell)) == 1
        for prev, curr in zip(curve, curve[1:])
    )


def reference_hilbert_curve(bits: int) -> list[tuple[int, int]]:
    """Build a 2D Hilbert curve recursively from four copies of the lower-order curve, mirroring the first and last."""
    if not bits:
        return [(0, 0)]
    subcurve = reference_hilbert_curve(bits - 1)
    side = 2 ** (bits - 1)
    upper_half = [(x + shift, y + side) for shift in (0, side) for x, y in subcurve]
    return (
        [(y, x) for x, y in subcurve]
        + upper_half
        + [(2 * side - 1 - y, side - 1 - x) for x, y in subcurve]
    )


def test_shards_and_slots_match_reference_hilbert_sort(spark):
    rng = random.Random(0)
    curve = reference_hilbert_curve(4)
    rows = [
        (row_id, rng.choice("aaaabcdefg"), int(rng.paretovariate(0.5)))
        for row_id in range(500)
    ]

    def get_cell(row):
        return tuple(
            16 * sum(other[axis] < row[axis] for other in rows) // 500
            for axis in (1, 2)
        )

    ranked_rows = enumerate(
        sorted(rows, key=lambda row: (curve.index(get_cell(row)), row[0]))
    )
    shard_groups = itertools.groupby(
        ranked_rows, lambda ranked_row: ranked_row[0] * 7 // 500
    )
    expected = {
        row[0]: (shard, slot)
        for shard, group in shard_groups
        for slot, (_, row) in enumerate(group)
    }
    sharded_df = assign_hilbert_shards(
        table(spark, rows, "id int, kind string, size bigint"),
        ["kind", "size"],
        7,
        ["id"],
        4,
    )
    assert {row.id: (row.shard, row.slot) for row in sharded_df.collect()} == expected


def test_document_shards_sizes_null_text_as_empty(spark, tmp_path):
    rows = document_shards(
        spark, write_corpus(tmp_path, documents=list(enumerate(EDGE_CASE_TEXTS)))
    ).collect()
    assert [row.size for row in sorted(rows)] == [
        len((text or "").encode()) + 1 for text in EDGE_CASE_TEXTS
    ]
    assert_shards_balanced_and_contiguous(rows, 16)


def test_quantize_by_rank_uses_fraction_of_smaller_values(spark):
    values = [None, None, "a", "a", "a", "a", "b", "c"]
    quantized_df = quantize_by_rank(
        table(spark, list(enumerate(values)), "n int, value string"), ["value"], bits=2
    )
    assert [row.value for row in quantized_df.orderBy("n").collect()] == [
        0,
        0,
        1,
        1,
        1,
        1,
        3,
        3,
    ]


def test_filter_on_either_dimension_prunes_most_shards(spark, tmp_path):
    points_df = spark.range(4_096).selectExpr("id % 64 AS x", "exp(id div 64) AS y")
    written_df = write_shards(
        assign_hilbert_shards(points_df, ["x", "y"], 16), ["x", "y"], str(tmp_path)
    )
    assert_shards_balanced_and_contiguous(written_df.collect(), 16)
    bounds_df = spark.read.parquet(str(tmp_path / "bounds"))
    assert (
        bounds_df.filter("min_x <= 20 AND max_x >= 20").count()
        == bounds_df.filter("min_y <= 2 AND max_y >= 2").count()
        == 4
    )


def test_handles_nulls_duplicates_and_column_name_collisions(spark, tiny_slices):
    rows = (
        [(1, "hot", 1.0, "x", "y")] * 60
        + [(None,) * 5] * 9
        + [(n, "", float("nan"), "x", "y") for n in range(8)]
    )
    schema = "doc_id int, `the.source` string, row double, shard string, copy string"
    sharded_df = assign_hilbert_shards(
        table(spark, rows, schema), ["the.source", "row"], 5, ties=["doc_id"]
    )
    assert sharded_df.columns == [
        "doc_id",
        "the.source",
        "row",
        "copy",
        "curve",
        "shard",
        "slot",
    ]
    assert_shards_balanced_and_contiguous(result := sharded_df.collect(), 5)
    assert len(result) == len(rows)
    assert assign_hilbert_shards(table(spark, [], schema), ["row"], 5).count() == 0


def test_document_shards_assigns_size_checksum_and_shard_to_every_document(
    spark, small
):
    rows = document_shards(spark, small).collect()
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_table_rows(small, "documents")
    }
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == {
        doc_id: (len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert {(row.law, row.grown_shard) for row in rows} == {("rows", None)}
    assert_shards_balanced_and_contiguous(rows, 16)
