"""Mine retrieval training triples: an anchor, a similar same-label positive, and a hard negative with another label.

Spark performs the first step of Sort-Tile-Recursive packing: rows are sorted by label and first coordinate and split
into equal-sized shards, regardless of label or vector skew. Anchors are split into blocks the same way. Each task
bulk-loads one shard into an R-tree and queries it with one block, and the per-shard results are merged. The positive
search only covers block-shard pairs that share a label. Vectors are never collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slatewise.functions.numeric import int_divide
from slatewise.llm.arrays import flatten_list_array, concat_ranges
from slatewise.llm.exact_scores import (
    fail_on_overflow,
    scale_and_floor,
    clip_to_int64,
    to_python_ints,
)
from slatewise.llm.rtree import Points, RTree, ScoreWindows, sort_tile_recursive
from slatewise.operators.frames import join_lookup, repartition_for_parallelism
from slatewise.operators.ordering import add_running_totals
from slatewise.session import run_concurrently
from slatewise.sources.folders import materialize, materialize_result

VALUES_PER_TASK = 2**19

_ANCHORS_PER_QUEUE = 256
# Below this squared norm, every partial sum of an inner product is exact in double precision.
_EXACT_DOUBLE_LIMIT = 2.0**52


@dataclass(frozen=True)
class MiningConfig:
    """Mining settings. A negative must score between ``least_percent`` and ``most_percent`` of its positive's score.

    Rows that score higher may be false negatives.
    """

    n_positives: int = 5
    n_negatives: int = 3
    least_percent: int = 50
    most_percent: int = 95
    scale: int = 256

    def __post_init__(self):
        if (
            min(self.n_positives, self.n_negatives) < 1
            or not 0 <= self.least_percent <= self.most_percent <= 100
        ):
            raise ValueError(
                "Ask for at least one positive and one negative, between 0 and 100 percent"
            )


def _to_points(table: pa.Table, labels: pa.Array, n_dims: int) -> Points:
    values, offsets = flatten_list_array(table["vector"].combine_chunks())
    vectors = np.zeros((table.num_rows, n_dims))
    vectors[np.arange(n_dims) < np.diff(offsets)[:, None]] = values
    return Points(
        table["id"].to_numpy(),
        pc.index_in(table["label"], labels).fill_null(-1).to_numpy(),
        vectors,
    )


def _split_by_norm(points: Points) -> list[tuple[bool, np.ndarray]]:
    """Return (flag, row indices) groups. The flag marks rows whose bounding-box score bounds are exact in doubles."""
    fits_double = np.abs(points.vectors).max(axis=1) < np.sqrt(
        _EXACT_DOUBLE_LIMIT / points.vectors.shape[1]
    )
    return [
        (flag, np.flatnonzero(fits_double == flag)) for flag in np.unique(fits_double)
    ]


def _search_block(
    block: pa.Table, shard: pa.Table, k: int, same_label: bool
) -> Iterator[tuple[np.ndarray, ...]]:
    n_dims = max(
        1,
        *(
            pc.max(pc.list_value_length(table["vector"])).as_py()
            for table in (block, shard)
        ),
    )
    all_anchors, all_candidates = (
        _to_points(table, shard["label"].unique(), n_dims) for table in (block, shard)
    )
    (lows, offsets), (highs, _) = (
        flatten_list_array(block[bound_col].combine_chunks())
        for bound_col in ("lows", "highs")
    )
    if same_label:
        lows = np.full(len(lows), -np.inf)
        highs = np.full(len(highs), np.inf)

    for (anchors_fit_double, anchor_idx), (
        candidates_fit_double,
        candidate_idx,
    ) in product(_split_by_norm(all_anchors), _split_by_norm(all_candidates)):
        anchors, candidates = all_anchors.take(anchor_idx), all_candidates.take(
            candidate_idx
        )
        if not (anchors_fit_double and candidates_fit_double):
            anchors, candidates = (
                points._replace(vectors=to_python_ints(points.vectors))
                for points in (anchors, candidates)
            )
        tree = RTree(candidates)
        dtype = candidates.vectors.dtype
        # Nearby anchors visit the same bounding boxes first, so they share a priority queue.
        for batch_idx in sort_tile_recursive(anchors.vectors, _ANCHORS_PER_QUEUE):
            starts = offsets[anchor_idx[batch_idx]]
            counts = np.diff(offsets)[anchor_idx[batch_idx]]
            window_idx = concat_ranges(starts, counts)
            window_anchors = np.repeat(np.arange(len(batch_idx)), counts)
            windows = ScoreWindows(
                window_anchors,
                lows[window_idx].astype(dtype),
                highs[window_idx].astype(dtype),
            )
            matched_windows, ids, scores = tree.search(
                anchors.take(batch_idx), windows, k, same_label
            )
            yield anchors.ids[batch_idx][window_anchors[matched_windows]], window_idx[
                matched_windows
            ] - starts[window_anchors[matched_windows]], ids, clip_to_int64(scores)


def _search_windows(
    blocks_df: DataFrame, shards_df: DataFrame, k: int, same_label: bool
) -> DataFrame:
    """Return the top ``k`` matches per score window as (anchor_id, 0-based window, 1-based rank, id, score).

    A same-label search uses a single unbounded window.
    """
    output_cols = ["anchor_id", "window", "id", "score"]

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        matches = (
            _search_block(block, shard, k, same_label)
            if block.num_rows and shard.num_rows
            else ()
        )
        return pa.table(
            [
                np.concatenate(column)
                for column in zip([np.zeros(0, np.int64)] * 4, *matches)
            ],
            output_cols,
        )

    # Aliasing creates new column references, so the two sides of the cogroup are not ambiguous.
    aliased_dfs = (
        df.select([F.col(name).alias(name) for name in df.columns])
        for df in (blocks_df, shards_df)
    )
    grouped_blocks, grouped_shards = (
        repartition_for_parallelism(df, "block", "shard").groupBy("block", "shard")
        for df in aliased_dfs
    )
    matches_df = grouped_blocks.cogroup(grouped_shards).applyInArrow(
        search_tile, ", ".join(f"{name} bigint" for name in output_cols)
    )
    rank = F.row_number().over(
        Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    )
    return (
        matches_df.withColumn("rank", rank)
        .filter(F.col("rank") <= k)
        .withColumn("score", fail_on_overflow("score"))
    )


def _partition_vectors(
    df: DataFrame, scale: int, partition_col: str, values_per_task: int
) -> DataFrame:
    """Materialize one valid (id, label, vector) row per id, with its partition number in ``partition_col``."""

    def build() -> DataFrame:
        quantized_df = df.select(
            F.col("id").cast("bigint"),
            "label",
            scale_and_floor("vector", scale).alias("vector"),
        )
        valid_df = quantized_df.filter(
            "id IS NOT NULL AND label IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
        )
        deduplicated_df = valid_df.groupBy("id").agg(
            F.max(F.struct("label", "vector")).alias("row")
        )
        materialized_df = materialize(
            deduplicated_df.selectExpr("id", "row.*", "get(row.vector, 0) AS lead")
        )
        offsets_df, _ = add_running_totals(
            materialized_df, ["label", "lead", "id"], {"end": F.size("vector") + 1}
        )
        return offsets_df.select(
            "id",
            "label",
            "vector",
            int_divide(F.col("end") - 1, values_per_task).alias(partition_col),
        )

    return materialize_result(df.sparkSession, build)


def _replicate_by_label(
    df: DataFrame, other_df: DataFrame, partition_col: str
) -> DataFrame:
    return join_lookup(
        df, other_df.select("label", partition_col).distinct(), "label", "inner"
    )


def _replicate_to_all_partitions(
    df: DataFrame, other_df: DataFrame, partition_col: str
) -> DataFrame:
    return df.withColumn(
        partition_col,
        F.expr(
            f"explode(sequence(0L, {other_df.agg(F.max(partition_col)).first()[0] or 0}L))"
        ),
    )


def mine_hard_negatives(
    anchors_df: DataFrame,
    corpus_df: DataFrame,
    config: MiningConfig = MiningConfig(),
    values_per_task: int = VALUES_PER_TASK,
) -> DataFrame:
    """Return exact triples as (anchor_id, positive_id, 1-based rank, negative_id, positive_score, negative_score).

    Both inputs need ``id``, ``label`` and ``vector`` columns; other columns are ignored. The score is the inner product
    after quantizing each component to ``floor(scale * x)``. An anchor's positives are the top-scoring other rows with
    its label. Each positive is paired with the top-scoring rows of other labels within its score window, so a positive
    that scores below zero gets no negatives. Ties are broken by the smaller id.

    Rows are dropped if they contain a null or a component that is not finite after scaling. Rows are deduplicated by
    id, keeping the greatest (label, vector). Shorter vectors are zero-padded. Ranking is exact at any magnitude; the
    job fails only if a positive's score overflows a long. If either input is empty, the result is empty.
    """
    inputs = [(anchors_df, "block"), (corpus_df, "shard")]
    steps = [
        lambda df=df, partition_col=partition_col: _partition_vectors(
            df, config.scale, partition_col, values_per_task
        )
        for df, partition_col in inputs
    ]
    blocks_df, shards_df = run_concurrently(corpus_df.sparkSession, steps)

    placeholder_bounds = {bound_col: F.lit([0]) for bound_col in ("lows", "highs")}
    queries_df = _replicate_by_label(blocks_df, shards_df, "shard").withColumns(
        placeholder_bounds
    )
    matches_df = _search_windows(
        queries_df,
        _replicate_by_label(shards_df, blocks_df, "block"),
        config.n_positives,
        same_label=True,
    )
    positives_df = materialize(
        matches_df.selectExpr(
            "anchor_id",
            "rank - 1L AS window",
            "id AS positive_id",
            "score AS positive_score",
            f"bigint(ceil(score * 0.01 * {config.least_percent})) AS low",
            f"bigint(floor(score * 0.01 * {config.most_percent})) AS high",
        )
    )

    sorted_windows = F.sort_array(F.collect_list(F.struct("window", "low", "high")))
    by_anchor = positives_df.groupBy(F.col("anchor_id").alias("id"))
    queries_df = blocks_df.join(
        by_anchor.agg(
            sorted_windows["low"].alias("lows"), sorted_windows["high"].alias("highs")
        ),
        "id",
    )
    negatives_df = _search_windows(
        _replicate_to_all_partitions(queries_df, shards_df, "shard"),
        _replicate_to_all_partitions(shards_df, blocks_df, "block"),
        config.n_negatives,
        same_label=False,
    )
    return negatives_df.join(positives_df, ["anchor_id", "window"]).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )
