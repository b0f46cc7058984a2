"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration merges every node into its smallest neighbour and relabels the merged nodes pseudo-randomly, so even a
long chain converges in a logarithmic number of iterations. Each task first contracts its own edges locally, which
reduces the edges of high-degree nodes before any shuffle. Every iteration is materialized.
"""

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatewise.operators.frames import broadcast_if_small
from slatewise.sources.folders import materialize

EDGE_SCHEMA = "node bigint, other bigint"
EDGES_PER_TASK = 500_000

_MAX_BUFFERED_BATCHES = 256


def compute_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge set with the same connectivity, linking each node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right, roots = (
        endpoints[: len(left)],
        endpoints[len(left) :],
        np.arange(len(nodes)),
    )
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    is_leaf = roots != np.arange(len(nodes))
    return nodes[is_leaf], nodes[roots[is_leaf]]


def _reduce_to_star_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce a partition to star edges, a bounded number of batches at a time. Isolated nodes keep their self-loops."""
    while buffered_batches := list(islice(batches, _MAX_BUFFERED_BATCHES)):
        left, right = (
            column.to_numpy()
            for column in pa.Table.from_batches(buffered_batches).columns
        )
        self_loops = np.unique(left[left == right])
        yield pa.record_batch(
            [
                np.append(endpoints, self_loops)
                for endpoints in compute_star_edges(left, right)
            ],
            ["node", "other"],
        )


def _hash_node_id(node: Column) -> Column:
    """Hash a node id. xxHash64 is a bijection on 64-bit integers, so distinct ids never collide."""
    return F.xxhash64(node)


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return (node, component) for materialized (node, other) edges of non-null integers. Labels are arbitrary."""
    edges = edges.select("node", "other")
    mappings = []
    while (n_edges := edges.count()) or not mappings:
        # Use fewer partitions as the graph shrinks, so each task can contract more of the remaining graph locally.
        n_partitions = max(1, math.ceil(n_edges / edges_per_task))
        edges = materialize(
            edges.coalesce(n_partitions).mapInArrow(_reduce_to_star_edges, EDGE_SCHEMA)
        )
        endpoints = edges.select(
            F.explode(F.array("node", "other")).alias("end"),
            F.least("node", "other").alias("least"),
        )
        mapping = (
            endpoints.groupBy("end")
            .agg(_hash_node_id(F.min("least")))
            .toDF("node", "component")
        )
        mappings.append(materialize(mapping.coalesce(n_partitions)))
        label_lookup = broadcast_if_small(mappings[-1])
        edges = materialize(
            edges.join(label_lookup.toDF("node", "left"), "node")
            .join(label_lookup.toDF("other", "right"), "other")
            .filter(F.col("left") != F.col("right"))
            .select(
                F.greatest("left", "right").alias("node"),
                F.least("left", "right").alias("other"),
            )
            .distinct()
            .coalesce(n_partitions)
        )

    # Rehash components that converged early as many times as the others, so that labels cannot collide.
    components = mappings.pop()
    converged_label = F.col("merged")
    for mapping in reversed(mappings):
        converged_label = _hash_node_id(converged_label)
        components = materialize(
            mapping.toDF("node", "merged")
            .join(
                broadcast_if_small(components).toDF("merged", "later"), "merged", "left"
            )
            .select("node", F.coalesce("later", converged_label).alias("component"))
        )
    return components
