"""Near-duplicate detection and removal using a Jaccard similarity self-join on word shingles.

1. Deduplicate identical shingle sets, keeping a count of their copies.
2. Group sets that are likely to be similar into candidate clusters with ``chosen_paths``.
3. Compare the full sets within each cluster, so every reported link (similar pair) is verified exactly.
4. Compute duplicate classes as the connected components of those links.

Each task counts its links and reduces them to star edges locally, so pairs are never materialized as rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatewise.functions.numeric import coalesce_zero
from slatewise.llm.arrays import flatten_list_array, lengths_to_offsets, to_list_array
from slatewise.llm.chosen_paths import find_candidate_edges
from slatewise.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    compute_star_edges,
)
from slatewise.llm.shingles import (
    compute_fingerprints,
    compute_intersection_sizes,
    compute_shingle_sets,
    compute_minhash_sketches,
)
from slatewise.llm.tables import document_key
from slatewise.llm.texts import map_texts
from slatewise.llm.tiles import (
    collect_tiles,
    split_groups_into_tiles,
    iter_tile_sides,
    tile_whole_groups,
)
from slatewise.operators.frames import broadcast_if_small, join_lookup, lookup_table
from slatewise.sources.folders import materialize

_LINK_SCHEMA = f"{EDGE_SCHEMA}, n_links bigint"
# Prevents floating-point rounding from dropping pairs exactly at the threshold.
_TOLERANCE = 1e-9
# Sets with more shingles than this count as multiple members when sizing blocks.
_SHINGLES_PER_MEMBER = 512


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Similarity and partitioning settings for the Jaccard self-join.

    ``recall`` is the probability of finding an isolated pair exactly at the threshold. Buckets of up to ``bucket_size``
    sets are not split further, and each task compares two blocks of about ``block_size`` sets. Neither size limits
    which pairs are found.
    """

    n_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    bucket_size: int = 128
    block_size: int = 1024
    seed: int = 0


def _add_sketches(docs: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    def compute_sketches(texts: pa.Array) -> list[pa.Array]:
        shingle_sets = compute_shingle_sets(texts, config.n_words)
        return [
            compute_fingerprints(shingle_sets),
            compute_minhash_sketches(shingle_sets, config.seed),
        ]

    keyed_docs = docs.select(document_key(docs).alias("key"), "text")
    return map_texts(
        keyed_docs, compute_sketches, "fingerprint binary, sketch binary"
    ).drop("text")


def _add_shingles(docs: DataFrame, members: DataFrame, n_words: int) -> DataFrame:
    """Recompute shingles for the cluster members, which is cheaper than storing them for the whole corpus."""

    def compute_shingles(texts: pa.Array) -> list[pa.Array]:
        shingle_sets = compute_shingle_sets(texts, n_words)
        sizes = np.array([len(shingle_set) for shingle_set in shingle_sets], np.int64)
        return [
            to_list_array(
                np.concatenate(shingle_sets).view(np.int64), lengths_to_offsets(sizes)
            ),
            sizes,
        ]

    member_texts = join_lookup(
        docs.select(document_key(docs).alias("key"), "text"), members, "key", "inner"
    ).drop("key")
    return map_texts(
        member_texts.dropDuplicates(["set_id"]),
        compute_shingles,
        "shingles array<bigint>, size bigint",
    ).drop("text")


def _compute_exact_links(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield one row per tile and linked member, with its local component root and its number of linked documents."""
    for batch in batches:
        members = batch["members"].flatten()
        set_ids = members.field("set_id").to_numpy()
        copies = members.field("copies").to_numpy()
        shingles, offsets = flatten_list_array(members.field("shingles"))
        sizes = np.diff(offsets)
        root_ids = set_ids.copy()
        n_links = np.zeros(len(set_ids), np.int64)
        for left, right in iter_tile_sides(batch):
            left_sets = [shingles[offsets[i] : offsets[i + 1]] for i in left]
            right_sets = (
                left_sets
                if left is right
                else [shingles[offsets[j] : offsets[j + 1]] for j in right]
            )
            intersection_sizes = compute_intersection_sizes(left_sets, right_sets)
            is_linked = (
                intersection_sizes
                >= threshold * (sizes[left, None] + sizes[right] - intersection_sizes)
                - _TOLERANCE
            )
            src, dst = np.nonzero(np.triu(is_linked, 1) if left is right else is_linked)
            src, dst = left[src], right[dst]
            np.add.at(n_links, src, copies[dst])
            np.add.at(n_links, dst, copies[src])
            leaves, roots = compute_star_edges(src, dst)
            root_ids[leaves] = set_ids[roots]
        yield pa.record_batch(
            [set_ids, root_ids, n_links], ["node", "other", "n_links"]
        ).filter(n_links > 0)


def _settle_by_consensus(members: DataFrame, threshold: float) -> DataFrame:
    """Flag members as ``settled`` if they are within half the maximum Jaccard distance of their cluster's consensus.

    The consensus is the set of shingles present in a majority of the cluster's members. By the triangle inequality,
    any two settled members of a cluster are linked. Also adds ``n_own``, the number of shingles unique to a member
    within its cluster.
    """
    shingle_counts = (
        members.select(
            "group", "n_members", "set_id", F.explode("shingles").alias("shingle")
        )
        .groupBy("group", "n_members", "shingle")
        .agg(F.count("*").alias("count"), F.min("set_id").alias("set_id"))
        .filter("count = 1 OR 2 * count > n_members")
    )
    summary = materialize(
        shingle_counts.groupBy(
            "group", F.expr("IF(count = 1, set_id, NULL) AS set_id")
        ).agg(
            F.count("*").alias("n_own"),
            F.expr("collect_list(IF(count > 1, shingle, NULL)) AS centre"),
        )
    )
    members = join_lookup(
        members, summary.filter("set_id IS NULL").select("group", "centre"), "group"
    )
    members = join_lookup(members, summary.select("set_id", "n_own").dropna(), "set_id")
    intersection_size = F.size(F.array_intersect("shingles", "centre"))
    is_near_consensus = intersection_size >= (1 + threshold) / 2 * (
        F.col("size") + F.size("centre") - intersection_size
    )
    return materialize(
        members.withColumn(
            "settled", F.col("centre").isNotNull() & is_near_consensus
        ).drop("centre")
    )


def _find_cluster_links(members: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Return all within-cluster links as (node, other, n_links), with a few rows per set.

    ``members`` should already be materialized.
    """

    def compare_tiles(tiled_dfs: list[DataFrame]) -> DataFrame:
        tiles = collect_tiles(tiled_dfs, ["set_id", "copies", "shingles"])
        return tiles.mapInArrow(
            lambda batches: _compute_exact_links(batches, config.threshold),
            _LINK_SCHEMA,
        )

    load = (
        F.greatest(F.col("size") / _SHINGLES_PER_MEMBER, F.lit(1)) / config.block_size
    )
    cluster_stats = members.groupBy("group").agg(
        F.count("*").alias("n_members"), F.sum(load).alias("load")
    )
    large_clusters = lookup_table(cluster_stats.filter(F.col("load") > 1))
    if large_clusters.isEmpty():
        return compare_tiles([tile_whole_groups(members)])

    large_cluster_members = _settle_by_consensus(
        members.join(large_clusters, "group"), config.threshold
    )
    core_members = large_cluster_members.filter("settled").select(
        "group", "set_id", "copies"
    )
    core_stats = core_members.groupBy("group").agg(
        F.min("set_id").alias("hub"), F.sum("copies").alias("total")
    )
    core_links = join_lookup(core_members, core_stats, "group", "inner").select(
        "set_id", "hub", F.col("total") - F.col("copies")
    )
    small_cluster_tiles = tile_whole_groups(
        members.join(large_clusters, "group", "left_anti")
    )
    # Lower bound on the overlap of two linked sets, based on the size of the smaller one. Pages that share a
    # template but have their own content fall below it.
    min_overlap = (
        2 * config.threshold / (1 + config.threshold) * F.col("size") - _TOLERANCE
    )
    below_min_overlap = F.col("size") - coalesce_zero("n_own") < min_overlap
    return compare_tiles(
        [
            small_cluster_tiles,
            split_groups_into_tiles(large_cluster_members, load, below_min_overlap),
        ]
    ).union(core_links)


def _assign_duplicate_classes(docs: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Return ``key``, ``first`` (the minimum key in the class), ``class_size`` and ``n_links`` for each input row."""
    doc_sketches = materialize(_add_sketches(docs, config))
    distinct_sets = materialize(
        doc_sketches.groupBy("fingerprint")
        .agg(
            F.min("key").alias("key"),
            F.count("*").alias("copies"),
            F.first("sketch").alias("sketch"),
        )
        .withColumn("set_id", F.monotonically_increasing_id())
    )
    set_keys = distinct_sets.select("set_id", "key", "copies")

    edges = find_candidate_edges(
        distinct_sets,
        config.threshold,
        config.recall,
        config.bucket_size,
        config.block_size,
        config.seed,
    )
    clusters = (
        connected_components(materialize(edges))
        .toDF("set_id", "group")
        .join(set_keys, "set_id")
    )
    links = materialize(
        _find_cluster_links(
            materialize(_add_shingles(docs, clusters, config.n_words)), config
        )
    )

    link_counts = links.groupBy(F.col("node").alias("set_id")).agg(
        F.sum("n_links").alias("n_links")
    )
    linked_sets = materialize(
        connected_components(links)
        .toDF("set_id", "component")
        .join(link_counts, "set_id")
        .join(set_keys, "set_id")
    )
    classes = linked_sets.groupBy("component").agg(
        F.min("key").alias("first"), F.sum("copies").alias("class_size")
    )
    set_classes = distinct_sets.join(
        join_lookup(linked_sets.drop("key", "copies"), classes, "component"),
        "set_id",
        "left",
    ).select(
        "fingerprint",
        F.coalesce("first", "key").alias("first"),
        F.coalesce("class_size", "copies").alias("class_size"),
        (coalesce_zero("n_links") + F.col("copies") - 1).alias("n_links"),
    )
    return join_lookup(
        doc_sketches, set_classes.filter(F.col("n_links") > 0), "fingerprint"
    ).select(
        "key",
        F.coalesce("first", "key").alias("first"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        coalesce_zero("n_links").alias("n_links"),
    )


def find_jaccard_classes(
    docs: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``n_links`` for each (doc_id, text) input row.

    ``class_id`` is the minimum ID in the class, and ``n_links`` is the number of other rows with similarity at or
    above the threshold. Case and punctuation are ignored. A text with fewer than ``n_words`` words matches only texts
    with the same words, and a text with no words matches only identical text. Null text is treated as empty.

    Duplicate rows count as separate copies. Rows with a null ID are included, but ``class_id`` is null only if every
    ID in the class is null. Other columns are ignored, and empty input produces empty output.
    """
    classes = _assign_duplicate_classes(docs, config)
    return classes.select(
        "key.doc_id", F.col("first.doc_id").alias("class_id"), "class_size", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Keep the row with the minimum ID in each class from ``find_jaccard_classes``, preserving all columns.

    Ties between rows with the same ID and text are broken by a row hash, so the result is deterministic.
    """
    is_canonical = F.col("key") == F.col("first")
    key_counts = (
        _assign_duplicate_classes(docs, config)
        .filter(F.col("n_links") > 0)
        .groupBy("key", is_canonical.alias("stays"))
        .count()
    )
    duplicate_keys = materialize(
        key_counts.filter(~F.col("stays") | (F.col("count") > 1))
    )

    def filter_by_keys(keys: DataFrame, how: str) -> DataFrame:
        return docs.join(
            broadcast_if_small(keys), document_key(docs) == duplicate_keys["key"], how
        )

    unique_docs = filter_by_keys(duplicate_keys, "left_anti")
    tied_keys = duplicate_keys.filter("stays")
    if tied_keys.isEmpty():
        return unique_docs
    canonical_row = F.min_by(F.struct("*"), F.xxhash64(F.to_json(F.struct("*"))))
    deduplicated_ties = (
        filter_by_keys(tied_keys, "left_semi")
        .groupBy(document_key(docs))
        .agg(canonical_row.alias("row"))
    )
    return unique_docs.union(deduplicated_ties.select("row.*"))
