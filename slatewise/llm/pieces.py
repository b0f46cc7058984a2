"""SentencePiece segmentation sampling by forward filtering and backward sampling (Kudo, 2018), and decoding.

A text's lattice has an edge for every piece at every position where it matches. The forward pass sums the weights of
all paths to each node. The backward pass samples each edge in proportion to its share of that sum, which draws paths
from the exact distribution. Each random draw is a hash of the seed, the row's key and the position in the text, so a
segmentation does not depend on partitioning, batching or retries.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from slatewise.llm.arrays import (
    GOLDEN_GAMMA,
    RankedBits,
    flatten_string_array,
    splitmix64_mix,
    lengths_to_offsets,
    concat_ranges,
    iter_row_ranges,
    to_binary_array,
    to_list_array,
)
from slatewise.llm.texts import Chunks, map_texts

_SPACE_MARKER = "▁"
# Low enough that byte fallback is sampled only where no piece covers the character.
_BYTE_LOG_WEIGHT = -1000.0
_IDS_PER_BATCH = 2**19
# With this few paths left, vectorised backward steps cost more than sampling at every remaining byte at once.
_FEW_PATHS = 16


class PieceVocabulary(NamedTuple):
    """A model's pieces as bytes, with space markers replaced by spaces, and a trie over them.

    Bit ``256 * node + byte`` of ``branches`` is set if the node has that child. Nodes are numbered in the order of
    those bits, so the rank of the bit identifies the child.
    """

    data: np.ndarray
    offsets: np.ndarray
    log_probabilities: np.ndarray
    is_byte: np.ndarray
    branches: RankedBits
    piece_at: np.ndarray
    joined_pairs: np.ndarray

    @classmethod
    def load(cls, path: str) -> "PieceVocabulary":
        """Load a SentencePiece model with byte fallback.

        Unigram scores are log probabilities. BPE scores are integers that only rank the pieces, so they are converted
        to probabilities using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=path)
        ids = list(range(model.get_piece_size()))
        is_byte = np.array(model.is_byte(ids))
        scores = np.array(model.get_score(ids))
        if is_byte.sum() != 256:
            raise ValueError(
                f"{path} has no byte fallback, so it cannot encode every text without loss"
            )
        is_special = (
            np.array(model.is_control(ids))
            | model.is_unknown(ids)
            | model.is_unused(ids)
        )
        piece_bytes = [
            (
                b""
                if skip
                else (
                    bytes.fromhex(piece[3:5])
                    if is_raw_byte
                    else piece.replace(_SPACE_MARKER, " ").encode()
                )
            )
            for piece, is_raw_byte, skip in zip(
                model.id_to_piece(ids), is_byte, is_special
            )
        ]
        if np.array_equal(scores, np.round(scores)):
            zipf_weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
            scores = np.log(zipf_weights / zipf_weights[~(is_byte | is_special)].sum())

        # A regular single-byte piece overrides the byte fallback piece.
        bytes_to_id = {
            piece_bytes[piece]: piece
            for piece in np.argsort(~is_byte, kind="stable")
            if piece_bytes[piece]
        }
        prefixes = sorted(
            {token[:end] for token in bytes_to_id for end in range(len(token) + 1)},
            key=lambda p: (len(p), p),
        )
        prefix_to_node = {prefix: node for node, prefix in enumerate(prefixes)}
        branches = np.zeros(256 * len(prefixes), bool)
        joined_pairs = np.zeros(2**16, bool)
        branches[
            [256 * prefix_to_node[prefix[:-1]] + prefix[-1] for prefix in prefixes[1:]]
        ] = True
        joined_pairs[
            [256 * prefix[-2] + prefix[-1] for prefix in prefixes if len(prefix) > 1]
        ] = True
        piece_at = np.array(
            [bytes_to_id.get(prefix, -1) for prefix in prefixes], np.int32
        )
        data, offsets = flatten_string_array(pa.array(piece_bytes))
        return cls(
            data,
            offsets,
            scores,
            is_byte,
            RankedBits.of(branches),
            piece_at,
            joined_pairs,
        )

    def occurrences(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the last-byte positions and ids of all piece matches in the strings, grouped by length from 1."""
        positions = np.arange(len(data))
        string_ends = np.repeat(offsets[1:], np.diff(offsets))
        nodes, matches = np.zeros(len(data), np.int64), []
        while len(positions):
            bits = nodes << 8 | data[positions]
            active = np.flatnonzero(self.branches.at(bits))
            positions = positions[active]
            nodes = self.branches.rank(bits[active]) + 1
            pieces = self.piece_at[nodes]
            terminal = np.flatnonzero(pieces >= 0)
            matches.append((positions[terminal], pieces[terminal]))
            in_bounds = np.flatnonzero(positions + 1 < string_ends[positions])
            positions = positions[in_bounds] + 1
            nodes = nodes[in_bounds]
        return matches

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
        """Decode each list of ids to bytes, stripping the leading space added during encoding."""
        lengths = np.diff(self.offsets)[ids]
        decoded = to_binary_array(
            self.data[concat_ranges(self.offsets[ids], lengths)],
            lengths_to_offsets(lengths)[offsets],
        )
        return pc.if_else(
            pc.starts_with(decoded, " "),
            pc.binary_replace_slice(decoded, 0, 1, b""),
            decoded,
        )


class Lattice:
    """Forward-filtered lattices for a batch of short strings. A node is a byte; its edges are the pieces ending there.

    Nodes are numbered by their depth in their string, so the forward pass handles one depth of all strings at once.
    The index after the last node is a start sentinel shared by all strings.
    """

    def __init__(
        self, strings: pa.Array, vocabulary: PieceVocabulary, log_weights: np.ndarray
    ):
        data, offsets = flatten_string_array(strings)
        depths = concat_ranges(np.zeros(len(strings), np.int64), np.diff(offsets))
        self.beginning = len(data)
        node_of = np.empty(len(data), np.int64)
        node_of[
            np.argsort(depths.astype(np.min_scalar_type(depths.max())), kind="stable")
        ] = np.arange(len(data))
        self.node_of = node_of
        self.first_bytes = offsets[:-1]
        self.last_nodes = node_of[offsets[1:] - 1]

        matches = vocabulary.occurrences(data, offsets)
        degrees = np.zeros(len(data), np.int64)
        for ends, _ in matches:
            degrees[node_of[ends]] += 1
        self.first_edges = lengths_to_offsets(degrees)
        self.sources = np.empty(degrees.sum(), np.int64)
        self.pieces = np.empty(degrees.sum(), np.int32)
        # Fill each node's edges in reverse so that the longest pieces, which are the most likely, come first.
        cursors = self.first_edges[1:].copy()
        for length, (ends, pieces) in enumerate(matches, 1):
            nodes = node_of[ends]
            cursors[nodes] = edges = cursors[nodes] - 1
            self.sources[edges] = np.where(
                depths[ends] >= length, node_of[ends - length], self.beginning
            )
            self.pieces[edges] = pieces
        self.cumulative = self._filter(
            log_weights[self.pieces], lengths_to_offsets(np.bincount(depths)), degrees
        )

    def _filter(
        self, scores: np.ndarray, layer_offsets: np.ndarray, degrees: np.ndarray
    ) -> np.ndarray:
        """Run the forward pass and return the cumulative probabilities over each node's incoming edges."""
        log_totals = np.zeros(self.beginning + 1)
        relative_offsets = self.first_edges[:-1] - np.repeat(
            self.first_edges[layer_offsets[:-1]], np.diff(layer_offsets)
        )
        for (start, end), (edge_start, edge_end) in zip(
            pairwise(layer_offsets.tolist()),
            pairwise(self.first_edges[layer_offsets].tolist()),
        ):
            incoming = scores[edge_start:edge_end]
            incoming += log_totals[self.sources[edge_start:edge_end]]
            log_totals[start:end] = np.logaddexp.reduceat(
                incoming, relative_offsets[start:end]
            )
        cumulative = np.exp(scores - np.repeat(log_totals[:-1], degrees))
        edges, remaining = self.first_edges[:-1], degrees
        while len(edges):
            active = np.flatnonzero(remaining > 1)
            edges = edges[active] + 1
            remaining = remaining[active] - 1
            cumulative[edges] += cumulative[edges - 1]
        cumulative[self.first_edges[1:] - 1] = np.inf
        return cumulative

    def step_back(
        self, nodes: np.ndarray, draws: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample one incoming edge per node from uniform draws, and return its piece id and source node."""
        edges = self.first_edges[nodes]
        pending = np.flatnonzero(draws >= self.cumulative[edges])
        while len(pending):
            edges[pending] += 1
            pending = pending[draws[pending] >= self.cumulative[edges[pending]]]
        return self.pieces[edges], self.sources[edges]


def _hash_to_uniform(counters: np.ndarray) -> np.ndarray:
    """Hash each counter (a row's seed plus a position in its text) to a uniform value in [0, 1)."""
    return (
        splitmix64_mix(counters.view(np.uint64) * GOLDEN_GAMMA) >> np.uint64(11)
    ) * 2.0**-53


def _backtrack_positions(steps: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the positions visited when backtracking by ``steps`` from each row's end, using pointer doubling."""
    sentinel = len(steps)
    jumps = np.arange(sentinel) - steps
    jumps = np.append(
        np.where(jumps < np.repeat(offsets[:-1], np.diff(offsets)), sentinel, jumps),
        sentinel,
    )
    visited = offsets[1:] - 1
    while (in_bounds := jumps[visited] != sentinel).any():
        visited = np.append(visited, jumps[visited[in_bounds]])
        jumps = jumps[jumps]
    return visited


def sample_segmentations(
    texts: pa.Array, seeds: np.ndarray, vocabulary: PieceVocabulary, alpha: float
) -> tuple[np.ndarray, np.ndarray]:
    """Sample one segmentation per text and return the flattened piece ids and their offsets.

    Every path has a boundary between two bytes that are never adjacent within a piece, so the lattice is split there
    into short chunks. Each distinct chunk is filtered once and sampled separately for every occurrence. The last few
    paths, those through the longest chunks, are finished in one step: a draw depends only on its position, so it can
    be made before knowing whether the path visits that position.
    """
    data, offsets = flatten_string_array(texts)
    non_empty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][non_empty], ord(" "))
    offsets = offsets + lengths_to_offsets(non_empty)
    if not len(data):
        return np.zeros(0, np.int32), offsets
    chunks = Chunks.of(
        data,
        offsets,
        ~vocabulary.joined_pairs[data[:-1].astype(np.uint16) << 8 | data[1:]],
    )
    log_weights = np.where(
        vocabulary.is_byte,
        _BYTE_LOG_WEIGHT * max(alpha, 1),
        alpha * vocabulary.log_probabilities,
    )
    lattice = Lattice(chunks.distinct, vocabulary, log_weights)
    lengths = np.diff(vocabulary.offsets)

    nodes = lattice.last_nodes[chunks.which]
    ends = chunks.bounds[1:]
    # Adding a batch position to a base seed gives the row's seed plus the position within its own text.
    base_seeds = np.repeat(
        seeds - offsets[:-1], np.diff(np.searchsorted(chunks.bounds, offsets))
    )
    piece_by_end = np.full(len(data) + 1, -1, np.int32)
    while len(nodes) > _FEW_PATHS:
        pieces, nodes = lattice.step_back(nodes, _hash_to_uniform(base_seeds + ends))
        piece_by_end[ends] = pieces
        active = np.flatnonzero(nodes != lattice.beginning)
        nodes = nodes[active]
        ends = ends[active] - lengths[pieces[active]]
        base_seeds = base_seeds[active]

    unfinished = np.searchsorted(chunks.bounds, ends) - 1
    starts = chunks.bounds[unfinished]
    n_remaining = ends - starts
    nodes = lattice.node_of[
        concat_ranges(lattice.first_bytes[chunks.which[unfinished]], n_remaining)
    ]
    ends = concat_ranges(starts + 1, n_remaining)
    pieces, _ = lattice.step_back(
        nodes, _hash_to_uniform(np.repeat(base_seeds, n_remaining) + ends)
    )
    on_path = _backtrack_positions(lengths[pieces], lengths_to_offsets(n_remaining))
    piece_by_end[ends[on_path]] = pieces[on_path]
    positions = np.flatnonzero(piece_by_end >= 0)
    return piece_by_end[positions], np.searchsorted(positions, offsets, "right")


def sample_pieces(
    docs: DataFrame, model: str, key: str = "doc_id", alpha: float = 0.5, seed: int = 0
) -> DataFrame:
    """Add or overwrite ``piece_ids``, ``n_pieces`` and ``round_trip`` (whether the ids decode back to the text).

    A segmentation is sampled in proportion to its probability to the power ``alpha``; pass a different ``seed`` for
    each epoch. Texts are not normalised, and a space is prepended as in SentencePiece. A null or empty text has no
    pieces. Rows with the same key (including null) and text get the same ids. No shuffle is needed. Time and memory
    are linear in text length; a long run without spaces is filtered byte by byte, which is much slower than prose.
    """
    vocabulary = PieceVocabulary.load(model)

    def sample_batch(texts: pa.Array, seeds: pa.Array) -> list[pa.Array]:
        ids, offsets = sample_segmentations(texts, seeds.to_numpy(), vocabulary, alpha)
        round_trip = pc.equal(vocabulary.decode(ids, offsets), texts.cast(pa.binary()))
        return [to_list_array(ids, offsets), np.diff(offsets), round_trip]

    schema = "piece_ids array<int>, n_pieces bigint, round_trip boolean"
    return map_texts(docs, sample_batch, schema, F.xxhash64(F.lit(seed), key))


def decode_pieces(
    rows: DataFrame, model: str, ids: str = "piece_ids", name: str = "text"
) -> DataFrame:
    """Decode lists of piece ids into the text column ``name``, overwriting it if it exists.

    A null or empty list decodes to an empty string. Null, unknown and control ids are skipped, and invalid UTF-8
    bytes become U+FFFD.
    """
    vocabulary = PieceVocabulary.load(model)
    n_pieces = len(vocabulary.is_byte)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        values = id_lists.flatten().fill_null(-1).to_numpy()
        is_valid = (values >= 0) & (values < n_pieces)
        offsets = lengths_to_offsets(is_valid)[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        return vocabulary.decode(values[is_valid], offsets)

    @F.arrow_udf("binary")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        row_ranges = iter_row_ranges(
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy()),
            _IDS_PER_BATCH,
        )
        return pa.concat_arrays(
            [
                pa.array([], pa.binary()),
                *[decode_batch(id_lists[start:end]) for start, end in row_ranges],
            ]
        )

    return rows.withColumn(name, F.make_valid_utf8(decode_udf(ids).cast("string")))
