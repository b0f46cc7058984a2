"""Word shingle sets: construction, MinHash sketches and exact intersection sizes."""

import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from slatewise.llm.arrays import (
    GOLDEN_GAMMA,
    splitmix64_mix,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)
from slatewise.llm.texts import Folded

SKETCH_TOKENS = 128
TOKEN_BYTES = 2

_CELLS_PER_BATCH = 2**22


def compute_shingle_sets(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``n_words``-word shingles.

    A text with fewer than ``n_words`` words has a single shingle: all its words, or the raw text if it has none.
    """
    word_hashes, offsets = Folded.of(texts).word_hashes()
    lengths = np.diff(offsets)
    # Zero-pad each text so that shingles never cross a text boundary.
    starts = offsets[:-1] + n_words * np.arange(len(texts))
    padded = np.zeros(len(word_hashes) + n_words * (len(texts) + 1), np.uint64)
    padded[concat_ranges(starts, lengths)] = word_hashes
    for row in np.flatnonzero(lengths == 0):
        padded[starts[row]] = int.from_bytes(
            hashlib.blake2b(texts[row].as_buffer(), digest_size=8).digest(), "little"
        )

    hashes = np.zeros(len(padded) - n_words, np.uint64)
    for shift in range(n_words):
        hashes = hashes * GOLDEN_GAMMA + padded[shift : shift + len(hashes)]
    hashes = splitmix64_mix(hashes)

    shingle_sets = []
    for start, n_shingles in zip(
        starts.tolist(), np.maximum(lengths - n_words + 1, 1).tolist()
    ):
        shingles = np.sort(hashes[start : start + n_shingles])
        shingle_sets.append(
            np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])
        )
    return shingle_sets


def compute_fingerprints(shingle_sets: Sequence[np.ndarray]) -> pa.Array:
    """Return a 128-bit fingerprint of each set. Equal sets have equal fingerprints."""
    return pa.array(
        [
            hashlib.blake2b(shingles, digest_size=16).digest()
            for shingles in shingle_sets
        ],
        pa.binary(),
    )


def compute_minhash_sketches(shingle_sets: Sequence[np.ndarray], seed: int) -> pa.Array:
    """Return a MinHash sketch of each set, with one token for the minimum shingle under each permutation.

    The fraction of matching tokens in two sketches estimates the Jaccard similarity of their sets.
    """
    starts = lengths_to_offsets(np.array([len(shingles) for shingles in shingle_sets]))[
        :-1
    ]
    shingles = (np.concatenate(shingle_sets) >> np.uint64(32)).astype(np.uint32)
    multipliers = (
        splitmix64_mix(
            (np.arange(1, SKETCH_TOKENS + 1) + seed * SKETCH_TOKENS).astype(np.uint64)
        ).astype(np.uint32)
        | 1
    )
    min_hashes = np.stack(
        [
            np.minimum.reduceat(shingles * multiplier, starts)
            for multiplier in multipliers
        ],
        axis=1,
    )
    return pa.array(
        [
            row.tobytes()
            for row in splitmix64_mix(min_hashes.astype(np.uint64)).astype("<u2")
        ],
        pa.binary(),
    )


def compute_intersection_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the intersection size of every left and right set, computed by multiplying binary incidence matrices.

    Only shingles that occur more than once get a column, so the diagonal is not valid when ``left`` is ``right``.
    """
    shingle_sets = left if left is right else [*left, *right]
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles)
    shingles = shingles[order]
    rows = offsets_to_row_indices(
        lengths_to_offsets(np.array([len(s) for s in shingle_sets]))
    )[order]
    is_duplicate = np.append(False, shingles[1:] == shingles[:-1])
    is_shared = is_duplicate | np.roll(is_duplicate, -1)
    rows = rows[is_shared]
    columns = np.cumsum(~is_duplicate[is_shared]) - 1

    sizes = np.zeros((len(left), len(right)), np.int64)
    batch_width = _CELLS_PER_BATCH // len(shingle_sets)
    n_columns = columns[-1] + 1 if len(columns) else 0
    for first_column in range(0, n_columns, batch_width):
        start, end = np.searchsorted(
            columns, [first_column, first_column + batch_width]
        )
        matrix = np.zeros(
            (len(shingle_sets), min(batch_width, n_columns - first_column)), np.float32
        )
        matrix[rows[start:end], columns[start:end] - first_column] = 1
        sizes += (matrix[: len(left)] @ matrix[-len(right) :].T).astype(np.int64)
    return sizes
