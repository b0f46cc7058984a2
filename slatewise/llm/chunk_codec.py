"""Byte-level BPE on content-defined chunks: split texts, encode the chunks, and repair tokens at chunk boundaries.

A split point depends only on the bytes just before it, so a passage produces the same chunks in any text. Split points
ignore word boundaries, so adjacent tokens can be wrong. The bytes around each chunk boundary are re-encoded in a
window that doubles until it has an anchor on both sides: a position that no BPE merge can cross, where the old and new
encodings start the same token. Between two anchors, the new tokens are identical to those from encoding the full text.
"""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from slatewise.llm.arrays import (
    GOLDEN_GAMMA,
    flatten_string_array,
    splitmix64_mix,
    lengths_to_offsets,
    concat_ranges,
    to_binary_array,
)
from slatewise.llm.tokenizing import (
    TextEncoder,
    supports_wordwise_encoding,
    find_word_ends,
)

# Window size of the rolling hash. Also the minimum chunk size, except for the last chunk of a text.
_HASH_WINDOW_BYTES = 32
_INITIAL_LOOKAHEAD = 16
_NO_TOKEN = -1


def _is_utf8_char_start(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


def find_chunk_offsets(
    data: np.ndarray, offsets: np.ndarray, chunk_bytes: int
) -> np.ndarray:
    """Return chunk offsets for all texts, splitting about every ``chunk_bytes`` with a Gear hash (Xia et al., 2014)."""
    hashes = splitmix64_mix(np.arange(1, 257, dtype=np.uint64) * GOLDEN_GAMMA).astype(
        np.uint32
    )[data]
    for shift in 2 ** np.arange(_HASH_WINDOW_BYTES.bit_length() - 1):
        hashes[shift:] += hashes[:-shift] << np.uint32(shift)
    splits = np.flatnonzero(hashes[:-1] < 2**32 // chunk_bytes) + 1
    within_text = (
        splits - offsets[np.searchsorted(offsets, splits, "right") - 1]
        >= _HASH_WINDOW_BYTES
    )
    splits = splits[within_text & _is_utf8_char_start(data[splits])]
    return np.union1d(splits[np.diff(splits, prepend=0) >= _HASH_WINDOW_BYTES], offsets)


def _token_bytes(tokenizer_spec: dict) -> pa.Array:
    """Return the raw bytes of each token id.

    The tokenizer file stores printable Latin-1 bytes as themselves and maps the rest, in order, to U+0100 onwards.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    unprintable = sorted(set(range(256)) - set(printable))
    to_latin1 = {256 + i: byte for i, byte in enumerate(unprintable)}
    bytes_by_id = {
        id_: token.translate(to_latin1).encode("latin-1")
        for token, id_ in tokenizer_spec["model"]["vocab"].items()
    }
    bytes_by_id |= {
        token["id"]: token["content"].encode()
        for token in tokenizer_spec["added_tokens"]
    }
    return pa.array(
        [bytes_by_id.get(id_, b"") for id_ in range(max(bytes_by_id) + 1)], pa.binary()
    )


class ChunkCodec:
    """Chunk-based codec for a ``tokenizers`` byte-level BPE file. A *packed* chunk is its ids serialized as bytes."""

    def __init__(self, path: str, chunk_bytes: int = 512):
        if chunk_bytes < 2:
            raise ValueError("chunk_bytes must be at least 2")
        tokenizer_spec = json.loads(Path(path).read_text(encoding="utf-8"))
        if not supports_wordwise_encoding(tokenizer_spec):
            raise ValueError(
                f"{path} is no plain byte-level BPE, so the joins of its chunks cannot be proved right"
            )
        self.chunk_bytes = chunk_bytes
        self._encoder = TextEncoder(path)
        self._tokens = _token_bytes(tokenizer_spec)
        self._lengths = pc.binary_length(self._tokens).to_numpy()
        self._id_type = np.dtype("<u2" if len(self._tokens) <= 2**16 else "<u4")

    def spell(self, ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
        """Decode each sequence of token ids to raw bytes, skipping out-of-vocabulary ids."""
        in_vocab = (ids >= 0) & (ids < len(self._tokens))
        data, byte_offsets = flatten_string_array(
            self._tokens.take(pa.array(ids, mask=~in_vocab))
        )
        return to_binary_array(data, byte_offsets[offsets])

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
        """Decode each sequence of token ids to text, replacing invalid UTF-8 with U+FFFD."""
        return pa.array(
            [
                data.decode(errors="replace")
                for data in self.spell(ids, offsets).to_pylist()
            ],
            pa.string(),
        )

    def pack(self, chunks: pa.Array) -> pa.BinaryArray:
        """Encode each chunk independently and serialize its token ids as bytes."""
        if not len(chunks):
            return pa.array([], pa.binary())
        ids, offsets = self._encoder.encode(chunks)
        return to_binary_array(
            ids.astype(self._id_type).view(np.uint8), offsets * self._id_type.itemsize
        )

    def _unpack(self, packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_string_array(packed)
        return data.view(self._id_type), offsets // self._id_type.itemsize

    def _by_first_byte(self, ids: np.ndarray) -> np.ndarray:
        """Return the id of the token starting at each decoded byte position, or ``_NO_TOKEN`` if none starts there."""
        starts = lengths_to_offsets(self._lengths[ids])
        tokens = np.full(starts[-1], _NO_TOKEN, np.int32)
        tokens[starts[:-1]] = ids
        return tokens

    def encode(
        self, texts: pa.Array, cached: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token ids of all texts, their offsets, and the bytes per text covered by ``cached`` packed chunks.

        Cached chunks are looked up by their decoded bytes, so passing the wrong ones affects speed but not correctness.
        """
        data, offsets = flatten_string_array(texts)
        chunk_offsets = find_chunk_offsets(data, offsets, self.chunk_bytes)
        chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
        cached = cached.unique().cast(pa.binary())
        entries = np.array(
            pc.index_in(chunks.dictionary, self.spell(*self._unpack(cached))).fill_null(
                -1
            )
        )
        misses = np.flatnonzero(entries < 0)
        entries[misses] = len(cached) + np.arange(len(misses))
        entries = entries[chunks.indices.to_numpy()]

        packed = pa.concat_arrays(
            [cached, self.pack(chunks.dictionary.take(misses))]
        ).take(entries)
        tokens = self._by_first_byte(self._unpack(packed)[0])
        self._repair(tokens, data, offsets, np.setdiff1d(chunk_offsets, offsets))
        starts = np.flatnonzero(tokens != _NO_TOKEN)
        reused_offsets = lengths_to_offsets(
            np.diff(chunk_offsets) * (entries < len(cached))
        )
        return (
            tokens[starts],
            np.searchsorted(starts, offsets),
            np.diff(reused_offsets[np.searchsorted(chunk_offsets, offsets)]),
        )

    def _repair(
        self,
        tokens: np.ndarray,
        data: np.ndarray,
        offsets: np.ndarray,
        boundaries: np.ndarray,
    ) -> None:
        radius = _INITIAL_LOOKAHEAD
        while len(boundaries):
            rows = np.searchsorted(offsets, boundaries, "right") - 1
            # Merge overlapping windows so that each iteration reads each byte about once.
            starts_window = (np.diff(rows, prepend=-1) > 0) | (
                np.diff(boundaries, prepend=0) > 2 * radius
            )
            first_boundaries = boundaries[starts_window]
            last_boundaries = boundaries[np.roll(starts_window, -1)]
            text_starts = offsets[rows[starts_window]]
            text_ends = offsets[rows[starts_window] + 1]
            edges = np.stack(
                [
                    np.maximum(first_boundaries - radius, text_starts),
                    np.minimum(last_boundaries + radius, text_ends),
                ]
            )
            while (
                is_mid_char := (edges < len(data))
                & ~_is_utf8_char_start(data.take(edges, mode="clip"))
            ).any():
                edges -= is_mid_char
            starts, ends = edges

            positions = concat_ranges(starts, ends - starts)
            window_offsets = lengths_to_offsets(ends - starts)
            window = data[positions]
            new_tokens = self._by_first_byte(
                self._encoder.encode(to_binary_array(window, window_offsets))[0]
            )
            is_anchor = np.append(False, find_word_ends(window)) & (
                new_tokens == tokens[positions]
            )
            is_anchor[window_offsets[:-1]] = False
            anchors = np.concatenate([[-1], np.flatnonzero(is_anchor), [len(window)]])
            shift = window_offsets[:-1] - starts
            patch_starts = np.maximum(
                anchors[np.searchsorted(anchors, first_boundaries + shift, "right") - 1]
                - shift,
                starts,
            )
            patch_ends = np.minimum(
                anchors[np.searchsorted(anchors, last_boundaries + shift)] - shift, ends
            )

            converged = ((patch_starts > starts) | (starts == text_starts)) & (
                (patch_ends < ends) | (ends == text_ends)
            )
            patch_indices = concat_ranges(
                (patch_starts + shift)[converged],
                (patch_ends - patch_starts)[converged],
            )
            tokens[positions[patch_indices]] = new_tokens[patch_indices]
            boundaries = boundaries[~converged[np.cumsum(starts_window) - 1]]
            radius = 2 * radius
