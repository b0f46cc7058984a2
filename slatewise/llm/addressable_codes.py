"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013): variable-length integers with random access.

Level 0 stores the lowest bits of every value. Its continuation bitmap flags the values that have more bits. Only
those have a chunk in the next level, at the position given by the rank of their flag. Reading a value accesses one
chunk and one rank directory entry per level.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from slatewise.llm.arrays import RankedBits

# Bits per level, summing to 32. Each width divides 8, so no chunk crosses a byte boundary.
LEVEL_BIT_WIDTHS = (8, 4, 4, 8, 8)

LEVEL_SCHEMA = "struct<width: int, chunks: binary, more: binary, before_block: binary, within_block: binary>"


class Level(NamedTuple):
    """Bit-packed chunks of ``width`` bits and their continuation bitmap, ``more``, which is empty in the last level."""

    width: int
    chunks: np.ndarray
    more: RankedBits

    def to_record(self) -> dict:
        """Serialize the level to a record matching ``LEVEL_SCHEMA``. All values are little-endian."""
        fields = zip(
            ("chunks", "more", "before_block", "within_block"),
            (self.chunks, *self.more),
        )
        return {"width": self.width} | {name: array.tobytes() for name, array in fields}

    @classmethod
    def from_record(cls, record: dict) -> "Level":
        dtypes = {
            "chunks": "u1",
            "more": "<u8",
            "before_block": "<u4",
            "within_block": "u1",
        }
        chunks, *bitmap = (
            np.frombuffer(record[name], dtype) for name, dtype in dtypes.items()
        )
        return cls(record["width"], chunks, RankedBits(*bitmap))


def encode(values: np.ndarray) -> list[Level]:
    """Encode unsigned 32-bit integers, using only as many levels as the largest value needs."""
    levels, remaining = [], values.astype(np.uint32)
    for width in LEVEL_BIT_WIDTHS:
        chunks_per_byte = 8 // width
        chunks = np.pad(
            remaining.astype(np.uint8) & (2**width - 1),
            (0, -len(remaining) % chunks_per_byte),
        )
        packed = np.bitwise_or.reduce(
            [
                chunks[slot::chunks_per_byte] << (slot * width)
                for slot in range(chunks_per_byte)
            ]
        )
        has_more = remaining >= 2**width
        remaining = remaining[np.flatnonzero(has_more)] >> width
        levels.append(
            Level(
                width,
                packed,
                RankedBits.of(has_more if len(remaining) else has_more[:0]),
            )
        )
        if not len(remaining):
            break
    return levels


def decode_at_positions(levels: Sequence[Level], positions: np.ndarray) -> np.ndarray:
    """Decode only the values at the given positions."""
    values = np.zeros(len(positions), np.uint32)
    active_indices = np.arange(len(positions))
    shift = 0
    for width, chunks, bitmap in levels:
        bit_offsets = positions * width
        values[active_indices] |= (
            (chunks[bit_offsets >> 3] >> (bit_offsets & 7)) & (2**width - 1)
        ).astype(np.uint32) << shift
        if len(bitmap.words):
            has_more = bitmap.at(positions)
            active_indices = active_indices[has_more]
            positions = bitmap.rank(positions[has_more])
            shift = shift + width
    return values


def decode(levels: Sequence[Level], n: int) -> np.ndarray:
    """Decode all ``n`` values. Sequential decoding does not need the rank directory."""
    width, chunks, bitmap = levels[0]
    slots = [(chunks >> shift) & (2**width - 1) for shift in range(0, 8, width)]
    values = np.stack(slots, axis=1).ravel()[:n].astype(np.uint32)
    if len(levels) > 1:
        continued_indices = np.flatnonzero(
            np.unpackbits(bitmap.words.view(np.uint8), bitorder="little").view(bool)
        )
        values[continued_indices] |= decode(levels[1:], len(continued_indices)) << width
    return values
