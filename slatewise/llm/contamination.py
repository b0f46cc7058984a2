"""Detect benchmark contamination by approximate matching with the q-gram lemma (Rasmussen, Stoye and Myers, 2006).

A passage of m characters that occurs with at most k edits shares at least ``m + 1 - q * (k + 1)`` q-grams with the
text, and all of them lie on k + 1 neighbouring diagonals. Shared q-grams are therefore counted in overlapping bands
of diagonals, for a passage at any offset in its item, and only the parts of bands that reach the threshold are aligned.
The filter has no false negatives. Items too short for approximate matching are matched exactly.
"""

import logging
import math
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatewise.llm.arrays import (
    GOLDEN_GAMMA,
    flatten_string_array,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    iter_row_ranges,
    to_list_array,
)
from slatewise.llm.tables import document_key
from slatewise.llm.texts import (
    SLICE_BYTES,
    SPACE,
    Folded,
    to_code_points,
    map_texts,
    translate,
)
from slatewise.operators.frames import join_lookup, lookup_table, union_by_name
from slatewise.sources.folders import materialize

_HITS_PER_BATCH = 2**20
_BANDS_PER_BATCH = 2**13
_PASSAGES_PER_SECTION = 1_000
# Text buffered by a task that scans several blocks, to amortize the cost of rebuilding each index.
_MAX_BUFFERED_BYTES = 16 * SLICE_BYTES
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MATCHES_SCHEMA = (
    "matches array<struct<section_id: bigint, edits: int, n_passages: bigint>>"
)
# Number of leading tokens used as the lookup key for a short item.
_PREFIX_TOKENS = 3
# Divisible by every short period, so periodic text such as a table or horizontal rule repeats from the next window on.
_REPEAT_WINDOW_CHARS = 840
# Unicode classifies these as punctuation, but they are significant in formulas.
_FORMULA_SYMBOLS = "-*/\\%&#@_()[]{}"
# Bit flag above the Unicode range that marks a character as a standalone token.
_STANDALONE_TOKEN_FLAG = 2**21

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ContaminationConfig:
    """Settings for contamination detection. Texts are normalized to lowercase words separated by single spaces.

    A passage is any sliding window of ``passage_chars`` characters in an item, so partial copies of long items are
    detected too. A shorter item is a single passage. The edit distance may be up to ``edit_rate`` times its length.

    Items shorter than ``min_chars`` would produce false positives, so their tokens (words, symbols and individual East
    Asian characters) must match exactly, anywhere in a document. Such a match counts as a leak if the item is the whole
    document, or has at least ``min_tokens`` tokens and half that many distinct ones. Otherwise it is an incidental
    match, reported in ``echoed_ids``.

    The benchmark is indexed in blocks of about ``passages_per_pass * passage_chars`` characters, and a task makes one
    pass over its texts per block. Each corpus scan handles up to ``bytes_per_scan`` of compressed blocks. Both settings
    bound memory usage without affecting the results.
    """

    passage_chars: int = 100
    min_chars: int = 32
    edit_rate: float = 0.1
    q: int = 8
    passages_per_pass: int = 20_000
    min_tokens: int = 5
    bytes_per_scan: int = 64 * 2**20

    def __post_init__(self):
        lengths = np.arange(self.min_chars, self.passage_chars + 1)
        if not len(lengths) or self.least_shared(lengths).min() < 1:
            raise ValueError(
                "A match could share no q-gram with its passage; lower q or edit_rate, or raise min_chars"
            )

    def budget(self, length: np.ndarray | int) -> np.ndarray:
        return np.floor(self.edit_rate * length + 1e-9).astype(np.int64)

    def least_shared(self, length: np.ndarray) -> np.ndarray:
        return length + 1 - self.q * (self.budget(length) + 1)

    def is_distinctive(self, tokens: list[str]) -> bool:
        return min(len(tokens), 2 * len(set(tokens))) >= self.min_tokens


def _mask_repeats(text: Folded, overlap: int) -> Folded:
    """Mask duplicate windows within each text, keeping at least one copy of every ``overlap``-character substring."""
    codes = text.codes.copy()
    for row in np.flatnonzero(np.diff(text.offsets) > 4 * _REPEAT_WINDOW_CHARS):
        seen, keep_until = set(), 0
        for start in range(
            text.offsets[row],
            text.offsets[row + 1] - _REPEAT_WINDOW_CHARS - overlap,
            _REPEAT_WINDOW_CHARS,
        ):
            window = text.codes[
                start : start + _REPEAT_WINDOW_CHARS + overlap
            ].tobytes()
            if window in seen:
                # Mask values are unique and outside the Unicode range, so they cause few hash hits and never match.
                masked_positions = np.arange(
                    max(start, keep_until), start + _REPEAT_WINDOW_CHARS
                )
                codes[masked_positions] = _STANDALONE_TOKEN_FLAG + masked_positions
            else:
                seen.add(window)
                keep_until = start + _REPEAT_WINDOW_CHARS + overlap
    return Folded(codes, text.offsets)


class PassageIndex:
    """Q-gram hash index over benchmark items, or sections of long items.

    Hash collisions can only add false positives, which alignment then rejects. Consecutive passages form a group and
    share half their text (the *core*), so aligning the core once can reject a false positive for the whole group.
    """

    def __init__(self, sections: pa.Array, config: ContaminationConfig):
        self.search = config
        self.codes, self.offsets = to_code_points(sections)
        n_chars = np.diff(self.offsets) - 1
        self.lengths = np.minimum(n_chars, config.passage_chars)
        self.n_passages = n_chars - self.lengths + 1
        # A band is two steps wide, so any k + 1 neighbouring diagonals fit within a single band.
        self.step = max(int(config.budget(config.passage_chars)), 1)
        self.reach = config.passage_chars + 2 * self.step
        self.margin = int(n_chars.max()) + 2 * self.step

        self.per_group = max(config.passage_chars // 2, 1)
        n_groups = -(-self.n_passages // self.per_group)
        self.first_group = lengths_to_offsets(n_groups)
        self.group_section = offsets_to_row_indices(self.first_group)
        self.group_place = (
            concat_ranges(np.zeros_like(n_groups), n_groups) * self.per_group
        )
        self.group_size = np.minimum(
            self.n_passages[self.group_section] - self.group_place, self.per_group
        )

        n_grams = n_chars - config.q + 1
        self.bits = min(int(n_grams.sum()).bit_length() + 5, 23)
        slots = self._slots(self.codes)[concat_ranges(self.offsets[:-1], n_grams)]
        order = np.argsort(slots)
        self.section = offsets_to_row_indices(lengths_to_offsets(n_grams))[order]
        self.place = concat_ranges(np.zeros_like(n_grams), n_grams)[order]
        used_slots, starts = np.unique(slots[order], return_index=True)
        self.starts = np.append(starts, len(slots))
        self.table = np.zeros(2**self.bits, np.int32)
        self.table[used_slots] = np.arange(1, len(used_slots) + 1)

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        hashes = np.zeros(max(len(codes) - self.search.q + 1, 0), np.uint32)
        for shift in range(self.search.q):
            hashes += codes[shift : shift + len(hashes)]
            hashes *= _HASH_MULTIPLIER
        return hashes >> np.uint32(32 - self.bits)

    def bands(self, text: Folded) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (row, group, first diagonal in ``codes``) for each band where a passage meets the q-gram threshold."""
        entries = self.table[self._slots(text.codes)]
        positions = np.flatnonzero(entries)
        entries = entries[positions]
        hit_starts = self.starts[entries - 1]
        n_hits = self.starts[entries] - self.starts[entries - 1]

        # Add padding between texts so that no band spans more than one.
        shifts = 2 * self.margin * np.arange(1, len(text.offsets) + 1)
        positions += np.repeat(
            shifts[:-1], np.diff(np.searchsorted(positions, text.offsets))
        )
        n_steps = (len(text.codes) + shifts[-1]) // self.step + 2
        candidates = [np.zeros(0, np.int64)]
        for start, end in iter_row_ranges(lengths_to_offsets(n_hits), _HITS_PER_BATCH):
            batch = slice(
                start, np.searchsorted(positions, positions[end - 1] + self.reach)
            )
            hits = concat_ranges(hit_starts[batch], n_hits[batch])
            section_positions = self.place[hits]
            diagonals = np.repeat(positions[batch], n_hits[batch]) - section_positions
            candidates.append(
                self._dense_groups(
                    self.section[hits] * n_steps + diagonals // self.step,
                    section_positions,
                    n_steps,
                )
            )

        groups, steps = np.divmod(np.unique(np.concatenate(candidates)), n_steps)
        rows = (
            np.searchsorted(
                text.offsets + shifts - self.margin, steps * self.step, "right"
            )
            - 1
        )
        return rows, groups, steps * self.step - shifts[rows]

    def _dense_groups(
        self, bins: np.ndarray, section_positions: np.ndarray, n_steps: int
    ) -> np.ndarray:
        """Return each ``group * n_steps + step`` meeting the threshold, given hit bins ``section * n_steps + step``."""
        # Each hit belongs to two bands: the one starting at its step and the previous one.
        keys = bins * self.margin + section_positions
        keys = np.sort(np.concatenate([keys, keys - self.margin]))
        bands = keys // self.margin
        sections = bands // n_steps
        last_hits = (
            np.arange(len(keys)) + self.search.least_shared(self.lengths)[sections] - 1
        )
        first_hits = np.flatnonzero(
            (last_hits < len(keys)) & (bands.take(last_hits, mode="clip") == bands)
        )
        last_hits = last_hits[first_hits]
        sections = sections[first_hits]
        steps = bands[first_hits] % n_steps

        # Range of start positions of the passages that contain every hit from the first to the last.
        min_starts = np.maximum(
            keys[last_hits] % self.margin + self.search.q - self.lengths[sections], 0
        )
        max_starts = np.minimum(
            keys[first_hits] % self.margin, self.n_passages[sections] - 1
        )
        n_groups = np.where(
            min_starts <= max_starts,
            max_starts // self.per_group - min_starts // self.per_group + 1,
            0,
        )
        groups = concat_ranges(
            self.first_group[sections] + min_starts // self.per_group, n_groups
        )
        return np.unique(groups * n_steps + np.repeat(steps, n_groups))

    def align(
        self,
        text: Folded,
        bands: np.ndarray,
        start_offsets: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Return the banded edit distance for ``lengths`` characters of each group, starting at ``start_offsets``."""
        rows, groups, diagonals = bands
        width = 2 * self.step
        starts = self.group_place[groups] + start_offsets
        positions = diagonals + starts + np.arange(lengths.max() + width)[:, None]
        window = text.codes.take(positions, mode="clip")
        window *= (positions >= text.offsets[rows]) & (
            positions < text.offsets[rows + 1]
        )

        starts += self.offsets[self.group_section[groups]]
        costs = np.zeros((width, len(rows)), np.min_scalar_type(self.reach))
        edits = np.zeros(len(rows), np.int32)
        gaps = [2**power for power in range((width - 1).bit_length())]
        for i in range(lengths.max()):
            next_costs = costs + (
                window[i : i + width] != self.codes.take(starts + i, mode="clip")
            )
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            # Any number of consecutive insertions is a sum of these power-of-two gaps.
            for gap in gaps:
                np.minimum(
                    next_costs[gap:], next_costs[:-gap] + gap, out=next_costs[gap:]
                )
            costs, is_complete = next_costs, lengths == i + 1
            if is_complete.any():
                edits[is_complete] = costs.min(axis=0)[is_complete]
        return edits

    def _with_close_core(self, text: Folded, bands: np.ndarray) -> np.ndarray:
        """Keep bands whose group core is within the edit budget. The core's distance is a lower bound for the group."""
        lengths = self.lengths[self.group_section[bands[1]]]
        core_offsets = self.group_size[bands[1]] - 1
        edits = np.zeros(len(lengths), np.int32)
        for start in range(0, len(lengths), _BANDS_PER_BATCH):
            batch = slice(start, start + _BANDS_PER_BATCH)
            edits[batch] = self.align(
                text,
                bands[:, batch],
                core_offsets[batch],
                lengths[batch] - core_offsets[batch],
            )
        return bands[:, edits <= self.search.budget(lengths)]

    def _passage_edits(self, text: Folded, bands: np.ndarray) -> np.ndarray:
        """Return one row per band with the edit distance of each passage in its group, padded with over-budget values."""
        lengths = self.lengths[self.group_section[bands[1]]]
        sizes = self.group_size[bands[1]]
        edits = np.full(
            (len(sizes), self.per_group), self.reach, np.min_scalar_type(self.reach)
        )
        for start, end in iter_row_ranges(lengths_to_offsets(sizes), _BANDS_PER_BATCH):
            band_indices, passage_offsets = np.nonzero(
                np.arange(self.per_group) < sizes[start:end, None]
            )
            band_indices = band_indices + start
            edits[band_indices, passage_offsets] = self.align(
                text, bands[:, band_indices], passage_offsets, lengths[band_indices]
            )
        return edits

    def counted_matches(
        self, text: Folded
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the result of ``matches`` plus the number of matching passages for each (row, section) pair."""
        text = _mask_repeats(text, self.reach)
        bands = self._with_close_core(text, np.stack(self.bands(text)))
        bands = bands[:, np.lexsort((bands[1], bands[0]))]
        run_starts = np.unique(
            bands[0] * len(self.group_size) + bands[1], return_index=True
        )[1]
        edits = np.minimum.reduceat(self._passage_edits(text, bands), run_starts)
        rows = bands[0, run_starts]
        sections = self.group_section[bands[1, run_starts]]
        counts = (edits <= self.search.budget(self.lengths[sections])[:, None]).sum(
            axis=1
        )

        run_starts = np.unique(rows * len(self.lengths) + sections, return_index=True)[
            1
        ]
        min_edits = np.minimum.reduceat(edits.min(axis=1), run_starts)
        counts = np.add.reduceat(counts, run_starts)
        has_match = counts > 0
        return (
            rows[run_starts[has_match]],
            sections[run_starts[has_match]],
            min_edits[has_match].astype(np.int32),
            counts[has_match],
        )

    def matches(self, text: Folded) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (row, section, minimum edit distance) for pairs with a matching passage, sorted by row and section."""
        return self.counted_matches(text)[:3]


def _encode_token_char(character: str) -> int:
    category = unicodedata.category(character)[0]
    if category not in "LMNS" and character not in _FORMULA_SYMBOLS:
        return SPACE
    is_standalone = (
        category not in "LMN" or unicodedata.east_asian_width(character) == "W"
    )
    return ord(character.lower()[0]) + is_standalone * _STANDALONE_TOKEN_FLAG


def _tokens(texts: pa.Array) -> Folded:
    """Normalize texts like ``Folded.of``, but keep each symbol and East Asian character as a separate token."""
    codes, offsets = to_code_points(texts)
    codes = translate(codes, _encode_token_char)
    is_standalone = codes >= _STANDALONE_TOKEN_FLAG
    is_token_char = codes != SPACE
    is_token_end = is_token_char & (
        is_standalone | np.roll(is_standalone | ~is_token_char, -1)
    )
    positions = lengths_to_offsets(is_token_char.astype(np.int8) + is_token_end)
    spaced_codes = np.full(positions[-1], SPACE, np.uint32)
    spaced_codes[positions[:-1][is_token_char]] = (
        codes[is_token_char] % _STANDALONE_TOKEN_FLAG
    )
    return Folded(spaced_codes, positions[offsets])


class ShortItemIndex:
    """Exact-match index of short items, stored as space-separated tokens and looked up by prefix hash."""

    def __init__(self, items: pa.Array, config: ContaminationConfig):
        self.numbers = {
            item: item_index for item_index, item in enumerate(items.to_pylist())
        }
        self.distinctive = [
            config.is_distinctive(item.split()) for item in self.numbers
        ]
        hashes, offsets = Folded(*to_code_points(items)).word_hashes()
        prefix_hashes = self._heads(hashes)[
            np.minimum(np.diff(offsets), _PREFIX_TOKENS) - 1, offsets[:-1]
        ]
        self.lengths = defaultdict(set)
        for prefix_hash, item in zip(prefix_hashes.tolist(), self.numbers):
            self.lengths[prefix_hash].add(len(item))
        self.heads = pa.array(list(self.lengths), pa.uint64())

    @staticmethod
    def _heads(hashes: np.ndarray) -> np.ndarray:
        """Return prefix hashes, where row n holds the hash of the n + 1 tokens starting at each position."""
        prefix_hashes = [hashes]
        for shift in range(1, _PREFIX_TOKENS):
            prefix_hashes.append(
                prefix_hashes[-1] * GOLDEN_GAMMA + np.roll(hashes, -shift)
            )
        return np.stack(prefix_hashes)

    def counted_matches(
        self, text: Folded
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return (row, item, edit distance, passage count) for each exact match, sorted by row and item.

        The edit distance is always 0. The passage count is 1 for a leak and 0 for an incidental match.
        """
        strings = text.strings()
        prefix_hashes = self._heads(text.word_hashes()[0])
        matches = set()
        hits = np.flatnonzero(
            pc.is_in(prefix_hashes.ravel(), self.heads).to_numpy(zero_copy_only=False)
        )
        starts = np.append(0, np.flatnonzero(text.codes == SPACE) + 1)[
            hits % prefix_hashes.shape[1]
        ]
        rows = np.searchsorted(text.offsets, starts, "right") - 1
        for row, start, prefix_hash in zip(
            rows.tolist(),
            (starts - text.offsets[rows]).tolist(),
            prefix_hashes.flat[hits].tolist(),
        ):
            for length in self.lengths[prefix_hash]:
                candidate = strings[row][start : start + length]
                next_char = strings[row][start + length : start + length + 1]
                if (
                    item_index := self.numbers.get(candidate)
                ) is not None and next_char in ("", " "):
                    matches.add(
                        (
                            row,
                            item_index,
                            self.distinctive[item_index] or candidate == strings[row],
                        )
                    )
        rows, items, is_leak = np.array(sorted(matches), np.int64).reshape(-1, 3).T
        return rows, items, np.zeros(len(rows), np.int32), is_leak


class _Block(NamedTuple):
    """The (section_id, section) rows or short items for one index, compressed for transfer to executors."""

    packed: bytes
    short: bool

    @classmethod
    def of(cls, sections: pa.Table, short: bool) -> "_Block":
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(
            sink, sections.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
        ) as stream:
            stream.write_table(sections.sort_by("section"))
        return cls(sink.getvalue().to_pybytes(), short)

    def indexed(
        self, config: ContaminationConfig
    ) -> tuple[np.ndarray, PassageIndex | ShortItemIndex]:
        """Deserialize the block and return its section ids and an index over its sections."""
        sections = pa.ipc.open_stream(self.packed).read_all()
        index_cls = ShortItemIndex if self.short else PassageIndex
        return sections["section_id"].to_numpy(), index_cls(
            sections["section"].combine_chunks(), config
        )


class _BlockScanner:
    """Normalizes texts once and scans them against each block. Only the most recent block's index is cached."""

    def __init__(self, blocks: Sequence[_Block], config: ContaminationConfig):
        self.blocks = blocks
        self.search = config
        self.latest = {}

    def _matches(
        self, block: _Block, slices: dict[int, Folded]
    ) -> Iterator[tuple[np.ndarray, ...]]:
        if block not in self.latest:
            self.latest.clear()
            self.latest[block] = block.indexed(self.search)
        section_ids, index = self.latest[block]
        for first_row, text in slices.items():
            rows, sections, *metrics = index.counted_matches(text)
            yield first_row + rows, section_ids[sections], *metrics

    def __call__(self, texts: pa.Array) -> Sequence[pa.Array]:
        row_ranges = list(iter_row_ranges(flatten_string_array(texts)[1], SLICE_BYTES))
        results = []
        for normalize, blocks in groupby(
            self.blocks, lambda block: _tokens if block.short else Folded.of
        ):
            slices = {start: normalize(texts[start:end]) for start, end in row_ranges}
            results += [
                result for block in blocks for result in self._matches(block, slices)
            ]
        rows, *fields = map(np.concatenate, zip(*results))
        matches = pa.StructArray.from_arrays(
            fields, ["section_id", "edits", "n_passages"]
        ).take(np.argsort(rows))
        return [
            to_list_array(
                matches, lengths_to_offsets(np.bincount(rows, minlength=len(texts)))
            )
        ]


def split_benchmark_sections(
    benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Split (item_id, text) benchmark rows into distinct (item_id, kind, section) rows.

    Most items produce one section. Long items are split so that each passage is fully contained in exactly one section.
    ``kind`` is "passages", or for a short item "distinctive", "whole" (a leak only if it matches a whole document) or
    "empty" (has no tokens and is ignored).
    """

    def split_item(item: str, tokens: str) -> tuple[str, list[str]]:
        if len(item) < config.min_chars:
            kind = "distinctive" if config.is_distinctive(tokens.split()) else "whole"
            return kind if tokens else "empty", [tokens]
        n_passages = max(len(item) - config.passage_chars, 0) + 1
        n_chars = _PASSAGES_PER_SECTION + config.passage_chars - 1
        return "passages", [
            item[start : start + n_chars]
            for start in range(0, n_passages, _PASSAGES_PER_SECTION)
        ]

    def split_batch(texts: pa.Array) -> list[pa.Array]:
        kinds, sections = zip(
            *map(split_item, Folded.of(texts).strings(), _tokens(texts).strings())
        )
        return [pa.array(kinds), pa.array(sections)]

    items = benchmark.select(F.col("item_id").cast("bigint"), "text")
    items = map_texts(items, split_batch, "kind string, sections array<string>")
    return items.select(
        "item_id", "kind", F.explode("sections").alias("section")
    ).distinct()


def _iter_section_blocks(
    sections: DataFrame, config: ContaminationConfig
) -> Iterator[_Block]:
    """Partition distinct (kind, section, section_id) rows into blocks and collect them one at a time.

    Short items are placed in separate blocks.
    """
    sections = sections.filter("kind != 'empty'").selectExpr(
        "kind != 'passages' AS short", "section", "section_id"
    )
    n_chars = defaultdict(
        int, sections.groupBy("short").agg(F.sum(F.length("section"))).collect()
    )
    block_chars = config.passages_per_pass * config.passage_chars
    n_long, n_short = (
        math.ceil(n_chars[short] / block_chars) for short in (False, True)
    )
    first_block = F.when(F.col("short"), n_long).otherwise(0)
    n_blocks = F.when(F.col("short"), n_short).otherwise(n_long)
    bucketed = sections.select(
        "section",
        "section_id",
        (first_block + F.pmod("section_id", n_blocks)).alias("block"),
    )
    partitioned = materialize(bucketed.repartition("block"), ["block"])
    for block_id in range(n_long + n_short):
        block = partitioned.filter(F.col("block") == block_id).drop("block").toArrow()
        if block.num_rows:
            yield _Block.of(block, short=block_id >= n_long)


def _batch_blocks_by_size(
    blocks: Iterable[_Block], max_bytes: int
) -> Iterator[list[_Block]]:
    """Group consecutive blocks into batches of up to ``max_bytes`` compressed. An oversized block gets its own batch."""
    batch = []
    for block in blocks:
        if batch and sum(len(b.packed) for b in [*batch, block]) > max_bytes:
            yield batch
            batch = []
        batch.append(block)
    if batch:
        yield batch


def _find_section_matches(
    docs: DataFrame, benchmark: DataFrame, config: ContaminationConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the (key, section_id, edits, n_passages) matches and the full (section_id, item_id) mapping.

    Sections are deduplicated before the search.
    """
    sections = split_benchmark_sections(benchmark, config).withColumn(
        "section_id", F.xxhash64("kind", "section")
    )
    item_sections = materialize(sections)
    n_items = defaultdict(
        int,
        item_sections.select("kind", "item_id")
        .distinct()
        .groupBy("kind")
        .count()
        .collect(),
    )
    if n_items["empty"] or n_items["whole"]:
        message = "Of %d benchmark items, %d have no word or symbol and take no part, and %d only leak as whole texts"
        _log.warning(message, sum(n_items.values()), n_items["empty"], n_items["whole"])
    keyed_docs = docs.select(document_key(docs).alias("key"), "text")

    match_dfs = [
        keyed_docs.limit(0).select(
            "key", F.lit(None).cast(_MATCHES_SCHEMA.partition(" ")[2]).alias("matches")
        )
    ]
    for batch in _batch_blocks_by_size(
        _iter_section_blocks(item_sections.drop("item_id").distinct(), config),
        config.bytes_per_scan,
    ):
        buffer_bytes = _MAX_BUFFERED_BYTES if len(batch) > 1 else SLICE_BYTES
        scanned = map_texts(
            keyed_docs,
            _BlockScanner(batch, config),
            _MATCHES_SCHEMA,
            slice_bytes=buffer_bytes,
        )
        match_dfs.append(
            materialize(scanned.filter(F.size("matches") > 0).select("key", "matches"))
        )
    matches = union_by_name(match_dfs).select("key", F.inline("matches")).distinct()
    return matches, item_sections.select("section_id", "item_id")


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return ``key``, ``item_id``, ``n_passages`` and minimum ``edits`` for each distinct document and matching item.

    Incidental matches have ``n_passages`` of 0. Items with identical text each get their own row. The corpus is not
    shuffled, and is read once per ``config.bytes_per_scan`` of compressed benchmark data. Logs a warning with the
    number of items that are ignored or only count as leaks when they match a whole document.
    """
    matches = join_lookup(
        *_find_section_matches(docs, benchmark, config), "section_id", "inner"
    )
    return matches.groupBy("key", "item_id").agg(
        F.sum("n_passages").alias("n_passages"), F.min("edits").alias("edits")
    )


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return ``contaminated``, ``n_items`` and the top leak's ``item_id`` and ``edits`` for each (doc_id, text) row.

    ``item_ids`` lists all leaked items, and ``echoed_ids`` lists short items that match but do not count as leaks.
    Leaks are ranked by most passages, then fewest edits, then lowest id. Null and empty texts on either side never
    match, and an empty benchmark flags nothing. Null ids are preserved, duplicate rows get identical results, and other
    columns are ignored. Each task must fit a whole text in memory, plus arrays about 50 times its size.
    """
    is_leak = F.col("n_passages") > 0
    sort_key = F.struct((-F.col("n_passages")).alias("fewer"), "edits", "item_id")
    id_filters = {"item_ids": is_leak, "echoed_ids": ~is_leak}
    doc_matches = (
        find_benchmark_matches(docs, benchmark, config)
        .groupBy("key")
        .agg(
            F.min(F.when(is_leak, sort_key)).alias("best"),
            *[
                F.sort_array(
                    F.collect_list(F.when(condition, F.struct("item_id")))
                ).alias(name)
                for name, condition in id_filters.items()
            ],
        )
    )
    return join_lookup(
        docs.select(document_key(docs).alias("key")), doc_matches, "key"
    ).select(
        "key.doc_id",
        F.col("best").isNotNull().alias("contaminated"),
        F.coalesce(F.array_size("item_ids"), F.lit(0)).cast("bigint").alias("n_items"),
        "best.item_id",
        "best.edits",
        *[
            F.coalesce(F.col(name)["item_id"], F.array()).alias(name)
            for name in id_filters
        ],
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` would flag, preserving all columns."""
    contaminated_keys = lookup_table(
        _find_section_matches(docs, benchmark, config)[0]
        .filter("n_passages > 0")
        .select("key")
        .distinct()
    )
    return docs.join(
        contaminated_keys, document_key(docs) == contaminated_keys["key"], "left_anti"
    )
