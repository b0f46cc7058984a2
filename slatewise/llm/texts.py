"""Run vectorized kernels over a text column in bounded slices, and define the word normalization operators share."""

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slatewise.llm.arrays import (
    GOLDEN_GAMMA,
    flatten_string_array,
    splitmix64_mix,
    lengths_to_offsets,
    concat_ranges,
    iter_row_ranges,
    to_binary_array,
)
from slatewise.llm.tables import text_or_empty, with_struct_fields
from slatewise.session import apply_default_settings

SLICE_BYTES = 2**20
SPACE = ord(" ")

# Each batch occupies several off-heap buffers at once, and neither the JVM nor Python releases them promptly.
_BATCH_BYTES = 4 * SLICE_BYTES
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(_BATCH_BYTES)}


def coalesce_batches(batches: Iterator[pa.Array], max_bytes: int) -> Iterator[pa.Array]:
    """Concatenate consecutive batches up to ``max_bytes``. An oversized batch is yielded on its own."""
    buffered, n_bytes = [], 0
    for batch in batches:
        if buffered and n_bytes + batch.nbytes > max_bytes:
            yield pa.concat_arrays(buffered)
            buffered, n_bytes = [], 0
        buffered.append(batch)
        n_bytes += batch.nbytes
    if buffered:
        yield pa.concat_arrays(buffered)


def apply_text_kernel(
    spark: SparkSession,
    kernel: Callable[..., Sequence],
    schema_ddl: str,
    *extra_cols: Column,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Run ``kernel(texts, *extra_cols)`` as an Arrow UDF and return its result as a struct column.

    The kernel must return one array per field of ``schema_ddl``. It receives complete, non-null ``text`` values, about
    ``slice_bytes`` at a time. Only ``text`` and ``extra_cols`` are transferred out of the JVM.
    """
    apply_default_settings(spark, SMALL_BATCH_CONF)
    schema = StructType.fromDDL(schema_ddl)
    field_names = schema.names

    def run_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in (
            coalesce_batches(batches, slice_bytes)
            if slice_bytes > _BATCH_BYTES
            else batches
        ):
            for start, end in iter_row_ranges(
                flatten_string_array(batch.field(0))[1], slice_bytes
            ):
                yield pa.StructArray.from_arrays(
                    kernel(*batch[start:end].flatten()), field_names
                )
        pa.default_memory_pool().release_unused()

    inputs = [
        column.alias(f"input_{i}")
        for i, column in enumerate([text_or_empty("text"), *extra_cols])
    ]
    # Mark the UDF nondeterministic so that Spark does not evaluate it again for a filter on its result.
    return F.arrow_udf(run_kernel, schema).asNondeterministic()(F.struct(*inputs))


def map_texts(
    df: DataFrame,
    kernel: Callable[..., Sequence],
    schema_ddl: str,
    *extra_cols: Column,
    **options,
) -> DataFrame:
    """Run ``apply_text_kernel`` and add its output fields as columns."""
    return with_struct_fields(
        df,
        apply_text_kernel(df.sparkSession, kernel, schema_ddl, *extra_cols, **options),
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts, with a space after each text, and the text offsets."""
    strings = texts.to_pylist()
    code_points = np.frombuffer(" ".join([*strings, ""]).encode("utf-32-le"), "<u4")
    return code_points, lengths_to_offsets(
        np.array([len(string) + 1 for string in strings], np.int64)
    )


def translate(code_points: np.ndarray, mapper: Callable[[str], int]) -> np.ndarray:
    """Map each code point to ``mapper(character)``, calling ``mapper`` once per distinct code point."""
    lookup_table = np.bincount(code_points).astype(np.uint32)
    for code_point in np.flatnonzero(lookup_table):
        lookup_table[code_point] = mapper(chr(code_point))
    return lookup_table[code_points]


def _normalize_character(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LMN"
        else SPACE
    )


class Folded(NamedTuple):
    """Texts normalized to lowercase words (runs of letters, marks and digits), each followed by a single space."""

    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Folded":
        code_points, offsets = to_code_points(texts)
        code_points = translate(code_points, _normalize_character)
        in_word = code_points != SPACE
        keep_mask = in_word | np.roll(in_word, 1)
        return cls(
            code_points[keep_mask],
            lengths_to_offsets(
                np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
            ),
        )

    def strings(self) -> list[str]:
        """Return each text as a string of space-separated words."""
        joined = self.codes.astype("<u4").tobytes().decode("utf-32-le")
        return [
            joined[start:end].rstrip(" ")
            for start, end in zip(self.offsets, self.offsets[1:])
        ]

    def word_hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash of every word, and each text's offset into the hash array."""
        ends = np.flatnonzero(self.codes == SPACE) + 1
        lengths = np.diff(ends, prepend=0)
        multipliers = splitmix64_mix(
            np.arange(1, lengths.max(initial=0) + 1, dtype=np.uint64) * GOLDEN_GAMMA
        )
        terms = multipliers[concat_ranges(np.zeros_like(lengths), lengths)] * self.codes
        return splitmix64_mix(np.add.reduceat(terms, ends - lengths)), np.searchsorted(
            ends, self.offsets, "right"
        )


class Chunks(NamedTuple):
    """Texts split into short, dictionary-encoded byte strings, so that each distinct chunk is processed only once."""

    distinct: pa.BinaryArray
    which: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, data: np.ndarray, offsets: np.ndarray, split_after: np.ndarray
    ) -> "Chunks":
        """Split at text boundaries and after each byte flagged in ``split_after``, a mask over all but the last byte."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = split_after
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        encoded = to_binary_array(data, bounds).dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)
