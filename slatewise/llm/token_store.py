"""Store a corpus as one sequence of token ids, using directly addressable codes for random access to any token.

A store is a folder with two uncompressed Parquet tables, written with Spark's standard commit protocol:

``segments``
    One row per run of whole documents: ``part``, ``offset`` (the number of preceding tokens in its part),
    ``n_tokens``, ``doc_ids``, ``doc_lengths``, and the ``levels`` produced by ``addressable_codes``.
``parts``
    One row per range partition of document ids: ``part`` and ``part_start`` (the number of tokens in earlier parts).
"""

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slatewise.functions.numeric import int_divide
from slatewise.llm.addressable_codes import (
    LEVEL_SCHEMA,
    Level,
    decode_at_positions,
    decode,
    encode,
)
from slatewise.llm.arrays import (
    flatten_string_array,
    lengths_to_offsets,
    iter_row_ranges,
    to_list_array,
)
from slatewise.llm.tables import text_or_empty
from slatewise.llm.tokenizing import TextEncoder
from slatewise.operators.frames import broadcast_if_small, join_lookup
from slatewise.operators.ordering import add_running_totals
from slatewise.sources.folders import child, materialize

SEGMENT_TOKENS = 2**16
PART_BYTES = 2**27

_SEGMENT_SCHEMA = (
    "part int, offset bigint, n_tokens bigint, doc_ids array<bigint>, doc_lengths array<bigint>, "
    f"levels array<{LEVEL_SCHEMA}>"
)
_PART_SCHEMA = "part int, part_start bigint"
_SLICE_BYTES = 2**22
# Spark reads thousands of rows per batch but never across row groups, so small row groups bound reader memory.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 2**24,
    "parquet.enable.dictionary": "false",
}


def _encode_segments(
    batches: Iterator[pa.RecordBatch],
    encoder: TextEncoder,
    end_id: int,
    segment_tokens: int,
) -> Iterator[dict]:
    tokens_written = 0
    for batch in batches:
        for start, stop in iter_row_ranges(
            flatten_string_array(batch["text"])[1], _SLICE_BYTES
        ):
            docs = batch[start:stop]
            ids, offsets = encoder.encode(docs["text"])
            ids, offsets = np.insert(ids, offsets[1:], end_id), offsets + np.arange(
                len(offsets)
            )
            for doc_start, doc_end in iter_row_ranges(offsets, segment_tokens):
                yield {
                    "part": docs["part"][0].as_py(),
                    "offset": tokens_written + offsets[doc_start],
                    "n_tokens": offsets[doc_end] - offsets[doc_start],
                    "doc_ids": docs["doc_id"][doc_start:doc_end].to_pylist(),
                    "doc_lengths": np.diff(offsets[doc_start : doc_end + 1]),
                    "levels": [
                        level.to_record()
                        for level in encode(ids[offsets[doc_start] : offsets[doc_end]])
                    ],
                }
            tokens_written += len(ids)


def _parse_levels(segment: pa.RecordBatch) -> list[Level]:
    return [Level.from_record(record) for record in segment["levels"][0].as_py()]


def _iter_single_row_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return (batch.slice(row, 1) for batch in batches for row in range(batch.num_rows))


def _decode_documents(segment: pa.RecordBatch, with_ids: bool) -> pa.RecordBatch:
    lengths = segment["doc_lengths"].flatten().to_numpy()
    offsets = lengths_to_offsets(lengths)
    ids = decode(_parse_levels(segment), offsets[-1]).astype("<u4", copy=False)
    columns = {
        "part": np.full(len(lengths), segment["part"][0].as_py(), np.int32),
        "doc_id": segment["doc_ids"].flatten(),
        "start": segment["offset"][0].as_py() + offsets[:-1],
        "n_tokens": lengths,
        "ids_crc32": np.array(
            [zlib.crc32(ids[start:end]) for start, end in zip(offsets, offsets[1:])],
            np.int64,
        ),
    }
    return pa.record_batch(
        columns
        | (
            {"token_ids": to_list_array(ids.astype(np.int64), offsets)}
            if with_ids
            else {}
        )
    )


def _lookup_tokens(segment: pa.RecordBatch) -> pa.RecordBatch:
    positions = segment["positions"].flatten().to_numpy()
    ids = decode_at_positions(
        _parse_levels(segment), positions - segment["start"][0].as_py()
    )
    return pa.record_batch({"position": positions, "token_id": ids.astype(np.int64)})


class TokenStore:
    """Reader for a store written by ``write_token_store``."""

    def __init__(self, spark: SparkSession, path: str):
        self.segments = spark.read.schema(_SEGMENT_SCHEMA).parquet(
            child(path, "segments")
        )
        self.parts = broadcast_if_small(
            spark.read.schema(_PART_SCHEMA).parquet(child(path, "parts"))
        )

    def documents(self, with_ids: bool = True) -> DataFrame:
        """Decode every document into ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and optionally ``token_ids``.

        The checksum is computed over the decoded ids as little-endian unsigned 32-bit integers.
        """
        schema_ddl = (
            "part int, doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
        )
        decoded = self.segments.mapInArrow(
            lambda batches: (
                _decode_documents(segment, with_ids)
                for segment in _iter_single_row_batches(batches)
            ),
            schema_ddl + (", token_ids array<bigint>" if with_ids else ""),
        )
        with_global_start = decoded.join(self.parts, "part").withColumn(
            "start", F.col("part_start") + F.col("start")
        )
        return with_global_start.drop("part", "part_start")

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Return (position, token_id) for each distinct in-range ``position``, without decoding whole segments."""
        start = F.col("start")
        end = F.col("start") + F.col("n_tokens")
        pages = F.explode(
            F.sequence(
                int_divide(start, SEGMENT_TOKENS), int_divide(end - 1, SEGMENT_TOKENS)
            )
        )
        segment_ranges = (
            self.segments.join(self.parts, "part")
            .select(
                "part",
                "offset",
                "n_tokens",
                (F.col("part_start") + F.col("offset")).alias("start"),
            )
            .withColumn("page", pages)
        )
        position = F.col("position")
        distinct_positions = positions.select(position.cast("bigint")).distinct()
        positions_by_segment = (
            join_lookup(
                distinct_positions.withColumn(
                    "page", int_divide(position, SEGMENT_TOKENS)
                ),
                segment_ranges,
                "page",
                "inner",
            )
            .where((position >= start) & (position < end))
            .groupBy("part", "offset", "start")
            .agg(F.collect_list(position).alias("positions"))
        )
        matched_segments = join_lookup(
            self.segments.select("part", "offset", "levels"),
            positions_by_segment,
            ["part", "offset"],
            "inner",
        )
        return matched_segments.mapInArrow(
            lambda batches: map(_lookup_tokens, _iter_single_row_batches(batches)),
            "position bigint, token_id bigint",
        )


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    segment_tokens: int = SEGMENT_TOKENS,
    part_bytes: int = PART_BYTES,
) -> TokenStore:
    """Tokenize each ``text`` without truncation, append ``end_id``, and store the tokens in ascending ``doc_id`` order.

    A null or empty text produces only ``end_id``. Null document ids sort first, ties are broken by text hash, and
    duplicate rows are kept. Other columns are ignored, and empty input produces an empty store. The texts are
    shuffled once, into partitions of about ``part_bytes``. An existing store is never overwritten.
    """
    spark = docs.sparkSession
    encoder = TextEncoder(tokenizer_path)
    texts = docs.select(
        F.col("doc_id").cast("bigint"), text_or_empty("text").alias("text")
    )
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_cores = spark.sparkContext.defaultParallelism
    n_partitions = n_cores * max(1, math.ceil(n_bytes / part_bytes / n_cores))
    sort_keys = ["doc_id", F.xxhash64("text")]
    arrow_schema = to_arrow_schema(StructType.fromDDL(_SEGMENT_SCHEMA))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in _encode_segments(batches, encoder, end_id, segment_tokens):
            yield pa.RecordBatch.from_pylist([segment], arrow_schema)

    sorted_texts = texts.repartitionByRange(
        n_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    segments = sorted_texts.withColumn("part", F.spark_partition_id()).mapInArrow(
        encode_partition, _SEGMENT_SCHEMA
    )
    segments.write.options(**_PARQUET_OPTIONS).parquet(child(path, "segments"))

    stored_segments = spark.read.schema(_SEGMENT_SCHEMA).parquet(
        child(path, "segments")
    )
    part_sizes = materialize(
        stored_segments.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
    )
    part_ends, _ = add_running_totals(part_sizes, ["part"], {"end": F.col("n_tokens")})
    part_ends.select(
        "part", (F.col("end") - F.col("n_tokens")).alias("part_start")
    ).write.parquet(child(path, "parts"))
    return TokenStore(spark, path)
