"""Byte-level BPE encoding and decoding of a corpus, in which text shared between documents is encoded only once.

The first scan fingerprints all content-defined chunks. Each chunk that occurs more than once is extracted from one
document, encoded, and joined back to every document that contains it. The final scan encodes the rest of each
document and fixes up the tokens at chunk boundaries. Documents known to have no shared chunks are never shuffled.
"""

import uuid
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatewise.llm.arrays import (
    flatten_list_array,
    flatten_string_array,
    offsets_to_row_indices,
    to_binary_array,
    to_list_array,
)
from slatewise.llm.chunk_codec import ChunkCodec, find_chunk_offsets
from slatewise.llm.tables import text_or_empty
from slatewise.llm.texts import SMALL_BATCH_CONF, map_texts
from slatewise.operators.frames import (
    join_lookup,
    repartition_for_parallelism,
    union_by_name,
)
from slatewise.session import apply_default_settings
from slatewise.sources.folders import materialize, materialize_result

CHUNK_BYTES = 512

# The Bloom filter of documents with shared chunks uses 32 bits per key, capped at 8 MB. A fuller filter has more
# false positives, which only causes more documents to be shuffled.
_KEYS_PER_WORD = 2
_MAX_FILTER_WORDS = 2**20


def _find_shared_chunks(keyed_df: DataFrame, chunk_bytes: int) -> DataFrame:
    """Return each occurrence (key, fingerprint, start, length) of a repeated chunk; ``owner`` is its lowest key."""

    def fingerprint_chunks(texts: pa.Array) -> list[pa.Array]:
        data, offsets = flatten_string_array(texts)
        chunk_offsets = find_chunk_offsets(data, offsets, chunk_bytes)
        list_offsets = np.searchsorted(chunk_offsets, offsets)
        hashes = np.fromiter(
            map(
                xxhash.xxh3_64_intdigest,
                to_binary_array(data, chunk_offsets).to_pylist(),
            ),
            np.uint64,
        )
        fields = [
            hashes.view(np.int64),
            chunk_offsets[:-1] - offsets[offsets_to_row_indices(list_offsets)],
            np.diff(chunk_offsets),
        ]
        return [
            to_list_array(
                pa.StructArray.from_arrays(fields, ["fingerprint", "start", "length"]),
                list_offsets,
            )
        ]

    chunked_df = map_texts(
        keyed_df,
        fingerprint_chunks,
        "chunks array<struct<fingerprint: bigint, start: bigint, length: bigint>>",
    )
    occurrences_df = materialize(chunked_df.select("key", F.inline("chunks")))
    counts_df = occurrences_df.groupBy("fingerprint").agg(
        F.count("*").alias("n_uses"), F.min("key").alias("owner")
    )
    return join_lookup(
        occurrences_df,
        counts_df.filter("n_uses > 1").drop("n_uses"),
        "fingerprint",
        "inner",
    )


def _encode_shared_chunks(
    keyed_df: DataFrame, occurrences_df: DataFrame, codec: ChunkCodec
) -> DataFrame:
    """Encode each shared chunk once and collect the packed token ids by document key."""
    chunks_by_owner = (
        occurrences_df.filter("key = owner")
        .dropDuplicates(["fingerprint"])
        .groupBy("key")
    )
    owners_df = join_lookup(
        keyed_df,
        chunks_by_owner.agg(
            F.expr("collect_list((fingerprint, start, length)) AS chunks")
        ),
        "key",
        "inner",
    )
    chunk_text = F.substring(
        "data", F.col("start").cast("int") + 1, F.col("length").cast("int")
    ).cast("string")
    exploded_df = owners_df.select(
        text_or_empty("text").cast("binary").alias("data"), "chunks"
    ).select("data", F.inline("chunks"))
    distinct_df = repartition_for_parallelism(
        exploded_df.select("fingerprint", chunk_text.alias("text")).distinct(),
        "fingerprint",
    )
    encoded_df = map_texts(
        distinct_df, lambda texts: [codec.pack(texts)], "packed binary"
    ).drop("text")
    joined_df = join_lookup(
        occurrences_df.select("key", "fingerprint").distinct(),
        encoded_df,
        "fingerprint",
        "inner",
    )
    return joined_df.groupBy("key").agg(F.collect_list("packed"))


def _might_contain_key(keys_df: DataFrame, key: Column) -> Column:
    """Test ``key`` against a size-capped, single-hash Bloom filter of ``keys_df``. False positives are possible."""
    n_words = min(
        keys_df.agg(F.approx_count_distinct("key")).first()[0] // _KEYS_PER_WORD + 1,
        _MAX_FILTER_WORDS,
    )
    set_bits_df = keys_df.selectExpr(
        f"pmod(shiftright(key, 6), {n_words}) AS word",
        "shiftleft(1L, int(key & 63)) AS bits",
    )
    bits_by_word = set_bits_df.union(
        keys_df.sparkSession.range(n_words).selectExpr("id", "0L")
    ).groupBy("word")
    words_df = bits_by_word.agg(F.bit_or("bits").alias("bits"))
    bitmap = materialize(
        words_df.agg(F.expr("sort_array(collect_list((word, bits))).bits AS bitmap"))
    ).scalar()
    word = F.get(bitmap, F.pmod(F.shiftright(key, 6), F.lit(n_words)).cast("int"))
    return F.getbit(word, key.bitwiseAND(63).cast("int")) == 1


def _encode_documents(
    docs: DataFrame,
    codec: ChunkCodec,
    format_output: Callable[..., list[pa.Array]],
    schema: str,
) -> DataFrame:
    """Add ``reused_bytes`` and the ``schema`` columns, which ``format_output(ids, offsets)`` builds for each batch."""
    spark = docs.sparkSession
    key = F.xxhash64("doc_id", "text")
    keyed_cols = [key.alias("key"), "text"]
    occurrences_df = materialize_result(
        spark, lambda: _find_shared_chunks(docs.select(keyed_cols), codec.chunk_bytes)
    )
    may_share_chunks = _might_contain_key(occurrences_df, key)

    join_key_col = f"_{uuid.uuid4().hex}"
    packed_col = f"_{uuid.uuid4().hex}"
    shared_chunks_df = _encode_shared_chunks(
        docs.filter(may_share_chunks).select(keyed_cols), occurrences_df, codec
    ).toDF(join_key_col, packed_col)
    joined_df = (
        docs.filter(may_share_chunks)
        .join(shared_chunks_df, key == F.col(join_key_col), "left")
        .drop(join_key_col)
    )

    def encode(texts: pa.Array, packed: pa.ListArray) -> list[pa.Array]:
        ids, offsets, reused_bytes = codec.encode(texts, packed.flatten())
        return [*format_output(ids, offsets), pa.array(reused_bytes)]

    rows = union_by_name([joined_df, docs.filter(~may_share_chunks)])
    return map_texts(
        rows, encode, f"{schema}, reused_bytes bigint", F.col(packed_col)
    ).drop(packed_col)


def encode_texts(
    docs: DataFrame, tokenizer: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Add each text's token ``ids`` and ``reused_bytes``, its byte count in chunks that are repeated in the corpus.

    The ids match the ``tokenizers`` library without added special tokens, truncation or padding. Existing columns
    with these two names are overwritten and all others are preserved. A null text is treated as empty and has no ids.
    Rows with a null or duplicate ``doc_id`` are encoded normally, and empty input gives empty output. A task holds a
    whole text in memory, plus arrays about 40 times its size. Runtime is roughly linear in text length, even for text
    without whitespace.
    """
    return _encode_documents(
        docs,
        ChunkCodec(tokenizer, chunk_bytes),
        lambda *arrays: [to_list_array(*arrays)],
        "ids array<int>",
    )


def encode_and_decode(
    docs: DataFrame, tokenizer: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Like ``encode_texts``, but return the ids as ``id_bytes`` (little-endian uint32) and add the ``decoded`` text.

    Both steps run in one Python worker per task; ``encode_texts`` followed by ``decode_ids`` needs memory for two.
    """
    codec = ChunkCodec(tokenizer, chunk_bytes)

    def format_output(ids: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        uint32_ids = ids.astype("<u4")
        return [
            to_binary_array(uint32_ids.view(np.uint8), offsets * uint32_ids.itemsize),
            codec.decode(ids, offsets),
        ]

    return _encode_documents(
        docs, codec, format_output, "id_bytes binary, decoded string"
    )


def decode_ids(rows: DataFrame, tokenizer: str) -> DataFrame:
    """Decode ``ids``, including special tokens, into ``decoded``, overwriting any existing column. Does not shuffle.

    A null list is treated as empty. Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    apply_default_settings(rows.sparkSession, SMALL_BATCH_CONF)
    codec = ChunkCodec(tokenizer)

    def decode(id_lists: pa.Array) -> pa.Array:
        return codec.decode(
            id_lists.flatten().fill_null(-1).to_numpy(), flatten_list_array(id_lists)[1]
        )

    return rows.withColumn("decoded", F.arrow_udf(decode, "string")("ids"))
