"""Test that chunked BPE encoding and decoding match the tokenizers library."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from slatewise.llm import bpe, jobs
from slatewise.llm.arrays import flatten_string_array, to_binary_array, to_list_array
from slatewise.llm.chunk_codec import ChunkCodec, find_chunk_offsets
from slatewise.llm.tokenizing import resolve_tokenizer_path
from tests.helpers import read_table_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    table,
)

TEXT_FRAGMENTS = [
    *" \n\t.,'!1é没🙂  \u0085",
    "  ",
    "'s",
    "'ll",
    "the",
    "ing",
    "<|endoftext|>",
    "<|",
    "a" * 45,
    " " * 40,
]
EMPTY_BINARY_ARRAY = pa.array([], pa.binary())


@pytest.fixture(scope="module")
def path() -> str:
    return resolve_tokenizer_path(jobs.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def library(path) -> Tokenizer:
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def codec(path) -> ChunkCodec:
    return ChunkCodec(path, chunk_bytes=24)


def encode_with_library(tokenizer: Tokenizer, texts: list) -> list[list[int]]:
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def encode_with_codec(
    codec: ChunkCodec, texts: list[str], cached_chunks: pa.Array = EMPTY_BINARY_ARRAY
) -> list[list[int]]:
    return to_list_array(
        *codec.encode(pa.array(texts, pa.string()), cached_chunks)[:2]
    ).to_pylist()


def split_into_chunks(*texts: str) -> list[bytes]:
    data, offsets = flatten_string_array(pa.array(texts))
    return to_binary_array(data, find_chunk_offsets(data, offsets, 128)).to_pylist()


def test_chunk_boundaries_are_position_independent():
    passage = generate_text(0, 1_000)
    chunks = split_into_chunks(passage)
    assert len(chunks) > 20 and set(chunks[2:-1]) < set(
        split_into_chunks(f"{generate_text(1, 33)} {passage} and more")
    )
    assert split_into_chunks(generate_text(2, 50), passage)[-len(chunks) :] == chunks


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sets(st.sampled_from(TEXT_FRAGMENTS), min_size=1), st.integers(0, 400)
        ),
        min_size=1,
        max_size=4,
    )
)
def test_chunked_encoding_matches_whole_text_encoding(codec, library, text_specs):
    texts = [
        "".join(random.Random(length).choices(sorted(fragments), k=length))
        for fragments, length in text_specs
    ]
    assert encode_with_codec(codec, texts) == encode_with_library(library, texts)


def test_encoding_differs_without_boundary_repair(codec, library, monkeypatch):
    texts = [generate_text(3, 300)]
    assert encode_with_codec(codec, texts) == encode_with_library(library, texts)
    monkeypatch.setattr(codec, "_repair", lambda *args: None)
    assert encode_with_codec(codec, texts) != encode_with_library(library, texts)


def test_reuses_cached_chunks_and_ignores_unrelated_ones(path, library, monkeypatch):
    codec = ChunkCodec(path, chunk_bytes=128)
    text = generate_text(4, 400)
    encoded_chunks = []
    *known_chunks, last_chunk = split_into_chunks(text)
    cached_chunks = codec.pack(pa.array([*known_chunks, b"a stray chunk"]))
    original_pack = codec.pack
    monkeypatch.setattr(
        codec,
        "pack",
        lambda chunks: encoded_chunks.extend(chunks.to_pylist())
        or original_pack(chunks),
    )
    assert encode_with_codec(codec, [text, text], cached_chunks) == encode_with_library(
        library, [text, text]
    ) and encoded_chunks == [last_chunk]


@pytest.mark.parametrize("filter_words", [1, 2**20])
def test_handles_edge_cases_and_reuses_shared_passages(
    spark, path, library, monkeypatch, filter_words
):
    monkeypatch.setattr(bpe, "_MAX_FILTER_WORDS", filter_words)
    passage = generate_text(5, 1_500)
    texts_with_passage = [
        f"{generate_text(seed, seed)} {passage} {seed}" for seed in range(10, 40)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *texts_with_passage,
        generate_text(6, 500),
        "".join(generate_text(7, 30_000).split()),
        "twice",
        "twice",
    ]
    ids = [*range(len(texts) - 3), None, 0, 0]
    docs_df = documents(
        spark, texts, ids, clashing=("ids", "key", "decoded")
    ).repartition(4)
    rows = bpe.decode_ids(bpe.encode_texts(docs_df, path), path).toArrow().to_pylist()
    assert Counter((row["doc_id"], row["text"]) for row in rows) == Counter(
        zip(ids, texts)
    )
    assert [row["ids"] for row in rows] == encode_with_library(
        library, [row["text"] for row in rows]
    )
    assert all(
        row["decoded"] == (row["text"] or "") and row["key"] == "extra" for row in rows
    )
    reused_bytes = {row["text"]: row["reused_bytes"] for row in rows}
    assert reused_bytes[generate_text(6, 500)] == 0 and min(
        reused_bytes[text] for text in texts_with_passage
    ) > 0.7 * len(passage)


def test_single_pass_round_trip_handles_edge_cases(spark, path, library):
    docs_df = documents(
        spark,
        [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS],
        clashing=("id_bytes", "decoded", "key"),
    )
    rows = bpe.encode_and_decode(docs_df, path).toArrow().to_pylist()
    assert Counter(row["text"] for row in rows) == Counter(
        [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    )
    expected = encode_with_library(library, [row["text"] for row in rows])
    assert [np.frombuffer(row["id_bytes"], "<u4").tolist() for row in rows] == expected
    assert all(
        row["decoded"] == (row["text"] or "") and row["key"] == "extra" for row in rows
    )


def test_decoding_arbitrary_ids_matches_library(spark, path, library):
    rng = random.Random(0)
    id_lists = [
        [rng.randrange(limit) for _ in range(40)]
        for limit in [256, 50_257, 60_000] * 30
    ] + [[*range(50_257)]]
    ids_df = table(
        spark,
        list(enumerate([*id_lists, None, [None, -1, 64]])),
        "doc_id bigint, ids array<int>",
    )
    decoded = [
        row["decoded"]
        for _, row in sorted(collect_by_id(bpe.decode_ids(ids_df, path)).items())
    ]
    assert decoded == [
        *library.decode_batch(id_lists, skip_special_tokens=False),
        "",
        "a",
    ]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_encodes_corpus_without_text(spark, path, texts):
    assert [
        row.ids for row in bpe.encode_texts(documents(spark, texts), path).collect()
    ] == [[]] * len(texts)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ChunkCodec(resolve_tokenizer_path("word_bpe_49k.json"))


def test_job_hashes_match_library_output(spark, medium, library):
    docs = read_table_rows(medium, "documents")
    result = collect_by_id(jobs.bpe_round_trip(spark, medium))
    assert len(result) == len(docs) and any(
        row["reused_bytes"] for row in result.values()
    )
    for doc, ids in zip(
        docs, encode_with_library(library, [doc["text"] for doc in docs])
    ):
        row, decoded = result[doc["doc_id"]], library.decode(
            ids, skip_special_tokens=False
        )
        digests = [
            hashlib.sha256(data).hexdigest()
            for data in (np.array(ids, "<u4"), decoded.encode())
        ]
        assert [row["n_tokens"], row["ids_sha256"], row["decoded_sha256"]] == [
            len(ids),
            *digests,
        ]
