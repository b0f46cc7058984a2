from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from slatewise.llm import pieces
from slatewise.llm.jobs import PIECE_MODEL, sampled_pieces
from slatewise.llm.pieces import (
    PieceVocabulary,
    decode_pieces,
    sample_segmentations,
    sample_pieces,
)
from slatewise.llm.tokenizing import resolve_tokenizer_path
from tests.helpers import read_table_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    table,
)


@pytest.fixture(scope="module")
def model():
    return resolve_tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def vocabulary(model):
    return PieceVocabulary.load(model)


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_file=model)


def enumerate_segmentations(text, processor):
    if not text:
        yield ()
    for end in range(1, len(text) + 1):
        if (piece_id := processor.piece_to_id(text[:end])) != processor.unk_id():
            yield from (
                (piece_id, *rest)
                for rest in enumerate_segmentations(text[end:], processor)
            )


@pytest.mark.parametrize("alpha", [0.0, 0.1, 0.5])
def test_sample_frequencies_match_path_probabilities(vocabulary, library, alpha):
    paths = list(enumerate_segmentations("▁über▁a", library))
    n = 40_000
    weights = np.array(
        [
            np.exp(alpha * vocabulary.log_probabilities[list(path)].sum())
            for path in paths
        ]
    )
    seeds = np.random.default_rng(0).integers(-(2**63), 2**63, n)
    ids, offsets = sample_segmentations(
        pa.array(["über a"] * n), seeds, vocabulary, alpha
    )
    path_counts = Counter(
        tuple(ids[start:end].tolist()) for start, end in zip(offsets, offsets[1:])
    )
    assert set(path_counts) <= set(paths)
    assert [path_counts[path] / n for path in paths] == pytest.approx(
        weights / weights.sum(), abs=0.008
    )


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text() | st.text(" ▁\na"), min_size=1, max_size=4))
def test_round_trip_is_lossless_for_arbitrary_text(vocabulary, library, texts):
    ids, offsets = sample_segmentations(
        pa.array(texts), np.arange(len(texts)), vocabulary, 0.2
    )
    assert vocabulary.decode(ids, offsets).cast(pa.string()).to_pylist() == texts
    assert [
        library.decode(ids[start:end].tolist())
        for start, end in zip(offsets, offsets[1:])
    ] == texts


@pytest.mark.parametrize(
    "few_paths", [3, 10**6], ids=["the longest runs", "all strings"]
)
def test_bulk_path_completion_matches_stepwise_sampling(
    vocabulary, monkeypatch, few_paths
):
    texts = pa.array(
        [
            "-" * 3_000,
            "",
            f"{generate_text(1, 40)} {'=' * 700} é {'ab' * 400}",
            "-" * 3_000,
            " " * 500,
            "x",
        ]
    )

    def sample_with_threshold(threshold):
        monkeypatch.setattr(pieces, "_FEW_PATHS", threshold)
        return [
            array.tolist()
            for array in sample_segmentations(
                texts, np.arange(len(texts)) * 10**9, vocabulary, 0.3
            )
        ]

    assert sample_with_threshold(few_paths) == sample_with_threshold(0)


def test_segmentation_is_deterministic_per_key_and_seed(spark, model):
    docs_df = documents(
        spark,
        [generate_text(0, 200)] * 6 + [generate_text(seed, seed) for seed in range(30)],
    )
    baseline = collect_by_id(sample_pieces(docs_df, model))
    assert (
        collect_by_id(
            sample_pieces(docs_df.filter("doc_id % 3 = 1").repartition(5), model)
        ).items()
        <= baseline.items()
    )
    assert len({tuple(baseline[doc_id]["piece_ids"]) for doc_id in range(6)}) == 6
    assert collect_by_id(sample_pieces(docs_df, model, seed=1))[0] != baseline[0]


def test_round_trip_handles_edge_cases(spark, model):
    docs_df = documents(
        spark,
        EDGE_CASE_TEXTS * 2,
        [*range(len(EDGE_CASE_TEXTS) - 1), None] * 2,
        clashing=("piece_ids",),
    )
    rows = (
        decode_pieces(sample_pieces(docs_df, model), model, name="decoded")
        .toArrow()
        .to_pylist()
    )
    assert [row["decoded"] for row in rows] == [
        text or "" for text in EDGE_CASE_TEXTS
    ] * 2
    assert all(
        row["round_trip"] and row["n_pieces"] == len(row["piece_ids"]) for row in rows
    )
    assert (
        rows[: len(EDGE_CASE_TEXTS)] == rows[len(EDGE_CASE_TEXTS) :]
        and rows[0]["piece_ids"] == []
    )
    assert sample_pieces(docs_df.limit(0), model).count() == 0


def test_decode_handles_null_control_and_invalid_ids(spark, model, library):
    word_id = library.piece_to_id("▁the")
    invalid_byte_id = library.piece_to_id("<0xFF>")
    ids_df = table(
        spark,
        [(None,), ([],), ([1, word_id, None, 10**6, -1, 2],), ([invalid_byte_id],)],
        "piece_ids array<int>",
    )
    assert [row.text for row in decode_pieces(ids_df, model).collect()] == [
        "",
        "",
        "the",
        "\ufffd",
    ]


def test_job_output_decodes_with_sentencepiece(spark, small, library):
    rows = collect_by_id(sampled_pieces(spark, small))
    for doc in read_table_rows(small, "documents"):
        assert library.decode(rows[doc["doc_id"]]["piece_ids"]) == doc["text"]
