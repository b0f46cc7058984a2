from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from slatewise.llm.jobs import PIECE_MODEL
from slatewise.llm.tables import TABLE_SCHEMAS
from slatewise.llm.tokenizing import resolve_tokenizer_path
from slatewise.sources.folders import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_text,
    table,
    write_corpus,
)


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_texts = [generate_text(seed, 120) for seed in range(40)]
    benchmark_text = generate_text(99, 40)
    # The spam texts and the email address are synthetic.
    spam_texts = [
        " ".join([f"{word.upper()}!!"] * 60) for word in generate_text(98, 20).split()
    ]
    injected_texts = [
        clean_texts[0],
        clean_texts[1] + " more",
        f"{generate_text(50, 80)} {benchmark_text}",
        f"{generate_text(51, 120)} ann@mail.example",
    ]
    texts = clean_texts + spam_texts + injected_texts
    data_dir = write_corpus(
        tmp_path,
        documents=[
            (doc_id, text, "en", "web", len(text)) for doc_id, text in enumerate(texts)
        ],
        labels=[(doc_id, int(doc_id < 40)) for doc_id in range(10, 55)],
        benchmark=[(0, benchmark_text)],
    )
    rows_by_id = collect_by_id(corpus_pipeline.run(spark, data_dir))
    tokenizer = SentencePieceProcessor(resolve_tokenizer_path(PIECE_MODEL))
    decoded = {
        doc_id: tokenizer.decode(row["piece_ids"]) for doc_id, row in rows_by_id.items()
    }
    assert decoded == dict(enumerate(clean_texts)) | {
        63: f"{generate_text(51, 120)} <EMAIL>"
    }
    assert all(
        row["n_chars"] == len(decoded[doc_id]) for doc_id, row in rows_by_id.items()
    )


def test_stages_preserve_edge_case_rows_and_schema(spark, tmp_path):
    rows = [
        (doc_id or None, text)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
        if text != ""
    ] * 2
    docs_df = table(spark, rows, TABLE_SCHEMAS["documents"]).selectExpr(
        "*", "'extra' AS score", "1 AS key", "2 AS spans"
    )
    data_dir = write_corpus(tmp_path)
    expected_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == expected_dtypes
    tokenized = (
        corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
        .select("doc_id", "text", "round_trip")
        .collect()
    )
    assert len(tokenized) == len(rows) / 2 and set(map(tuple, tokenized)) == {
        (*row, True) for row in rows
    }


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).count() == 0
