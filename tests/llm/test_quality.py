import itertools
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from slatewise.llm.jobs import quality_scores
from slatewise.llm.quality import (
    FactorizationMachine,
    SparseRows,
    fit_factorization_machine,
    fit_quality_model,
    filter_by_min_quality,
    score_quality,
)
from tests.helpers import read_table_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    table,
    write_corpus,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_linear_time_margin_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(
        np.array([0.3]), rng.normal(size=9), rng.normal(size=(4, 9))
    )
    indices = np.array([1, 4, 5, 8])
    values = rng.normal(size=4)
    pairwise_sum = sum(
        model.factors[:, i] @ model.factors[:, j] * x * y
        for (i, x), (j, y) in itertools.combinations(zip(indices, values), 2)
    )
    margins, _ = model.margins(SparseRows(indices, values, np.array([0, 4])))
    assert margins[0] == pytest.approx(
        0.3 + model.weights[indices] @ values + pairwise_sum
    )


def test_factorization_machine_learns_xor():
    rows = SparseRows(
        np.tile([0, 2, 0, 3, 1, 2, 1, 3], 20), np.ones(160), np.arange(0, 161, 2)
    )
    labels = np.tile([1.0, 0.0, 0.0, 1.0], 20)
    model = fit_factorization_machine(
        rows, labels, np.full(4, 1e-4), rank=2, epochs=4, seed=0
    )
    assert np.abs(model.probabilities(rows) - labels).max() < 0.2


def test_held_out_documents_are_classified_accurately(spark, medium):
    scored = collect_by_id(quality_scores(spark, medium))
    assert len(scored) == len(read_table_rows(medium, "documents"))
    assert all(row["held_out"] == is_held_out(doc_id) for doc_id, row in scored.items())
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in scored.values())
    held_out = [
        row for row in read_table_rows(medium, "labels") if is_held_out(row["doc_id"])
    ]
    assert (
        np.mean(
            [scored[row["doc_id"]]["predicted"] == row["quality"] for row in held_out]
        )
        >= 0.97
    )


def test_scores_are_independent_of_held_out_labels_language_and_source(
    spark, tmp_path_factory
):
    def compute_scores(flip: bool):
        docs = [
            (
                n,
                generate_text(n, 40) if n % 2 else "spam " * n,
                f"l{flip}{n % 2}",
                f"s{flip}",
            )
            for n in range(40)
        ]
        labels = [(n, (n + (flip and is_held_out(n))) % 2) for n in range(40)]
        data_dir = write_corpus(
            tmp_path_factory.mktemp("data"),
            documents=docs[:: -1 if flip else 1],
            labels=labels,
        )
        return collect_by_id(quality_scores(spark, data_dir))

    assert compute_scores(False) == compute_scores(True)


def test_metadata_columns_can_be_used_as_features(spark):
    docs_df = documents(spark, ["the same text"] * 40).withColumn(
        "site", F.col("doc_id") % 2
    )
    model = fit_quality_model(
        docs_df,
        table(spark, [(n, n % 2) for n in range(30)], LABEL_SCHEMA),
        metadata=["site"],
    )
    assert all(
        (row.score > 0.5) == row.site for row in score_quality(docs_df, model).collect()
    )


def test_scores_edge_case_rows(spark):
    ids = [None, *range(1, len(EDGE_CASE_TEXTS))]
    docs_df = documents(
        spark, EDGE_CASE_TEXTS * 2, ids * 2, clashing=("score", "label", "tags")
    )
    model = fit_quality_model(
        docs_df,
        table(
            spark,
            [(1, 0), (1, 1), (2, None), (None, 1), (5, 1), (999, 0)],
            LABEL_SCHEMA,
        ),
    )
    rows = score_quality(docs_df, model).select("doc_id", "score", "label").collect()
    assert len(rows) == 2 * len(set(rows)) == 2 * len(EDGE_CASE_TEXTS)
    assert all(0 <= row.score <= 1 and row.label == "extra" for row in rows)
    assert len({row.score for row in rows if row.doc_id in (None, 1)}) == 1
    assert filter_by_min_quality(docs_df, model, 0.0).filter(
        "score = 'extra'"
    ).count() == len(rows)


def test_handles_empty_labels_and_documents(spark):
    docs_df = documents(spark, ["some text", None])
    model = fit_quality_model(docs_df, table(spark, [], LABEL_SCHEMA))
    assert [row.score for row in score_quality(docs_df, model).collect()] == [0.5, 0.5]
    assert score_quality(docs_df.limit(0), model).count() == 0
