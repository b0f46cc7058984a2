"""PII detection and redaction: high-recall patterns generate candidate spans, and boosted trees classify them.

Well-formed email addresses, IPv4 addresses, card numbers and international phone numbers are always selected. All
other candidates are scored on format and context features, and selected if their calibrated probability makes the
expected cost of redacting them lower than that of leaving them in.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatewise.functions.numeric import deterministic_uniform
from slatewise.llm.boosted_trees import BoostedTrees, fit_boosted_trees
from slatewise.llm.calibration import Calibration, fit_calibrations
from slatewise.llm.span_candidates import PII_KINDS, Candidate, generate_candidates
from slatewise.llm.texts import map_texts
from slatewise.sources.folders import materialize

MAX_TRAINING_CANDIDATES = 50_000

_CANDIDATES_PER_BATCH = 2**12
_SPAN_SCHEMA = "struct<kind: string, start: bigint, end: bigint, certain: boolean, probability: double>"
_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "certain": pa.bool_(),
        "probability": pa.float64(),
    }
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    certain: bool
    probability: float


class SpanModel(NamedTuple):
    """A boosted-tree span classifier with per-kind calibrations that map margins to log odds."""

    trees: BoostedTrees
    calibrations: dict[str, Calibration]

    def scored(self, candidates: Sequence[Candidate]) -> Iterator[Span]:
        for offset in range(0, len(candidates), _CANDIDATES_PER_BATCH):
            batch = candidates[offset : offset + _CANDIDATES_PER_BATCH]
            margins = self.trees.margins(
                np.array([candidate.features for candidate in batch])
            )
            for (kind, start, end, _, _), margin in zip(batch, margins.tolist()):
                log_odds = self.calibrations.get(kind, Calibration(slope=1.0)).log_odds(
                    margin
                )
                yield Span(kind, start, end, False, 0.5 + 0.5 * math.tanh(log_odds / 2))

    def select(
        self, text: str, candidates: Sequence[Candidate], miss_cost: float
    ) -> list[Span]:
        """Select all certain spans, then greedily add likely spans in descending order of probability.

        A likely span is added only if it covers new characters and does not overlap another selected likely span.
        Ties are broken by longest span, then earliest start, then generator order.
        """
        selected = [
            Span(*candidate[:4], 1.0) for candidate in candidates if candidate.certain
        ]
        uncovered = b"\0"
        certain_marker = b"\1"
        likely_marker = b"\2"
        coverage = bytearray(len(text))
        for span in selected:
            coverage[span.start : span.end] = certain_marker * (span.end - span.start)

        scored_spans = self.scored(
            [candidate for candidate in candidates if not candidate.certain]
        )
        likely_spans = [
            span
            for span in scored_spans
            if span.probability * miss_cost > 1 - span.probability
        ]
        for span in sorted(
            likely_spans,
            key=lambda span: (-span.probability, span.start - span.end, span.start),
        ):
            if (
                uncovered in coverage[span.start : span.end]
                and likely_marker not in coverage[span.start : span.end]
            ):
                coverage[span.start : span.end] = likely_marker * (
                    span.end - span.start
                )
                selected.append(span)
        return sorted(
            selected,
            key=lambda span: (span.start, PII_KINDS.index(span.kind), span.end),
        )


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(len(features), -1)


def _label_candidates(texts: pa.Array, annotations: pa.ListArray) -> list[pa.Array]:
    examples = [[] for _ in range(len(texts))]
    for row_idx, _, candidates in generate_candidates(texts):
        true_spans = {
            (span["kind"], span["start"], span["end"])
            for span in annotations[row_idx].as_py() or ()
            if span
        }
        examples[row_idx] = [
            (candidate.kind, candidate.features, candidate[:3] in true_spans)
            for candidate in candidates
            if not candidate.certain
        ]
    example_type = pa.struct(
        {"kind": pa.string(), "features": pa.list_(pa.float64()), "label": pa.bool_()}
    )
    return [pa.array(examples, pa.list_(example_type))]


def fit_span_model(
    annotated_docs: DataFrame,
    max_candidates: int = MAX_TRAINING_CANDIDATES,
    n_trees: int = 80,
    depth: int = 5,
    learning_rate: float = 0.25,
    holdout_fraction: float = 0.25,
) -> SpanModel:
    """Train a span model on ``text`` and its ground-truth ``spans`` (kind, start, end); null means no spans.

    A candidate is labeled positive if it exactly matches a ground-truth span. The trees are trained on at most
    ``max_candidates`` candidates, then calibrated per kind on all candidates from a holdout fraction of the texts.
    Raises ``ValueError`` if the training split contains no candidates.
    """
    schema = (
        "cases array<struct<kind: string, features: array<double>, label: boolean>>"
    )
    labeled_docs = map_texts(
        annotated_docs.select("text", "spans"),
        _label_candidates,
        schema,
        F.col("spans"),
    )
    examples = materialize(
        labeled_docs.select(
            deterministic_uniform(0, "text").alias("lot"), F.inline("cases")
        )
    )
    is_holdout = F.col("lot") < holdout_fraction

    train_sample = (
        examples.filter(~is_holdout)
        .orderBy("lot", "features", "label")
        .limit(max_candidates)
        .toArrow()
    )
    if not train_sample.num_rows:
        raise ValueError("The annotated texts hold no candidate span to learn from")
    labels = train_sample["label"].cast(pa.float64()).to_numpy()
    trees = fit_boosted_trees(
        _to_feature_matrix(train_sample["features"].combine_chunks()),
        labels,
        n_trees,
        depth,
        learning_rate,
    )

    @F.arrow_udf("double")
    def predict_margin(features: pa.Array) -> pa.Array:
        return pa.array(trees.margins(_to_feature_matrix(features)))

    return SpanModel(
        trees,
        fit_calibrations(
            examples.filter(is_holdout),
            predict_margin("features"),
            F.col("label"),
            F.col("kind"),
        ),
    )


def find_personal_data(
    docs: DataFrame, model: SpanModel, miss_cost: float = 2.0
) -> DataFrame:
    """Add or overwrite ``spans``, an array of (kind, start, end, certain, probability) sorted by start, then kind.

    Offsets are in code points, with exclusive ends. ``miss_cost`` is the cost of a false negative relative to a false
    positive. Null or empty text has no spans, and duplicate rows get the same spans. No shuffle is required, and time
    and memory are linear in the text length.
    """

    def find_spans(texts: pa.Array) -> list[pa.Array]:
        spans = [[] for _ in range(len(texts))]
        for row_idx, text, candidates in generate_candidates(texts):
            spans[row_idx] = [
                tuple(span) for span in model.select(text, candidates, miss_cost)
            ]
        return [pa.array(spans, pa.list_(_SPAN_ARROW_TYPE))]

    return map_texts(docs, find_spans, f"spans array<{_SPAN_SCHEMA}>")


def _mask_spans(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def redact_personal_data(
    docs: DataFrame, model: SpanModel, miss_cost: float = 2.0
) -> DataFrame:
    """Replace each span that ``find_personal_data`` detects in ``text`` with a placeholder such as ``<EMAIL>``.

    Overlapping spans are merged into one placeholder. Null text stays null, and all other columns are unchanged.
    """

    def redact(texts: pa.Array, null_mask: pa.Array) -> list[pa.Array]:
        redacted_texts = texts.to_pylist()
        for row_idx, text, candidates in generate_candidates(texts):
            redacted_texts[row_idx] = _mask_spans(
                text, model.select(text, candidates, miss_cost)
            )
        return [
            pa.array(
                redacted_texts,
                pa.string(),
                mask=null_mask.to_numpy(zero_copy_only=False),
            )
        ]

    return map_texts(docs, redact, "text string", F.col("text").isNull())
