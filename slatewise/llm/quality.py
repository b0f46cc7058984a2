"""A text quality classifier: a factorisation machine (Rendle, 2010) on word, structure and metadata features.

Every pair of features interacts through the inner product of two latent vectors. The sum over all pairs is half of
"the square of the sum minus the sum of the squares", so scoring is linear in document length. Feature extraction and
scoring run on the executors; the weights are fitted on a bounded sample of the labelled rows.
"""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatewise.llm.arrays import (
    GOLDEN_GAMMA,
    flatten_list_array,
    splitmix64_mix,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    to_list_array,
)
from slatewise.llm.tables import text_or_empty
from slatewise.llm.texts import (
    Folded,
    to_code_points,
    map_texts,
    apply_text_kernel,
    translate,
)
from slatewise.sources.delimited import quote_column_name

MAX_TRAINING_ROWS = 10_000

_LOWER, _UPPER, _DIGIT, _BLANK, _LINE_END, _PAUSE, _SYMBOL = _CLASSES = range(7)

# Feature layout, in order: text statistics, length bucket, hashed metadata values, hashed words.
_NUM_STATISTICS = 12
_METADATA_OFFSET = _NUM_STATISTICS + 16
_WORDS_OFFSET = _METADATA_OFFSET + 2**10
_WORD_HASH_BITS = 16
NUM_FEATURES = _WORDS_OFFSET + 2**_WORD_HASH_BITS

_BATCH_ROWS = 128
_MIN_TRAINING_STEPS = 300


class SparseRows(NamedTuple):
    """A CSR matrix of (feature index, value) pairs. Every row must be non-empty."""

    inputs: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        lengths = np.diff(self.offsets)[row_indices]
        positions = concat_ranges(self.offsets[row_indices], lengths)
        return SparseRows(
            self.inputs[positions], self.values[positions], lengths_to_offsets(lengths)
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(weights[self.inputs] * self.values, self.offsets[:-1])


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return _UPPER if category == "Lu" else _LOWER
    if character.isspace():
        return _LINE_END if character == "\n" else _BLANK
    return (
        _DIGIT
        if category[0] == "N"
        else _PAUSE if character in ".,;:'\"()-’、。，" else _SYMBOL
    )


def _count_distinct_per_row(
    hashes: np.ndarray, row_indices: np.ndarray, n_rows: int
) -> np.ndarray:
    keys = np.sort(row_indices << 32 | (hashes >> np.uint64(32)).astype(np.int64))
    return np.bincount(keys[np.diff(keys, prepend=-1) > 0] >> 32, minlength=n_rows)


def _compute_text_statistics(
    texts: pa.Array, words: np.ndarray, word_offsets: np.ndarray
) -> np.ndarray:
    """Compute character composition and repetition statistics for each text, each between 0 and 1."""
    code_points, offsets = to_code_points(texts)
    bins = offsets_to_row_indices(offsets) * len(_CLASSES) + translate(
        code_points, _classify_character
    )
    counts = (
        np.bincount(bins, minlength=len(texts) * len(_CLASSES))
        .reshape(len(texts), -1)
        .T
    )
    n_characters = np.diff(offsets)
    n_words = np.diff(word_offsets)
    row_indices = offsets_to_row_indices(word_offsets)
    per_word = 1 / np.maximum(n_words, 1)

    is_repeat = (words[1:] == words[:-1]) & (row_indices[1:] == row_indices[:-1])
    same_row = row_indices[2:] == row_indices[:-2]
    trigrams = splitmix64_mix(
        (words[:-2] * GOLDEN_GAMMA + words[1:-1]) * GOLDEN_GAMMA + words[2:]
    )[same_row]
    statistics = [
        counts[_UPPER] / n_characters,
        counts[_DIGIT] / n_characters,
        counts[_BLANK] / n_characters,
        counts[_SYMBOL] / n_characters,
        counts[_SYMBOL] * per_word,
        counts[_PAUSE] * per_word,
        counts[_LINE_END] * per_word,
        (counts[_LOWER] + counts[_UPPER]) * per_word / 16,
        np.bincount(row_indices[1:][is_repeat], minlength=len(texts)) * per_word,
        (n_words - _count_distinct_per_row(words, row_indices, len(texts))) * per_word,
        (
            np.maximum(n_words - 2, 0)
            - _count_distinct_per_row(trigrams, row_indices[2:][same_row], len(texts))
        )
        * per_word,
        np.log1p(n_words) / 12,
    ]
    return np.minimum(np.stack(statistics, axis=1), 1.0)


def extract_text_features(texts: pa.Array, metadata: pa.ListArray) -> SparseRows:
    """Extract sparse features per text. Word features are square roots of relative frequency, giving unit L2 norm."""
    n = len(texts)
    words, word_offsets = Folded.of(texts).word_hashes()
    n_words = np.diff(word_offsets)
    buckets = (words >> np.uint64(64 - _WORD_HASH_BITS)).astype(np.int64)
    keys, counts = np.unique(
        offsets_to_row_indices(word_offsets) << _WORD_HASH_BITS | buckets,
        return_counts=True,
    )
    tags, tag_offsets = flatten_list_array(metadata)
    length_bucket = np.minimum(
        _NUM_STATISTICS + np.log2(n_words + 1).astype(np.int64), _METADATA_OFFSET - 1
    )

    feature_groups = [
        (
            *np.divmod(np.arange(n * _NUM_STATISTICS), _NUM_STATISTICS),
            _compute_text_statistics(texts, words, word_offsets).ravel(),
        ),
        (np.arange(n), length_bucket, np.ones(n)),
        (
            offsets_to_row_indices(tag_offsets),
            _METADATA_OFFSET + tags % (_WORDS_OFFSET - _METADATA_OFFSET),
            np.ones(len(tags)),
        ),
        (
            keys >> _WORD_HASH_BITS,
            _WORDS_OFFSET + keys % 2**_WORD_HASH_BITS,
            np.sqrt(counts / n_words[keys >> _WORD_HASH_BITS]),
        ),
    ]
    row_indices, feature_indices, values = (
        np.concatenate(column) for column in zip(*feature_groups)
    )
    order = np.argsort(row_indices, kind="stable")
    return SparseRows(
        feature_indices[order],
        values[order].astype(np.float32),
        lengths_to_offsets(np.bincount(row_indices)),
    )


@dataclass
class FactorizationMachine:
    """``factors`` has one row per latent dimension; ``metadata`` lists the feature columns used besides the text."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    metadata: tuple[str, ...] = ()

    def margins(self, features: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's log odds and its weighted sum of factors per latent dimension."""
        sums = np.stack([features.dot(dimension) for dimension in self.factors])
        squares = features._replace(
            values=np.square(features.values, dtype=np.float64)
        ).dot(np.square(self.factors).sum(0))
        return (
            self.bias
            + features.dot(self.weights)
            + (np.square(sums).sum(0) - squares) / 2,
            sums,
        )

    def probabilities(self, features: SparseRows) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(self.margins(features)[0] / 2)

    def gradients(self, features: SparseRows, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean log loss with respect to the bias, weights and factors."""
        margins, sums = self.margins(features)
        errors = (0.5 + 0.5 * np.tanh(margins / 2) - labels) / len(labels)
        row_indices = offsets_to_row_indices(features.offsets)
        weighted_errors = errors[row_indices] * features.values

        def sum_by_feature(values: np.ndarray) -> np.ndarray:
            return np.bincount(features.inputs, values, len(self.weights))

        interaction_terms = np.stack(
            [
                sum_by_feature(weighted_errors * dimension[row_indices])
                for dimension in sums
            ]
        )
        return [
            errors.sum(keepdims=True),
            sum_by_feature(weighted_errors),
            interaction_terms
            - self.factors * sum_by_feature(weighted_errors * features.values),
        ]


def fit_factorization_machine(
    features: SparseRows,
    labels: np.ndarray,
    penalties: np.ndarray,
    rank: int,
    epochs: int,
    seed: int,
) -> FactorizationMachine:
    """Minimise the log loss plus a per-feature L2 penalty, using AdaGrad on shuffled mini-batches."""
    rng = np.random.default_rng(seed)
    seen = np.bincount(features.inputs, minlength=len(penalties)) > 0
    log_odds = np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 1)])
    model = FactorizationMachine(
        log_odds, np.zeros(len(seen)), rng.normal(0, 0.02, (rank, len(seen))) * seen
    )
    if not len(labels):
        return model

    parameters = [
        (model.bias, 0.0, 0.3),
        (model.weights, penalties, 0.5),
        (model.factors, penalties, 0.1),
    ]
    accumulators = [np.full_like(values, 1e-4) for values, _, _ in parameters]
    n_batches = -(-len(labels) // _BATCH_ROWS)
    for _ in range(max(epochs, _MIN_TRAINING_STEPS // n_batches)):
        for batch in np.array_split(rng.permutation(len(labels)), n_batches):
            gradients = model.gradients(features.take(batch), labels[batch])
            for (values, penalty, learning_rate), accumulator, gradient in zip(
                parameters, accumulators, gradients
            ):
                gradient += penalty * values
                accumulator += np.square(gradient)
                values -= learning_rate * gradient / np.sqrt(accumulator)
    return model


def _hash_metadata(columns: Sequence[str]) -> Column:
    hashes = [
        F.xxhash64(F.lit(name), F.col(quote_column_name(name)).cast("string"))
        for name in columns
    ]
    return F.array(*hashes).cast("array<bigint>")


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    metadata: Sequence[str] = (),
    sample_rows: int = MAX_TRAINING_ROWS,
    rank: int = 8,
    epochs: int = 4,
    word_penalty: float = 3e-3,
    seed: int = 0,
) -> FactorizationMachine:
    """Fit a classifier for a 0/1 ``label`` on at most ``sample_rows`` labelled documents, sampled by ``doc_id`` hash.

    The features are the full text's words, statistics and length bucket, and the values of the categorical
    ``metadata`` columns (including null). Rows with a null id or label are ignored. Rows are deduplicated by id,
    using the mean label and the maximum text. With no labelled documents, every score is 0.5.
    """
    sampled_labels = (
        labels.filter(F.col(label).isNotNull())
        .groupBy("doc_id")
        .agg(F.avg(label).alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id")
        .limit(sample_rows)
    )
    content = F.struct(
        text_or_empty("text").alias("text"), _hash_metadata(metadata).alias("tags")
    )
    examples = (
        docs.select("doc_id", content.alias("content"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("content").alias("content"))
        .select("doc_id", "label", "content.*")
    )

    def featurize_batch(texts: pa.Array, tags: pa.ListArray) -> list[pa.Array]:
        feature_indices, values, offsets = extract_text_features(texts, tags)
        return [
            to_list_array(feature_indices.astype(np.int32), offsets),
            to_list_array(values, offsets),
        ]

    features_df = map_texts(
        examples,
        featurize_batch,
        "inputs array<int>, values array<float>",
        F.col("tags"),
    )
    sample = (
        features_df.select("doc_id", "label", "inputs", "values")
        .toArrow()
        .sort_by("doc_id")
    )
    (feature_indices, offsets), (values, _) = (
        flatten_list_array(sample[name].combine_chunks())
        for name in ("inputs", "values")
    )
    # The many word features could overfit noisy labels, so they are regularised far more than the text statistics.
    penalties = np.where(
        np.arange(NUM_FEATURES) < _NUM_STATISTICS, word_penalty / 100, word_penalty
    )
    features = SparseRows(feature_indices.astype(np.int64), values, offsets)
    model = fit_factorization_machine(
        features, sample["label"].to_numpy(), penalties, rank, epochs, seed
    )
    model.metadata = tuple(metadata)
    return model


def _build_score_column(docs: DataFrame, model: FactorizationMachine) -> Column:
    def score_batch(texts: pa.Array, tags: pa.ListArray) -> list[np.ndarray]:
        return [model.probabilities(extract_text_features(texts, tags))]

    return apply_text_kernel(
        docs.sparkSession, score_batch, "score double", _hash_metadata(model.metadata)
    )["score"]


def score_quality(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Add or overwrite ``score``, the probability of label 1. No shuffle is needed.

    Every row is scored on its full text, with null treated as an empty string. Identical rows get identical scores.
    """
    return docs.withColumn("score", _build_score_column(docs, model))


def filter_by_min_quality(
    docs: DataFrame, model: FactorizationMachine, min_score: float
) -> DataFrame:
    """Return the rows whose ``score_quality`` score is at least ``min_score``, with their columns unchanged."""
    return docs.filter(_build_score_column(docs, model) >= min_score)
