"""Score document quality with a factorisation machine (Rendle, 2010).

The features are hashed words, text structure statistics and numeric metadata. Each has a linear
weight and a latent vector, and pairwise interactions are the dot products of those vectors.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.ragged import Ragged
from playmart.llm.texts import (
    DIGIT,
    CHAR_CLASS_TABLE,
    KINDS,
    LINE_END,
    to_code_points,
    count_unique_values,
    hash_words,
    over_texts,
    release_memory,
    hash_shingles,
)
from playmart.llm.training import SampleLimit, collect_labelled_sample, sigmoid

NUM_WORD_BUCKETS = 2**16
FEATURE_DTYPE = np.dtype([("index", np.int32), ("value", np.float32)])

_MAX_Z_SCORE = 4


@dataclass(frozen=True)
class FactorisationMachine:
    """Row i of `parameters` holds the linear weight of feature i, followed by its latent vector."""

    parameters: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: Ragged,
        labels: np.ndarray,
        features: int,
        rank: int,
        num_steps: int = 400,
        batch_size: int = 32,
        learning_rate: float = 0.1,
        l2_penalty: float = 1e-3,
    ) -> "FactorisationMachine":
        """Minimise the logistic loss with AdaGrad, regularising only the features in each batch."""
        rng = np.random.default_rng(0)
        model = cls(np.zeros((features, 1 + rank), np.float32))
        seen_features = np.flatnonzero(np.bincount(rows.values["index"]))
        model.parameters[seen_features, 1:] = rng.normal(
            0, 0.01, (len(seen_features), rank)
        )
        sum_sq_grads = np.full_like(model.parameters, 0.1)
        for _ in range(num_steps if len(labels) else 0):
            batch = rng.integers(len(labels), size=batch_size)
            feature_ids, grads = model.gradient(rows.take(batch), labels[batch])
            grads += l2_penalty * model.parameters[feature_ids]
            sum_sq_grads[feature_ids] += grads**2
            model.parameters[feature_ids] -= (
                learning_rate * grads / np.sqrt(sum_sq_grads[feature_ids])
            )
        return model

    def logits(self, rows: Ragged) -> np.ndarray:
        return self._forward(rows)[0]

    def gradient(
        self, rows: Ragged, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature indices in `rows` and the mean loss gradient for their parameters."""
        logits, terms, sums = self._forward(rows)
        row_ids = rows.owners
        grads = sums[row_ids] - terms
        grads[:, 0] = 1
        grads *= (
            (sigmoid(logits) - labels)[row_ids] * rows.values["value"] / len(rows)
        )[:, None]
        feature_ids, inverse = np.unique(rows.values["index"], return_inverse=True)
        return feature_ids, np.column_stack(
            [np.bincount(inverse, column) for column in grads.T]
        )

    def _forward(self, rows: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the forward pass, computing interactions as (square of sum - sum of squares) / 2."""
        terms = (
            self.parameters.take(rows.values["index"], axis=0)
            * rows.values["value"][:, None]
        )
        sums = rows.holding(terms).reduced()
        vectors = terms[:, 1:]
        sum_squares = rows.holding(np.einsum("ij,ij->i", vectors, vectors)).reduced()
        return (
            sums[:, 0] + ((sums[:, 1:] ** 2).sum(axis=1) - sum_squares) / 2,
            terms,
            sums,
        )


@dataclass(frozen=True)
class QualityModel:
    """A factorisation machine trained on `examples` documents.

    `centre` and `spread` are the mean and standard deviation used to standardise numeric features.
    """

    machine: FactorisationMachine
    examples: int
    metadata: Sequence[str]
    centre: np.ndarray
    spread: np.ndarray

    def score(self, docs: DataFrame) -> Column:
        """Return the probability that each row's full `text` is high quality.

        Texts that are null, empty or have no words score 0. Missing metadata is mean-imputed.
        Scoring is deterministic, reads no other columns, and requires no shuffle.
        """
        return over_texts(
            self._scores, "double", "text", *_numeric_columns(docs, self.metadata)
        )

    def _scores(self, texts: pa.Array, *metadata: pa.Array) -> np.ndarray:
        word_features, numeric_features = _extract_features(texts, *metadata)
        logits = self.machine.logits(
            _assemble_feature_rows(
                word_features, numeric_features, self.centre, self.spread
            )
        )
        return sigmoid(logits.astype(np.float64)) * (word_features.lengths > 0)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = ("n_chars",),
    rank: int = 8,
    bound: SampleLimit = SampleLimit(),
) -> QualityModel:
    """Train a quality model on a sample of the labelled documents, limited by `bound`.

    `labels` has columns `doc_id` and `label`, where 1 means high quality. `metadata` lists numeric
    feature columns. If no documents are labelled, every text with words scores 0.5.
    """
    targets, batches = collect_labelled_sample(
        docs, labels, bound, _numeric_columns(docs, metadata)
    )
    rows, mean, std = _build_training_features(batches)
    release_memory()
    model = FactorisationMachine.fit(
        rows, targets, NUM_WORD_BUCKETS + 1 + len(mean), rank
    )
    return QualityModel(model, len(targets), tuple(metadata), mean, std)


def _build_training_features(
    batches: Iterable[list[pa.Array]],
) -> tuple[Ragged, np.ndarray, np.ndarray]:
    """Return the sample's feature rows and the mean and standard deviation of numeric features."""
    word_features, numeric_features = zip(
        *(_extract_features(*batch) for batch in batches)
    )
    masked = np.ma.masked_invalid(np.concatenate(numeric_features))
    mean, std = np.zeros(masked.shape[1]), np.ones(masked.shape[1])
    if len(masked):
        mean, std = masked.mean(axis=0).filled(0), masked.std(axis=0).filled(1).clip(
            0.05
        )
    rows = Ragged.concatenate(
        [
            _assemble_feature_rows(*b, mean, std)
            for b in zip(word_features, numeric_features)
        ]
    )
    return rows, mean, std


def _numeric_columns(docs: DataFrame, names: Sequence[str]) -> list[Column]:
    return [
        (docs[n] if n in docs.columns else F.lit(None)).try_cast("double")
        for n in names
    ]


def _extract_features(
    texts: pa.Array, *metadata: pa.Array
) -> tuple[Ragged, np.ndarray]:
    """Return each text's L2-normalised word features and a dense row of statistics and metadata."""
    words = hash_words(texts)
    buckets, counts = count_unique_values(
        words.holding((words.values % NUM_WORD_BUCKETS).astype(np.int32))
    )
    term_freqs = buckets.holding(counts / np.repeat(words.lengths, buckets.lengths))
    metadata_features = [
        np.arcsinh(column.to_numpy(zero_copy_only=False)) for column in metadata
    ]
    numeric_features = [
        *_compute_layout_stats(texts, words),
        *_compute_repetition_stats(words, term_freqs),
        *metadata_features,
    ]
    word_features = _pack_sparse_features(buckets.values, np.sqrt(term_freqs.values))
    return buckets.holding(word_features), np.column_stack(numeric_features)


def _compute_layout_stats(texts: pa.Array, words: Ragged) -> list[np.ndarray]:
    """Compute character class ratios, word count, mean word length and mean words per line."""
    characters = to_code_points(texts)
    flat_idx = characters.owners * len(KINDS) + CHAR_CLASS_TABLE[characters.values]
    class_counts = (
        np.bincount(flat_idx, minlength=len(texts) * len(KINDS))
        .reshape(-1, len(KINDS))
        .T
    )
    return [
        *np.sqrt(class_counts / characters.lengths.clip(1)),
        np.log1p(words.lengths),
        np.log1p(class_counts[DIGIT:].sum(axis=0) / words.lengths.clip(1)),
        np.log1p(words.lengths / (class_counts[LINE_END] + 1)),
    ]


def _compute_repetition_stats(words: Ragged, term_freqs: Ragged) -> list[np.ndarray]:
    """Compute repetition ratios for words, trigrams, consecutive words and the most common word."""
    num_words = words.lengths.clip(1)
    trigrams = hash_shingles(words, 3)
    repeats_previous = np.append(words.values == np.roll(words.values, 1), False)
    repeats_previous[words.offsets] = False
    return [
        (words.lengths - term_freqs.lengths) / num_words,
        (trigrams.lengths - count_unique_values(trigrams)[0].lengths) / num_words,
        words.holding(repeats_previous[:-1]).reduced() / num_words,
        (term_freqs.reduced(np.maximum) - 1 / num_words).clip(0),
    ]


def _assemble_feature_rows(
    word_features: Ragged,
    numeric_features: np.ndarray,
    mean: np.ndarray,
    std: np.ndarray,
) -> Ragged:
    """Concatenate each text's word features, a bias term and its standardised numeric features."""
    z_scores = np.nan_to_num((numeric_features - mean) / std).clip(
        -_MAX_Z_SCORE, _MAX_Z_SCORE
    )
    dense = np.column_stack([np.ones(len(word_features)), z_scores])
    num_dense = dense.shape[1]
    dense_entries = _pack_sparse_features(
        np.tile(NUM_WORD_BUCKETS + np.arange(num_dense), len(word_features)),
        dense.ravel(),
    )
    values = np.insert(
        word_features.values,
        np.repeat(word_features.offsets[1:], num_dense),
        dense_entries,
    )
    return Ragged.of_lengths(values, word_features.lengths + num_dense)


def _pack_sparse_features(indices: np.ndarray, values: np.ndarray) -> np.ndarray:
    features = np.empty(len(indices), FEATURE_DTYPE)
    features["index"], features["value"] = indices, values
    return features
