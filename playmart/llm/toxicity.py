"""Score toxicity by how much better a text compresses with a dictionary trained on toxic text.

One Zstandard dictionary is trained on non-toxic text and another on toxic text. Each text is split
into windows, and each window is compressed twice: with the non-toxic dictionary alone, and with
both dictionaries, since toxic text is mostly ordinary prose too. The bytes saved are the window's
gain. Calibration on held-out documents selects the minimum gain for a window to count, and maps a
document's total gain to a probability.

Words are compressed as 8-byte hashes, with an extra hash for the stem of a long word. On raw text,
chance syllable matches would save as many bytes as a short insult does.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame

from playmart.llm.ragged import Ragged
from playmart.llm.texts import GOLDEN_GAMMA, count_unique_values, hash_words, over_texts
from playmart.llm.training import SampleLimit, collect_labelled_sample, sigmoid

_WINDOW_CODES = 48
_STEM_LENGTH = 4
_CODE_BYTES = 8
_NON_TOXIC_DICTIONARY_BYTES = 4096
_TRAINING_WINDOWS = 2048
_CALIBRATION_FOLDS = 3
_MIN_GAIN_CANDIDATES = (3, 4, 6, 9, 14, 20)
# Calibration prior and fallback: the gain of one matched word gives a probability of about 0.5.
_PRIOR_COEFFICIENTS = np.array([-4.0, 2.5, 0.0])
# Zstandard leaves a block uncompressed unless it shrinks enough, which would hide small gains.
_PADDING = bytes(48)


@dataclass(frozen=True)
class Dictionaries:
    """The two trained dictionaries. A class with no training data gets an empty dictionary."""

    ordinary: bytes
    toxic: bytes

    @classmethod
    def train(cls, non_toxic: Ragged, toxic: Ragged) -> "Dictionaries":
        """Train both dictionaries, first filtering toxic texts to their discriminative words."""
        discriminative_words = _select_discriminative_words(non_toxic, toxic)
        filtered_toxic = toxic.where(np.isin(toxic.values, discriminative_words))
        return cls(
            _train_dictionary(non_toxic, _NON_TOXIC_DICTIONARY_BYTES),
            _train_dictionary(
                filtered_toxic, 1024 + 8 * _CODE_BYTES * len(discriminative_words)
            ),
        )

    def gains(self, words: Ragged) -> Ragged:
        """Return the bytes saved by the toxic dictionary in each window of each text."""
        windows, window_offsets = words.cut(_WINDOW_CODES)
        padded = [window + _PADDING for window in windows.to_binary().to_pylist()]
        baseline_lengths = _compressed_lengths(
            padded, bytes(len(self.toxic)) + self.ordinary
        )
        return Ragged(
            baseline_lengths - _compressed_lengths(padded, self.toxic + self.ordinary),
            window_offsets,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A calibrated, compression-based toxicity classifier.

    Only windows that save at least `min_gain` bytes add to a text's total gain. `coefficients` are
    the weights of the features from `_build_gain_features`.
    """

    dictionaries: Dictionaries
    min_gain: int
    coefficients: np.ndarray

    def score(self, docs: DataFrame) -> Column:
        """Return the probability that the full `text` of each row in `docs` is toxic.

        Null and empty texts score like a short text with no toxic windows. Identical texts get
        identical scores. Reads no other columns and does not shuffle.
        """
        return over_texts(self._scores, "double", docs["text"])

    def _scores(self, texts: pa.Array) -> np.ndarray:
        gains = self.dictionaries.gains(_encode_texts(texts))
        return sigmoid(
            (_build_gain_features(gains, self.min_gain) * self.coefficients).sum(axis=1)
        )


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, bound: SampleLimit = SampleLimit()
) -> ToxicityModel:
    """Train a model on a sample of the labelled documents, limited in size by `bound`.

    `labels` has `doc_id` and `label`, where 1 means toxic. With no labelled documents, the model
    gives every text the same low score.
    """
    targets, batches = collect_labelled_sample(docs, labels, bound)
    words = Ragged.concatenate([_encode_texts(texts) for (texts,) in batches])

    def train_dictionaries(train_mask: np.ndarray) -> Dictionaries:
        non_toxic, toxic = (
            words.take(np.flatnonzero(train_mask & (targets == t))) for t in (0, 1)
        )
        return Dictionaries.train(non_toxic, toxic)

    # The sample is in random order, so contiguous slices can serve as cross-validation folds.
    folds = np.arange(len(targets)) * _CALIBRATION_FOLDS // max(len(targets), 1)
    held_out_gains = []
    for fold in range(_CALIBRATION_FOLDS):
        dictionaries = train_dictionaries(folds != fold)
        held_out_gains += map(
            dictionaries.gains, words.take(np.flatnonzero(folds == fold)).chunks(2**18)
        )
    gains = Ragged.concatenate(held_out_gains)
    fits = {
        gain: _fit_logistic_regression(_build_gain_features(gains, gain), targets)
        for gain in _MIN_GAIN_CANDIDATES
    }
    min_gain = min(fits, key=lambda gain: fits[gain][0])
    return ToxicityModel(train_dictionaries(folds >= 0), min_gain, fits[min_gain][1])


def _encode_texts(texts: pa.Array) -> Ragged:
    return hash_words(texts, stem=_STEM_LENGTH)


def _select_discriminative_words(
    non_toxic: Ragged, toxic: Ragged, min_lift: float = 8.0
) -> np.ndarray:
    """Return statistically significant words at least `min_lift` times as frequent in toxic texts.

    Toxic occurrences are deduplicated by their neighbouring words, so copies of a text count once.
    Significance uses a likelihood-ratio test, corrected for the number of words tested.
    """
    toxic_words = count_unique_values(toxic)[0].values
    non_toxic_words = np.sort(count_unique_values(non_toxic)[0].values)
    words, doc_counts = np.unique(toxic_words, return_counts=True)
    left_context = np.roll(toxic.values, 2)
    right_context = np.roll(toxic.values, -2)
    context_hashes = (
        left_context * GOLDEN_GAMMA + toxic.values
    ) * GOLDEN_GAMMA + right_context
    deduped_words = toxic.values[np.unique(context_hashes, return_index=True)[1]]
    toxic_counts = np.minimum(
        doc_counts, np.unique(deduped_words, return_counts=True)[1]
    )
    words = words[toxic_counts >= 3]
    toxic_counts = toxic_counts[toxic_counts >= 3]
    if not len(words) or not len(non_toxic_words):
        return words[:0]
    non_toxic_counts = np.searchsorted(
        non_toxic_words, words, "right"
    ) - np.searchsorted(non_toxic_words, words)
    expected_rate = len(toxic_words) / (len(toxic_words) + len(non_toxic_words))
    observed_rate = toxic_counts / (toxic_counts + non_toxic_counts)
    log_likelihood_ratio = toxic_counts * np.log(observed_rate / expected_rate)
    log_likelihood_ratio += non_toxic_counts * np.log(
        (1 - observed_rate).clip(1e-12) / (1 - expected_rate)
    )
    meets_min_lift = toxic_counts / len(
        toxic_words
    ) >= min_lift * non_toxic_counts / len(non_toxic_words)
    return words[meets_min_lift & (log_likelihood_ratio > np.log(len(words)))]


def _train_dictionary(texts: Ragged, max_bytes: int) -> bytes:
    """Train a dictionary of at most `max_bytes` on windows sampled with a fixed seed."""
    if not len(texts.values):
        return b""
    starts = np.random.default_rng(0).integers(
        len(texts.values), size=(_TRAINING_WINDOWS, 1)
    )
    windows = texts.values.take(starts + np.arange(_WINDOW_CODES), mode="wrap")
    samples = [window.tobytes() for window in windows]
    return zstandard.train_dictionary(
        max_bytes, samples, k=4 * _CODE_BYTES, d=_CODE_BYTES
    ).as_bytes()


def _compressed_lengths(windows: list[bytes], dictionary_bytes: bytes) -> np.ndarray:
    # The hash table grows with the dictionary; leading zeros enlarge it so that no word is evicted.
    content = bytes(8 * len(dictionary_bytes)) + _PADDING + dictionary_bytes + _PADDING
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST, hash_log=20, min_match=5
    )
    dictionary.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress
    return np.fromiter(map(len, map(compress, windows)), np.int64, len(windows))


def _build_gain_features(gains: Ragged, min_gain: int) -> np.ndarray:
    """Build per-text features: intercept, log total gain of qualifying windows, log window count."""
    total_gain = gains.holding(gains.values * (gains.values >= min_gain)).reduced()
    return np.column_stack(
        [np.ones(len(gains)), np.log1p(total_gain), np.log1p(gains.lengths)]
    )


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, l2_penalty: float = 0.1
) -> tuple[float, np.ndarray]:
    """Fit a logistic regression regularized toward the prior; return its loss and coefficients."""
    coefficients = np.zeros(features.shape[1])
    for _ in range(30):
        probs = sigmoid(features @ coefficients)
        gradient = features.T @ (probs - targets) + l2_penalty * (
            coefficients - _PRIOR_COEFFICIENTS
        )
        hessian = (features.T * probs * (1 - probs)) @ features + l2_penalty * np.eye(
            len(gradient)
        )
        coefficients -= np.linalg.solve(hessian, gradient)
    return (
        np.logaddexp(0, (1 - 2 * targets) * (features @ coefficients)).sum(),
        coefficients,
    )
