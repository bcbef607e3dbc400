"""Vectorized text processing for UDFs: characters, words and word hashes as ragged arrays."""

import gc
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from playmart.llm.corpus import null_to_empty
from playmart.llm.ragged import Ragged, split_balanced_ranges, lengths_to_offsets

BATCH_BYTES = 2**20

# Character classes, ordered so that a word is a run of characters at or above a minimum class.
LINE_END, SPACE, SYMBOL, PUNCTUATION, DIGIT, CAPITAL, LETTER = KINDS = range(7)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def _build_char_class_table() -> np.ndarray:
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    char_classes = np.full(len(characters), SYMBOL, np.uint8)
    char_classes[np.char.isalpha(characters)] = LETTER
    char_classes[np.char.isupper(characters)] = CAPITAL
    char_classes[np.char.isdigit(characters)] = DIGIT
    char_classes[np.char.isspace(characters)] = SPACE
    char_classes[[ord(char) for char in ".,;:?'\"()-"]] = PUNCTUATION
    char_classes[ord("\n")] = LINE_END
    return char_classes


CHAR_CLASS_TABLE = _build_char_class_table()


def over_texts(
    compute: Callable[..., pa.Array | np.ndarray],
    result_type: str,
    text: Column | str,
    *others: Column,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply `compute` as an Arrow UDF to `text` and any additional columns in `others`.

    `compute` receives whole texts in batches of about `batch_bytes`, so its memory use doesn't
    depend on how many long texts share a Spark batch. Nulls are passed as empty strings, and
    invalid UTF-8 as replacement characters.
    """

    def compute_in_batches(*columns: pa.Array) -> pa.Array:
        results = (
            compute(*batch)
            for batch in iter_text_batches(*columns, batch_bytes=batch_bytes)
        )
        return pa.concat_arrays(
            [r if isinstance(r, pa.Array) else pa.array(r) for r in results]
        )

    return F.arrow_udf(compute_in_batches, result_type)(sanitize_utf8(text), *others)


def limit_arrow_batch_size(spark: SparkSession, max_bytes: int = 8 * 2**20) -> None:
    """Cap the size of Arrow batches sent to Python, unless the user has already configured it.

    An executor holds several off-heap copies of each batch.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, max_bytes)


def sanitize_utf8(text: Column | str) -> Column:
    return F.make_valid_utf8(null_to_empty(text))


def iter_text_batches(
    texts: pa.Array, *others: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[list[pa.Array]]:
    for start, end in split_balanced_ranges(
        lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1), batch_bytes
    ):
        yield [column[start:end] for column in (texts, *others)]
        pa.default_memory_pool().release_unused()
    release_memory()


def release_memory() -> None:
    """Return freed Arrow and NumPy memory to the OS; a long-lived process would retain it."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def to_utf8_bytes(texts: pa.Array) -> Ragged:
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return Ragged(values, offsets - offsets[0])


def to_code_points(texts: pa.Array) -> Ragged:
    utf32_bytes = to_utf8_bytes(texts).values.tobytes().decode().encode("utf-32-le")
    return Ragged.of_lengths(
        np.frombuffer(utf32_bytes, "<u4"), pc.utf8_length(texts).to_numpy()
    )


def hash_words(texts: pa.Array, min_char_class: int = DIGIT, stem: int = 0) -> Ragged:
    """Return a 64-bit hash of each lowercased word.

    Words are runs of letters and digits, or of any non-whitespace if `min_char_class` is `SYMBOL`.
    If `stem` is set, each longer word is preceded by a hash of its first `stem` characters. Uses a
    polynomial rolling hash, so prefix sums over the batch give all word hashes at once.
    """
    code_points = to_code_points(pc.utf8_lower(texts))
    in_word = CHAR_CLASS_TABLE.take(code_points.values) >= min_char_class
    is_boundary = np.zeros(len(in_word) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[code_points.offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
    prefix_sums = _powers(int(GOLDEN_GAMMA), len(is_boundary))
    prefix_sums[1:] *= code_points.values + 1
    np.cumsum(prefix_sums, out=prefix_sums)
    inverse_powers = _powers(pow(int(GOLDEN_GAMMA), -1, 2**64), len(in_word))[starts]
    hashes = mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers)
    words = Ragged(hashes, np.searchsorted(starts, code_points.offsets))
    if not stem:
        return words
    stem_hashes = mix64(
        ~(
            (prefix_sums[np.minimum(starts + stem, ends)] - prefix_sums[starts])
            * inverse_powers
        )
    )
    mask = np.column_stack([ends - starts > stem, np.ones(len(starts), bool)])
    return Ragged(
        np.column_stack([stem_hashes, hashes]).ravel(), 2 * words.offsets
    ).where(mask.ravel())


def hash_shingles(words: Ragged, width: int) -> Ragged:
    """Hash each shingle of `width` words. A shorter text gives one shingle of all its words."""
    remaining = np.repeat(words.offsets[1:], words.lengths) - np.arange(
        len(words.values)
    )
    hashes = words.values.copy()
    for step in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes[:-step] += words.values[step:] * (remaining[:-step] > step)
    is_complete = remaining >= np.repeat(
        np.minimum(words.lengths, width), words.lengths
    )
    return words.holding(mix64(hashes)).where(is_complete)


def count_unique_values(sequences: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return the distinct values of each sequence in ascending order, and their counts."""
    values = sequences.values.copy()
    for index in range(len(sequences)):
        values[sequences.span(index)].sort()
    is_run_start = np.ones(len(values) + 1, bool)
    is_run_start[1:-1] = values[1:] != values[:-1]
    is_run_start[sequences.offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return Ragged(
        values[run_starts[:-1]], np.searchsorted(run_starts, sequences.offsets)
    ), np.diff(run_starts)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
