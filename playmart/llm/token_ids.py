"""Tokenize documents with a `tokenizers` file and split the ids into sequence-length pieces."""

import json
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playmart.llm.merging import BpeMerger
from playmart.llm.ragged import Ragged
from playmart.llm.texts import sanitize_utf8, iter_text_batches, to_utf8_bytes

TOKEN_ID_DTYPE = np.dtype("<u4")

# Each distinct word is encoded only once per batch, so large batches save work.
_BATCH_BYTES = 16 * 2**20
_BATCH_WORDS = 2**18

# Config of a lowercasing, byte-level BPE tokenizer that drops whitespace and marks word ends.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_BPE_MODEL_CONFIG = {
    "type": "BPE",
    "dropout": None,
    "continuing_subword_prefix": None,
    "end_of_word_suffix": "</w>",
    "ignore_merges": False,
}

# Words for which that config reduces to lowercasing and splitting where the byte class changes:
# Latin-1 letters and printable ASCII, except characters that start a contraction or special token.
_PLAIN_WORD_PATTERN = "^[!-&(-;=-~À-ÖØ-öø-ÿ]*$"
_MARK, _DIGIT, _LETTER = range(3)
_BYTE_CLASSES = np.full(256, _LETTER, np.uint8)
_BYTE_CLASSES[list(string.punctuation.encode())] = _MARK
_BYTE_CLASSES[list(string.digits.encode())] = _DIGIT


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, eos_id: int, max_length: int
) -> DataFrame:
    """Return one row per document piece: `doc_id`, `piece`, `start`, `length` and `ids`.

    The full `text` is encoded without adding special tokens, then `eos_id` is appended. A null or
    empty text yields only `eos_id`. Only documents longer than `max_length` are split, into full
    pieces plus a remainder. `ids` holds little-endian uint32 values. Every row is treated as a
    document, even with a null or duplicate `doc_id`; other columns are ignored. Does not shuffle.
    """
    encoder = TextEncoder(tokenizer_path)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for ids in encoder.encode(batch["text"]):
                ids_with_eos = np.insert(ids.values, ids.offsets[1:], eos_id)
                pieces, piece_offsets = Ragged.of_lengths(
                    ids_with_eos, ids.lengths + 1
                ).cut(max_length)
                doc_indices = np.repeat(np.arange(len(ids)), np.diff(piece_offsets))
                piece_indices = (
                    np.arange(len(pieces)) - piece_offsets[doc_indices]
                ).astype(np.int32)
                columns = [
                    batch["doc_id"].take(row_offset + doc_indices),
                    piece_indices,
                    pieces.to_binary(),
                ]
                yield pa.record_batch(columns, ["doc_id", "piece", "ids"])
                row_offset += len(ids)

    texts = docs.select("doc_id", sanitize_utf8("text").alias("text"))
    schema = f"doc_id {dict(texts.dtypes)['doc_id']}, piece int, ids binary"
    return texts.mapInArrow(tokenize_batches, schema).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("bigint") * max_length).alias("start"),
        F.expr(f"octet_length(ids) div {TOKEN_ID_DTYPE.itemsize}").alias("length"),
        "ids",
    )


class TextEncoder:
    """Encoder that produces the same token ids as the `tokenizers` library.

    With the config above, words can be encoded independently, so each distinct word is encoded
    once and plain words use vectorized BPE merges. Any other tokenizer falls back to encoding
    whole texts with the library.
    """

    def __init__(self, tokenizer_path: str):
        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merger = None
        config = json.loads(self._tokenizer.to_str())
        if _supports_per_word_encoding(config):
            vocab = config["model"]["vocab"]
            merges = config["model"]["merges"]
            self._merger = BpeMerger(
                {
                    (vocab[a], vocab[b]): (rank, vocab[a + b])
                    for rank, (a, b) in enumerate(merges)
                }
            )
            suffixes = ("", _BPE_MODEL_CONFIG["end_of_word_suffix"])
            self._byte_ids = np.array(
                [
                    [vocab[c + suffix] for c in _build_byte_alphabet()]
                    for suffix in suffixes
                ]
            )

    def encode(self, texts: pa.Array) -> Iterator[Ragged]:
        """Yield the token ids of each text in input order, one chunk of texts at a time."""
        for (batch,) in iter_text_batches(texts, batch_bytes=_BATCH_BYTES):
            if self._merger is None:
                yield self._by_library(batch)
                continue
            word_indices, distinct_words = _dictionary_encode_words(batch)
            ids_per_word = self._encode_words(distinct_words)
            for chunk in word_indices.chunks(_BATCH_WORDS):
                ids = ids_per_word.take(chunk.values)
                yield Ragged(ids.values, ids.offsets[chunk.offsets])

    def _encode_words(self, words: pa.Array) -> Ragged:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        plain_ids = [
            self._by_merging(batch)
            for (batch,) in iter_text_batches(words.filter(is_plain))
        ]
        all_ids = Ragged.concatenate(
            [self._by_library(words.filter(~is_plain)), *plain_ids]
        )
        inverse_order = np.empty(len(words), np.int64)
        inverse_order[np.argsort(is_plain, kind="stable")] = np.arange(len(words))
        return all_ids.take(inverse_order)

    def _by_merging(self, words: pa.Array) -> Ragged:
        utf8 = to_utf8_bytes(pc.utf8_lower(words))
        byte_classes = _BYTE_CLASSES[utf8.values]
        is_boundary = np.ones(len(byte_classes) + 1, bool)
        is_boundary[1:-1] = (byte_classes[1:] != byte_classes[:-1]) | (
            byte_classes[1:] == _DIGIT
        )
        is_boundary[utf8.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        symbols = self._byte_ids[is_boundary[1:].view("u1"), utf8.values]
        merged = self._merger.merge(Ragged(symbols, boundaries))
        offsets = merged.offsets[np.searchsorted(boundaries, utf8.offsets)]
        return Ragged(merged.values.astype(TOKEN_ID_DTYPE), offsets)

    def _by_library(self, texts: pa.Array) -> Ragged:
        encodings = (
            self._tokenizer.encode(t.as_py(), add_special_tokens=False) for t in texts
        )
        ids = [np.array(encoding.ids, TOKEN_ID_DTYPE) for encoding in encodings]
        return Ragged.of_lengths(
            np.concatenate([np.empty(0, TOKEN_ID_DTYPE), *ids]), list(map(len, ids))
        )


def _dictionary_encode_words(texts: pa.Array) -> tuple[Ragged, pa.Array]:
    """Return each text's words as dictionary indices, and the dictionary of distinct words."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = pc.dictionary_encode(word_lists.flatten())
    lengths = word_lists.value_lengths().to_numpy()
    return Ragged.of_lengths(encoded.indices.to_numpy(), lengths), encoded.dictionary


def _supports_per_word_encoding(config: dict) -> bool:
    added_tokens = config["added_tokens"]
    return (
        (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _PRE_TOKENIZERS
        and all(
            config["model"].get(name) == value
            for name, value in _BPE_MODEL_CONFIG.items()
        )
        and all(
            "<" in token["content"] and len(token["content"].split()) == 1
            for token in added_tokens
        )
    )


def _build_byte_alphabet() -> list[str]:
    """Build the byte-level BPE alphabet: visible bytes map to themselves, others to U+0100 on."""
    substitutes = iter(range(256, 512))
    return [
        chr(b if chr(b).isprintable() and b != ord(" ") else next(substitutes))
        for b in range(256)
    ]
