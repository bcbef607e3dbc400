"""Count tokens under a SentencePiece BPE model, using vectorized merges over pre-tokens.

SentencePiece loads the vocabulary and normalizes the text; `BpeMerger` applies the merges. Text is
split only at boundaries that no vocabulary piece spans, so the counts match SentencePiece exactly.
"""

import itertools
import re
import sys

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from playmart.llm.corpus import null_to_empty
from playmart.llm.merging import BpeMerger
from playmart.llm.ragged import Ragged
from playmart.llm.texts import (
    to_code_points,
    over_texts,
    iter_text_batches,
    to_utf8_bytes,
)

SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

# Each distinct word is tokenized only once per batch, so large batches save work.
_BATCH_BYTES = 16 * 2**20
# The first code points that take two, three and four bytes in UTF-8.
_UTF8_LENGTH_THRESHOLDS = [0x80, 0x800, 0x10000]
_NUM_CODE_POINTS = sys.maxunicode + 1


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Add `n_bytes` and `n_tokens` for the full `text`, replacing existing columns of those names.

    BOS and EOS tokens are not counted, and strings such as "<s>" are treated as ordinary text.
    Null and empty texts count as 0. Rows are counted independently, without deduplication or a
    shuffle. The model file is read on the driver; executors don't need access to it.
    """
    n_tokens = over_texts(
        SentencePieceCounter(model_path).count,
        "bigint",
        "text",
        batch_bytes=_BATCH_BYTES,
    )
    n_bytes = F.octet_length(null_to_empty("text")).cast("bigint")
    return docs.withColumns({"n_bytes": n_bytes, "n_tokens": n_tokens})


class SentencePieceCounter:
    """Token counter for a BPE model with byte fallback whose pieces don't span words."""

    def __init__(self, model_path: str):
        self._model = model = SentencePieceProcessor(model_file=model_path)
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        regular_ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in reserved_checks)
        ]
        vocab = {model.id_to_piece(i): i for i in regular_ids}
        scores = sorted({model.get_score(i) for i in regular_ids}, reverse=True)
        ranks = {score: rank for rank, score in enumerate(scores)}
        self._merger = BpeMerger(
            {
                (vocab[piece[:split]], vocab[piece[split:]]): (
                    ranks[model.get_score(i)],
                    i,
                )
                for piece, i in vocab.items()
                for split in range(1, len(piece))
                if piece[:split] in vocab and piece[split:] in vocab
            }
        )
        char_to_id = {ord(piece): i for piece, i in vocab.items() if len(piece) == 1}
        self._characters = pd.Index(list(char_to_id))
        self._symbols = np.array([*char_to_id.values(), model.unk_id()])
        bigrams = {
            pair for piece in vocab for pair in itertools.pairwise(map(ord, piece))
        }
        self._inner_pairs = pd.Index(
            [left * _NUM_CODE_POINTS + right for left, right in bigrams]
        )

        test_texts = [
            " ".join(list(vocab)[start::97]) + "\U0010fffd" for start in range(8)
        ]
        test_texts += [text.replace(" ", "") for text in test_texts]
        counts_match = self.count(pa.array(test_texts)).tolist() == [
            len(model.encode(t)) for t in test_texts
        ]
        if not counts_match or any(
            re.search(f"[^{SPACE_MARKER}]{SPACE_MARKER}", piece) for piece in vocab
        ):
            raise ValueError(
                f"{model_path} is not a word-wise BPE model with byte fallback"
            )

    def count(self, texts: pa.Array) -> np.ndarray:
        normalized = pa.array(
            (self._model.normalize(text.as_py()) for text in texts), pa.string()
        )
        words, offsets = _split_words(normalized)
        encoded = pc.dictionary_encode(words)
        counts = [
            self._count_words(batch)
            for (batch,) in iter_text_batches(encoded.dictionary)
        ]
        return Ragged(
            np.concatenate(counts)[encoded.indices.to_numpy()], offsets
        ).reduced()

    def _count_words(self, words: pa.Array) -> np.ndarray:
        characters = to_code_points(words)
        code_points = characters.values.astype(np.int64)
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = (
            self._inner_pairs.get_indexer(
                code_points[:-1] * _NUM_CODE_POINTS + code_points[1:]
            )
            < 0
        )
        is_boundary[characters.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        char_indices = self._characters.get_indexer(code_points)
        merged = self._merger.merge(Ragged(self._symbols[char_indices], boundaries))
        counts = np.diff(
            merged.offsets[np.searchsorted(boundaries, characters.offsets)]
        )
        # An out-of-vocabulary character stays one symbol, but byte fallback emits a token per byte.
        extra_bytes = np.searchsorted(
            _UTF8_LENGTH_THRESHOLDS, code_points * (char_indices < 0), side="right"
        )
        return counts + characters.holding(extra_bytes).reduced()


def _split_words(normalized: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words, with their leading space markers, and each text's offset into them."""
    utf8 = to_utf8_bytes(normalized)
    marker = SPACE_MARKER.encode()
    marker_starts = np.flatnonzero(utf8.values == marker[0])
    marker_starts = marker_starts[
        (utf8.values[marker_starts + 1] == marker[1])
        & (utf8.values[marker_starts + 2] == marker[2])
    ]
    is_boundary = np.zeros(len(utf8.values) + 1, bool)
    is_boundary[marker_starts] = True
    is_boundary[marker_starts + len(marker)] = False
    is_boundary[utf8.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = Ragged(utf8.values, boundaries).to_binary().view(pa.string())
    return words, np.searchsorted(boundaries, utf8.offsets)
