"""Check token counts and IDs against the reference tokenizer libraries."""

from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from playmart.llm.merging import MAX_VECTORIZED_SYMBOLS, BpeMerger
from playmart.llm.queries import token_counts
from playmart.llm.ragged import Ragged
from playmart.llm.token_counts import SentencePieceCounter, count_tokens
from playmart.llm.token_ids import TextEncoder
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    append_data_file,
    make_document_rows,
    make_documents_df,
    generate_text,
    get_tokenizer_path,
)

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
WORD_BPE_FILE = "word_bpe_49k.json"

_LATIN_CHAR_STRATEGY = st.characters(max_codepoint=0x17F) | st.sampled_from(" etaoin'")
TEXTS_STRATEGY = st.lists(
    st.text() | st.text(_LATIN_CHAR_STRATEGY) | st.sampled_from(EDGE_CASE_TEXTS[1:]),
    max_size=5,
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def sentencepiece():
    return SentencePieceProcessor(
        model_file=get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )


@pytest.fixture(scope="module")
def counter():
    return SentencePieceCounter(get_tokenizer_path(SENTENCEPIECE_MODEL_FILE))


@pytest.fixture(scope="module", params=[WORD_BPE_FILE, "byte_bpe_50k.json"])
def encoders(request):
    path = get_tokenizer_path(request.param)
    return TextEncoder(path), Tokenizer.from_file(path)


def ragged_to_lists(*arrays):
    return [
        array.values[array.span(index)].tolist()
        for array in arrays
        for index in range(len(array))
    ]


def reference_bpe_merge(symbols, merges):
    while candidates := [
        (merges[p][0], i, p) for i, p in enumerate(pairwise(symbols)) if p in merges
    ]:
        _, position, pair = min(candidates)
        symbols = [*symbols[:position], merges[pair][1], *symbols[position + 2 :]]
    return symbols


def test_vectorized_and_heap_bpe_merges_match_reference():
    rng = Random(1)
    pairs = rng.sample([(a, b) for a in range(6) for b in range(6)], 20)
    merges = {pair: (rng.randrange(8), rng.randrange(6)) for pair in pairs}
    lengths = [
        0,
        1,
        2,
        0,
        *range(3, 60),
        MAX_VECTORIZED_SYMBOLS,
        MAX_VECTORIZED_SYMBOLS + 1,
        0,
    ]
    sequences = [rng.choices(range(6), k=length) for length in lengths]
    merged = BpeMerger(merges).merge(
        Ragged.of_lengths(np.array(sum(sequences, [])), lengths)
    )
    assert ragged_to_lists(merged) == [
        reference_bpe_merge(symbols, merges) for symbols in sequences
    ]


@HYPOTHESIS_SETTINGS
@given(TEXTS_STRATEGY)
def test_token_counts_match_sentencepiece(counter, sentencepiece, texts):
    counts = counter.count(pa.array(texts, pa.string()))
    assert counts.tolist() == [len(sentencepiece.encode(text)) for text in texts]


@HYPOTHESIS_SETTINGS
@given(TEXTS_STRATEGY)
def test_token_ids_match_reference_tokenizer(encoders, texts):
    encoder, reference = encoders
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert ragged_to_lists(*encoder.encode(pa.array(texts, pa.string()))) == expected


def test_latin_character_encoding_matches_reference_tokenizer(encoders):
    encoder, reference = encoders
    texts = [f"{c} a{c}b {c}{c}1{c}. '{c}" for c in map(chr, range(0x180))]
    assert ragged_to_lists(*encoder.encode(pa.array(texts))) == [
        reference.encode(t).ids for t in texts
    ]


def test_counts_every_document_without_truncation(spark, sentencepiece, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 4095 + "a",
        "a " * 4096 + "a",
        generate_text(Random(2), 200_000),
    ]
    rows = make_document_rows(texts) * 2 + [(None, "no id", None, None, None)]
    append_data_file(tmp_path / "documents.parquet", DOCUMENT_SCHEMA, rows)
    sizes = [
        (n, len((t or "").encode()), len(sentencepiece.encode(t or "")))
        for n, t, *_ in rows
    ]
    assert {4096, 4097} <= {token_count for *_, token_count in sizes}
    assert token_counts(spark, str(tmp_path)).collect() == [
        (*s, s[2] > 4096) for s in sizes
    ]


def test_handles_column_name_collision_invalid_utf8_and_empty_input(
    spark, sentencepiece
):
    invalid_utf8_df = spark.sql("SELECT string(X'61FF62') AS text, 'old' AS n_tokens")
    token_count = len(sentencepiece.encode("a�b"))
    assert count_tokens(
        invalid_utf8_df, get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    ).drop("text").collect() == [(token_count, 3)]
    empty_df = make_documents_df(spark, ["text"]).where(F.rand() < 0)
    assert (
        count_tokens(empty_df, get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)).collect()
        == []
    )
