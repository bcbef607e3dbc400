"""Check that packing places each piece once, uses few sequences and preserves token IDs."""

import math
import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playmart.llm.packing import assemble_sequences, pack_pieces
from playmart.llm.packing_plan import (
    best_fit_decreasing,
    generate_exact_fit_patterns,
    solve_pattern_repeats,
    plan_packing,
)
from playmart.llm.queries import PACKING_TOKENIZER, packing_manifest
from playmart.llm.token_ids import tokenize_into_pieces
from tests.comparing import assert_same_rows, get_partition_sizes
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_document_rows,
    make_documents_df,
    make_df,
    generate_text,
    get_tokenizer_path,
)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(PACKING_TOKENIZER))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def reference_best_fit_bin_count(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        best_fit = min((space for space in free_space if space >= length), default=None)
        free_space.append(
            (free_space.pop(free_space.index(best_fit)) if best_fit else capacity)
            - length
        )
    return len(free_space)


def assert_contiguous_packing(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))


@pytest.mark.parametrize(
    "count, median", [(1, 9), (30, 90), (2000, 5), (2000, 40), (2000, 110)]
)
def test_plan_places_every_piece_with_bin_count_close_to_best_fit(count, median):
    lengths = (
        np.random.default_rng(3).lognormal(math.log(median), 0.8, count).astype(int)
    )
    histogram = np.bincount(lengths := lengths.clip(1, 256), minlength=257)
    plan = plan_packing(histogram)
    placed_counts = Counter()
    for pattern in plan:
        assert sum(length * copies for length, copies in pattern.parts) <= 256
        for length, copies in pattern.parts:
            placed_counts[length] += copies * pattern.repeats
    assert placed_counts == Counter(lengths.tolist())
    reference_bin_count = reference_best_fit_bin_count(lengths, 256)
    assert (
        sum(pattern.repeats for pattern in best_fit_decreasing(histogram.tolist()))
        == reference_bin_count
    )
    assert sum(pattern.repeats for pattern in plan) <= math.ceil(
        reference_bin_count * 1.01
    )


def test_least_squares_finds_optimal_packing_that_best_fit_misses():
    histogram = np.zeros(11, np.int64)
    histogram[[3, 4]] = 2 * 10**9, 10**9
    patterns = generate_exact_fit_patterns(histogram, max_pieces=3, variants=8)
    assert patterns.tolist() == [[4, 3, 3]]
    assert solve_pattern_repeats(patterns, histogram) == pytest.approx([10**9])
    assert sum(pattern.repeats for pattern in plan_packing(histogram)) == 10**9
    assert (
        sum(pattern.repeats for pattern in best_fit_decreasing(histogram.tolist()))
        > 1.16 * 10**9
    )


def test_splits_only_long_documents_and_packs_every_row(spark, ids_of):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 4095,
        "a " * 4096,
        "a " * 8191,
        generate_text(Random(4), 30_000),
    ]
    rows = (
        make_document_rows(texts)
        + make_document_rows(texts[:6])
        + [(None, "no id", None, None, None)]
    )
    expected = []
    for doc_id, text, *_ in rows:
        token_ids = np.array(ids_of(text), "<u4")
        for start in range(0, len(token_ids), 4096):
            piece = token_ids[start : start + 4096]
            expected.append(
                (doc_id, start // 4096, start, len(piece), zlib.crc32(piece))
            )
    name_collision_df = make_df(spark, DOCUMENT_SCHEMA, rows).selectExpr(
        "*", "0 length", "0 ids", "0 piece"
    )
    packed_rows = packing_manifest(name_collision_df).collect()
    assert_same_rows([row[:5] for row in packed_rows], expected)
    assert_contiguous_packing(packed_rows, 4096)


def test_sequences_preserve_document_token_ids(spark, ids_of):
    rng = Random(5)
    texts = [generate_text(rng, rng.randrange(15)) for _ in range(200)]
    pieces_df = tokenize_into_pieces(
        make_documents_df(spark, texts), get_tokenizer_path(PACKING_TOKENIZER), 1, 64
    )
    token_ids_by_doc = {}
    for row in assemble_sequences(pack_pieces(pieces_df, 64)).collect():
        parts = np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        token_ids_by_doc |= {
            doc_id: part.tolist() for doc_id, part in zip(row.doc_ids, parts)
        }
    assert token_ids_by_doc == dict(enumerate(map(ids_of, texts)))


def test_skewed_length_is_spread_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    pieces_df = spark.range(6000).selectExpr(
        "IF(id % 2 = 0, 7, id % 50) length", "0 rank", "0 offset"
    )
    packed_df = pack_pieces(pieces_df, 50)
    assert packed_df.columns == ["length", "rank", "sequence_id", "offset"]
    assert max(get_partition_sizes(packed_df)) < 2500
    assert_contiguous_packing(packed_df.collect(), 50)


def test_empty_input_returns_no_rows_and_invalid_lengths_raise(spark):
    assert packing_manifest(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            spark.range(1).select(F.explode(F.lit([0, 5, 6, None])).alias("length")), 5
        )
