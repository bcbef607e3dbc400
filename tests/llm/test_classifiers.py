"""Evaluate the quality and toxicity classifiers on held-out rows. All test text is synthetic."""

import itertools
import zlib
from random import Random

import numpy as np
import pytest

from playmart.llm.quality import (
    FEATURE_DTYPE,
    FactorisationMachine,
    train_quality_model,
)
from playmart.llm.queries import quality_scores, toxicity_scores
from playmart.llm.ragged import Ragged
from playmart.llm.toxicity import train_toxicity_model
from playmart.llm.training import SampleLimit, collect_labelled_sample
from tests.comparing import collect_sorted_rows, fetch_sql_rows
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    append_data_file,
    make_document_rows,
    make_documents_df,
    make_df,
    generate_text,
)

TOXIC_WORDS = ["blorf", "gruk", "snarvel", "twib", "zonkhead"]
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
SINGLE_LABEL_SCHEMA = "doc_id bigint, label int"
CLASSIFIER_CASES = [(quality_scores, "quality", 4, 2), (toxicity_scores, "toxic", 3, 1)]


def make_low_quality_text(rng, text):
    words = text.split()
    spam = "$$$ ".join(words).upper()
    repetitive = " ".join(w for w in words[::9] for _ in range(9))
    return rng.choice([spam, repetitive, " | ".join(words)])


def make_toxic_text(rng, text):
    words = text.split()
    for toxic_word in rng.sample(TOXIC_WORDS, 2):
        words.insert(rng.randrange(len(words)), toxic_word)
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus():
    rng = Random(1)
    labels = [(n, int(n % 5 > 0), int(n % 5 == 1)) for n in range(400)]
    texts = [generate_text(rng, rng.randint(30, 300)) for _ in labels]
    texts[0::5] = [make_low_quality_text(rng, text) for text in texts[0::5]]
    texts[1::5] = [make_toxic_text(rng, text) for text in texts[1::5]]
    return texts, labels


def make_ragged_features(rows):
    return Ragged.of_lengths(
        np.array(sum(rows, []), FEATURE_DTYPE), [len(row) for row in rows]
    )


@pytest.mark.parametrize("query, name, folds, fold", CLASSIFIER_CASES)
def test_predicts_held_out_labels_without_leakage(
    spark, corpus, tmp_path, query, name, folds, fold
):
    texts, labels = corpus
    held_out_ids = {
        n for n in range(500) if zlib.crc32(str(n).encode()) % folds == fold
    }
    rows = (
        make_document_rows(texts + EDGE_CASE_TEXTS)
        + make_document_rows(texts[:3])
        + [(None,) * 5]
    )
    edge_case_labels = [(None, 1, 1), (400, None, None), (9999, 0, 1), *labels[:9]]

    def score_documents(folder, documents, labels):
        append_data_file(
            tmp_path / folder / "documents.parquet",
            f"{DOCUMENT_SCHEMA}, score int",
            documents,
        )
        append_data_file(tmp_path / folder / "labels.parquet", LABELS_SCHEMA, labels)
        return collect_sorted_rows(query(spark, str(tmp_path / folder)))

    scored = score_documents("true", rows, labels + edge_case_labels)
    assert len(scored) == len(rows)
    true_labels = {row[0]: row[1 if name == "quality" else 2] for row in labels}
    for doc_id, is_held_out, score, predicted in scored:
        assert is_held_out == (doc_id in held_out_ids) and 0 <= score <= 1
        assert predicted == (score >= 0.7) == true_labels.get(doc_id, predicted)

    flipped_labels = [
        (n, 1 - q, 1 - t) if n in held_out_ids else (n, q, t) for n, q, t in labels
    ]
    altered_metadata_rows = [
        (n, text, "yy", "other", size) for n, text, _, _, size in reversed(rows)
    ]
    assert score_documents("false", altered_metadata_rows, flipped_labels) == scored


@pytest.mark.parametrize(
    "query, name, least",
    [(*CLASSIFIER_CASES[0][:2], 0.98), (*CLASSIFIER_CASES[1][:2], 0.94)],
)
def test_accuracy_on_a_realistic_corpus(spark, sample_dir, query, name, least):
    true_labels = dict(
        fetch_sql_rows(
            f"SELECT doc_id, {name} FROM '{sample_dir}/labels.parquet'", sample_dir
        )
    )
    rows = [
        row
        for row in query(spark, sample_dir).collect()
        if row.held_out and row[0] in true_labels
    ]
    assert np.mean([row.predicted == true_labels[row.doc_id] for row in rows]) >= least


def test_detects_toxic_words_at_end_of_long_text_and_in_unseen_forms(spark, corpus):
    texts, labels = corpus
    labels_df = make_df(
        spark, SINGLE_LABEL_SCHEMA, [(n, toxic) for n, _, toxic in labels]
    )
    model = train_toxicity_model(make_documents_df(spark, texts), labels_df)
    long_text = generate_text(Random(2), 200_000)
    short_text = generate_text(Random(3), 50)
    cases = [
        long_text,
        f"{long_text} {' kalo '.join(TOXIC_WORDS * 20)}",
        f"“Snarvelling” {short_text} BLORFS!",
    ]
    docs_df = make_documents_df(spark, cases)
    assert [
        row[0] >= 0.7 for row in docs_df.select(model.score(docs_df)).collect()
    ] == [0, 1, 1]


@pytest.mark.parametrize("train", [train_quality_model, train_toxicity_model])
@pytest.mark.parametrize("labels", [[], [(0, 1), (4, 1)]])
def test_model_scores_when_trained_on_empty_or_single_class_labels(
    spark, train, labels
):
    docs_df = make_documents_df(spark, EDGE_CASE_TEXTS)
    empty_df = make_documents_df(spark, [])
    model = train(docs_df, make_df(spark, SINGLE_LABEL_SCHEMA, labels))
    assert all(
        0 <= score <= 1 for (score,) in docs_df.select(model.score(docs_df)).collect()
    )
    assert empty_df.select(model.score(empty_df)).collect() == []


def test_sample_respects_limits_and_skips_conflicting_labels(spark):
    docs_df = make_documents_df(spark, ["ten bytes."] * 50)
    labels_df = make_df(
        spark,
        SINGLE_LABEL_SCHEMA,
        [(n, 1) for n in range(60)] + [(n, 0) for n in range(10)],
    )
    limits = [SampleLimit(), SampleLimit(rows=7), SampleLimit(text_bytes=59)]
    assert [
        len(collect_labelled_sample(docs_df, labels_df, limit)[0]) for limit in limits
    ] == [40, 7, 5]


def test_sum_of_squares_identity_matches_pairwise_sum():
    rng = np.random.default_rng(4)
    weights = rng.normal(size=(9, 4)).astype(np.float32)
    rows = [
        [(i, rng.normal()) for i in rng.permutation(9)[:size]] for size in (3, 0, 1, 9)
    ]
    expected = [
        sum(weights[i, 0] * x for i, x in row)
        + sum(weights[i, 1:] @ weights[j, 1:] * x * y for (i, x), (j, y) in pairs)
        for row in rows
        for pairs in [itertools.combinations(row, 2)]
    ]
    logits = FactorisationMachine(weights).logits(make_ragged_features(rows))
    assert logits == pytest.approx(expected, abs=1e-4)


def test_feature_interactions_learn_xor():
    rows = make_ragged_features([[(a, 1), (2 + b, 1)] for a in (0, 1) for b in (0, 1)])
    model = FactorisationMachine.fit(rows, np.array([0, 1, 1, 0]), features=4, rank=4)
    assert (model.logits(rows) > 0).tolist() == [False, True, True, False]
