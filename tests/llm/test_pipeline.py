"""Check that each stage processes the previous stage's output. All test text is synthetic."""

from collections import Counter
from random import Random

import corpus_pipeline
from playmart.llm.corpus import read_table
from playmart.session import materialize
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    append_data_file,
    make_document_rows,
    mutate_text,
    generate_text,
)

NAME_COLLISION_SCHEMA = f"{DOCUMENT_SCHEMA}, size string, taken string, row string, node string, score string"
LABELS_SCHEMA = "doc_id bigint, quality int"


def test_pipeline_filters_deduplicates_mixes_and_packs(spark, tmp_path):
    rng = Random(1)
    clean_texts = [generate_text(rng, rng.randint(100, 300)) for _ in range(90)]
    low_quality_texts = [
        generate_text(rng, 100).upper().replace(" ", "!! ") for _ in range(30)
    ]
    duplicate_texts = [
        f"{clean_texts[0]} ",
        clean_texts[1],
        mutate_text(rng, clean_texts[2], 1),
        None,
        "",
    ]
    rows = make_document_rows(clean_texts + low_quality_texts + duplicate_texts)
    rows += [rows[3], (None, generate_text(rng, 150), None, None, None)]
    append_data_file(
        tmp_path / "documents.parquet",
        NAME_COLLISION_SCHEMA,
        [(*row, *"abcde") for row in rows],
    )
    append_data_file(
        tmp_path / "labels.parquet",
        LABELS_SCHEMA,
        [(n, int(n < 90)) for n in range(10, 110)],
    )

    docs_df = read_table(spark, str(tmp_path), "documents")
    ids_by_stage = {}
    input_rows = set(docs_df.collect())
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        output_rows = docs_df.collect()
        assert name == "packing" or set(output_rows) <= input_rows
        ids_by_stage[name] = Counter(row.doc_id for row in output_rows)

    assert ids_by_stage["quality"] == Counter([*range(90), 120, 121, 122, 3, None])
    assert ids_by_stage["exact_dedup"] == Counter([*range(1, 90), 120, 122, None])
    assert ids_by_stage["near_dedup"] == Counter([*range(1, 90), 120, None])
    assert (
        ids_by_stage["mixing"].keys() < ids_by_stage["near_dedup"].keys()
        and ids_by_stage["mixing"][None] == 3
    )
    counts_by_source = Counter(
        doc_id % 3 for doc_id in ids_by_stage["mixing"].elements() if doc_id
    )
    assert counts_by_source[0] > 2 * counts_by_source[1] > 2 * counts_by_source[2] > 0
    assert ids_by_stage["packing"] == ids_by_stage["mixing"]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    append_data_file(tmp_path / "documents.parquet", DOCUMENT_SCHEMA, [])
    append_data_file(tmp_path / "labels.parquet", LABELS_SCHEMA, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
