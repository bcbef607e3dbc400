"""Check that streaming deduplication matches batch across restarts, crashes and hash collisions."""

from pathlib import Path
from random import Random

import duckdb
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from playmart.llm.duckdb_sql import EXACT_DUPLICATES_SQL
from playmart.llm.exact_dedup import JOURNAL, ExactDeduplicator, drop_exact_duplicates
from playmart.llm.queries import exact_duplicates
from tests.comparing import assert_same_rows
from tests.llm.samples import EDGE_CASE_TEXTS, append_data_file, make_df, generate_text

TEXT_SCHEMA = "doc_id bigint, text string, digest string, locator string"


def test_deduplicates_new_files_against_state_from_previous_runs(
    spark, tmp_path, crash_at
):
    data_dir = tmp_path / "a corpus"
    state_dir = str(tmp_path / "state")
    long_text = generate_text(Random(1), 300_000)
    first_batch = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "a b"),
        (21, "ab"),
        (30, long_text),
        (31, long_text + "x"),
    ]
    append_data_file(data_dir / "documents.parquet", TEXT_SCHEMA, first_batch)
    result_df = exact_duplicates(spark, str(data_dir), state_dir).where(
        "doc_id IN (0, 21)"
    )
    assert sorted(row[:4] for row in result_df.collect()) == [
        (0, 3, 4, False),
        (21, 20, 2, False),
    ]

    second_batch = [
        (22, "a\r\nb"),
        (19, "a b"),
        (23, "a b"),
        (24, "AB"),
        (None, "one"),
        (4, "one"),
    ]
    folder = append_data_file(
        data_dir / "documents.parquet",
        TEXT_SCHEMA,
        second_batch + [(29, long_text)] + [(40, "hot")] * 200,
    )
    crash_at(JOURNAL.name, after=True)
    with pytest.raises(StreamingQueryException, match="staged crash"):
        exact_duplicates(spark, str(data_dir), state_dir)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/*.parquet").create_view("documents")
        expected = connection.execute(EXACT_DUPLICATES_SQL).fetchall()
    assert (20, 22, 4, False) in [row[:4] for row in expected]
    assert_same_rows(exact_duplicates(spark, str(data_dir), state_dir), expected)
    assert list(Path(state_dir).rglob("*.changelog"))


def test_keeps_distinct_texts_on_hash_collision(
    warehouse, tmp_path, capsys, without_broadcasts
):
    folder = append_data_file(tmp_path / "texts", TEXT_SCHEMA, [(1, "ab"), (2, "xyz")])
    deduplicator = ExactDeduplicator(
        folder, warehouse, lambda text: F.unhex(F.hex(F.length(text)))
    )
    (query := deduplicator.start()).awaitTermination()
    query.explain()
    assert "ReusedExchange" in capsys.readouterr().out, "the texts are hashed twice"
    append_data_file(
        tmp_path / "texts", TEXT_SCHEMA, [(3, "c d"), (4, "cd"), (5, "xyz")]
    )
    assert_same_rows(
        deduplicator.catch_up().verdicts().drop("digest", "locator"),
        [
            (1, 1, 1, True),
            (2, 2, 2, True),
            (3, 3, 2, True),
            (4, 3, 2, False),
            (5, 2, 2, False),
        ],
    )


def test_deduplication_respects_filter_on_file_scan(spark, tmp_path):
    rows = [
        (1, "a b", "x", "y"),
        (2, "ab", "x", "y"),
        (2, "ab", "x", "y"),
        (3, None, None, None),
    ]
    docs_df = spark.read.parquet(
        append_data_file(tmp_path / "texts", TEXT_SCHEMA, rows)
    ).where("doc_id > 1")
    assert_same_rows(
        drop_exact_duplicates(docs_df), make_df(spark, TEXT_SCHEMA, rows[2:]).collect()
    )
