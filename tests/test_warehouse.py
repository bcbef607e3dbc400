from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from playmart.warehouse import MissingTableError, Table, Warehouse
from playmart.warehouse.constraints import append_validated
from playmart.warehouse.merging import compact, upsert
from playmart.warehouse.sql import run_sql
from tests.comparing import get_executed_plan, collect_sorted_rows, check_and_drop_ids
from tests.records import make_inferred_df

NOTES = Table("notes", {"topic": "string", "rank": "int"}, required=["topic"])
PARTITIONED_NOTES = replace(NOTES, partition_by=["topic"])
NOTES_WITH_IDENTITY = replace(
    NOTES,
    columns={"songplay_id": "bigint", **NOTES.columns},
    identity="songplay_id",
    distribute_by="topic",
    sort_by=["rank"],
)


@pytest.fixture
def notes(spark):
    return lambda *rows: make_inferred_df(spark, "topic rank", rows)


def reopen_warehouse(warehouse):
    return Warehouse(warehouse.spark, warehouse.location)


def get_table_files(warehouse, table):
    return {
        Path(path.removeprefix("file://"))
        for path in warehouse.read(table).inputFiles()
    }


def test_table_definitions_persist_across_warehouse_instances(warehouse):
    warehouse.create(NOTES_WITH_IDENTITY)
    assert reopen_warehouse(warehouse).tables() == {"notes": NOTES_WITH_IDENTITY}
    assert warehouse.read(NOTES_WITH_IDENTITY).dtypes == list(
        NOTES_WITH_IDENTITY.columns.items()
    )


def test_table_definition_rejects_unknown_columns():
    with pytest.raises(ValueError, match="no column title"):
        replace(NOTES, sort_by=["title"])


def test_drop_is_idempotent(warehouse, notes):
    warehouse.append(NOTES, notes(("a", 1)))
    warehouse.drop(NOTES)
    warehouse.drop(NOTES)
    with pytest.raises(MissingTableError):
        warehouse.read(NOTES)


def test_append_matches_columns_by_name_and_preserves_reader_snapshots(
    warehouse, notes
):
    warehouse.append(NOTES, notes(("a", 1)))
    snapshot_df = warehouse.read(NOTES)
    warehouse.append(NOTES, notes(("b", 2)).select("rank", "topic"))
    assert collect_sorted_rows(snapshot_df) == [("a", 1)]
    assert collect_sorted_rows(
        run_sql(reopen_warehouse(warehouse), "SELECT * FROM notes")
    ) == [("a", 1), ("b", 2)]


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(warehouse, notes):
    warehouse.append(NOTES, notes(("a", 1)))
    evolved_table = replace(NOTES, columns={**NOTES.columns, "done": "boolean"})
    warehouse.append(evolved_table, notes(("b", 2)).withColumn("done", F.lit(True)))
    assert collect_sorted_rows(warehouse.read(evolved_table)) == [
        ("a", 1, None),
        ("b", 2, True),
    ]
    with pytest.raises(ValueError, match="other column types"):
        warehouse.append(Table("notes", {"topic": "int"}), notes(("1", 1)))


def test_failed_write_leaves_table_unchanged(spark, warehouse, notes):
    warehouse.append(NOTES, notes(("a", 1)))
    failing_df = spark.range(8).selectExpr(
        "IF(id = 7, raise_error('lost'), 'b') topic", "id rank"
    )
    with pytest.raises(Exception, match="lost"):
        warehouse.overwrite(NOTES, failing_df)
    assert collect_sorted_rows(reopen_warehouse(warehouse).read(NOTES)) == [("a", 1)]


def test_idempotent_writer_commits_each_sequence_number_once(warehouse, notes):
    for sequence in (0, 0, 1, 0):
        reopen_warehouse(warehouse).once("feed", sequence).append(
            NOTES, notes(("a", sequence))
        )
    assert collect_sorted_rows(warehouse.read(NOTES)) == [("a", 0), ("a", 1)]


def test_publish_rejects_ids_generated_before_concurrent_commit(warehouse, notes):
    staged_write = warehouse.draft(NOTES_WITH_IDENTITY, notes(("a", 1)))
    reopen_warehouse(warehouse).append(NOTES_WITH_IDENTITY, notes(("a", 2)))
    with pytest.raises(FileExistsError):
        warehouse.publish(staged_write)


def test_new_ids_exceed_all_previous_ids_including_deleted(warehouse, notes):
    warehouse.append(NOTES_WITH_IDENTITY, notes(*((topic, 1) for topic in "abcdef")))
    max_id = max(
        row.songplay_id for row in warehouse.read(NOTES_WITH_IDENTITY).collect()
    )
    warehouse.overwrite(
        NOTES_WITH_IDENTITY,
        warehouse.read(NOTES_WITH_IDENTITY).where("songplay_id = 0"),
    )
    reopen_warehouse(warehouse).append(NOTES_WITH_IDENTITY, notes(("a", 2), ("b", 2)))
    result_df = warehouse.read(NOTES_WITH_IDENTITY)
    assert collect_sorted_rows(
        check_and_drop_ids(result_df.where(result_df.songplay_id > max_id))
    ) == [("a", 2), ("b", 2)]


def test_each_distribution_key_is_written_to_one_sorted_file(spark, warehouse):
    df = spark.range(500).selectExpr("id % 20 AS topic", "hash(id) AS rank")
    warehouse.append(NOTES_WITH_IDENTITY, df)
    files = [
        pq.read_table(path).to_pydict()
        for path in get_table_files(warehouse, NOTES_WITH_IDENTITY)
    ]
    assert len(files) == 4 and sum(len(set(file["topic"])) for file in files) == 20
    assert all(file["rank"] == sorted(file["rank"]) for file in files)


def test_rows_with_null_required_column_are_quarantined(warehouse, notes):
    append_validated(warehouse, NOTES_WITH_IDENTITY, notes(("", None), (None, 2)))
    assert collect_sorted_rows(
        check_and_drop_ids(warehouse.read(NOTES_WITH_IDENTITY))
    ) == [("", None)]
    assert collect_sorted_rows(warehouse.read(NOTES_WITH_IDENTITY.quarantine)) == [
        (None, 2, "topic")
    ]


def test_upsert_rewrites_only_affected_partitions(warehouse, notes):
    warehouse.append(PARTITIONED_NOTES, notes(("a", 1), ("b", 1), (None, 1)))
    folders_before = warehouse.folders(PARTITIONED_NOTES, ["a"])
    upsert(
        warehouse, PARTITIONED_NOTES, notes(("b", 2), ("c", 2), (None, 2)), ["topic"]
    )
    assert collect_sorted_rows(warehouse.read(PARTITIONED_NOTES)) == [
        ("a", 1),
        ("b", 2),
        ("c", 2),
        (None, 2),
    ]
    assert warehouse.folders(PARTITIONED_NOTES, ["a"]) == folders_before


def test_compaction_preserves_rows_and_ids(warehouse, notes):
    for rank in (2, 1):
        warehouse.append(NOTES_WITH_IDENTITY, notes(("a", rank)))
    rows_before = collect_sorted_rows(warehouse.read(NOTES_WITH_IDENTITY))
    compact(warehouse, NOTES_WITH_IDENTITY)
    assert collect_sorted_rows(warehouse.read(NOTES_WITH_IDENTITY)) == rows_before
    assert len(get_table_files(warehouse, NOTES_WITH_IDENTITY)) == 1


def test_compaction_skips_large_files_and_already_compact_partitions(warehouse, notes):
    warehouse.append(PARTITIONED_NOTES, notes(("a", 1), ("b", 1)))
    warehouse.append(PARTITIONED_NOTES, notes(("b", 2)))
    folders_before = warehouse.folders(PARTITIONED_NOTES, ["a"])
    compact(warehouse, PARTITIONED_NOTES, small_bytes=10)
    assert len(warehouse.folders(PARTITIONED_NOTES, ["b"])) == 2
    compact(warehouse, PARTITIONED_NOTES)
    assert len(warehouse.folders(PARTITIONED_NOTES, ["b"])) == 1
    assert warehouse.folders(PARTITIONED_NOTES, ["a"]) == folders_before
    assert collect_sorted_rows(warehouse.read(PARTITIONED_NOTES)) == [
        ("a", 1),
        ("b", 1),
        ("b", 2),
    ]


def test_purge_preserves_files_from_other_runs(warehouse, notes):
    reopen_warehouse(warehouse).append(NOTES, notes(("a", 1)))
    other_run_folders = warehouse.folders(NOTES)
    for rank in (2, 3):
        warehouse.overwrite(NOTES, notes(("a", rank)))
    warehouse.purge(NOTES)
    assert warehouse.unused_folders(NOTES) == other_run_folders
    assert collect_sorted_rows(warehouse.read(NOTES)) == [("a", 3)]


def test_replicated_table_is_broadcast_only_within_size_limit(
    warehouse, notes, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    table = replace(NOTES, replicated=True)
    warehouse.append(table, notes(("a", 1)))
    within_limit_df = warehouse.read_for_join(table)
    over_limit_df = warehouse.read_for_join(table, max_bytes=10)
    assert "Broadcast" in get_executed_plan(
        notes(("a", 2)).join(within_limit_df, "topic")
    )
    assert "Broadcast" not in get_executed_plan(
        notes(("a", 2)).join(over_limit_df, "topic")
    )


def test_warehouse_path_supports_spaces_and_special_characters(spark, tmp_path, notes):
    warehouse = Warehouse(spark, str(tmp_path / "my entrepôt"), buckets=2)
    append_validated(warehouse, NOTES_WITH_IDENTITY, notes(("a", 1), (None, 2)))
    for result_df in (
        warehouse.read(NOTES_WITH_IDENTITY),
        warehouse.read_buckets(NOTES_WITH_IDENTITY),
    ):
        assert collect_sorted_rows(check_and_drop_ids(result_df)) == [("a", 1)]
