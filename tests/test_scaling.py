"""Check cluster-scale behaviour on small datasets by lowering Spark's size thresholds."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from playmart.behaviour.sessions import build_session_steps
from playmart.operators.graph import laid_out
from playmart.operators.joins import (
    lookup_join,
    compute_salt_counts,
    skew_join,
    tiled_join,
    anti_join_aggregated,
)
from playmart.operators.rows import sort_balanced, repeat_rows_sorted, top_n_per_group
from playmart.reports.everyday import top_songs
from playmart.reports.queries import report_top_songs, report_user_songs
from playmart.session import CHECKPOINT_SETTING, materialize, get_shared_folder
from playmart.star import StoredStar
from playmart.star.queries import plays_in_time_range
from playmart.star.ranges import compute_song_totals
from playmart.star.rows import song_rows, build_songplay_rows
from playmart.warehouse.schema import SONGPLAYS, SONGS
from playmart.warehouse.sql import run_sql
from tests.comparing import assert_same_rows, get_executed_plan, get_partition_sizes
from tests.records import make_event, make_inferred_df, record

NUM_PLAYS = 60_000


@pytest.fixture(autouse=True)
def as_if_large(configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        }
    )


def generate_df(spark, num_rows, template, **expressions):
    literal_columns = {name: F.lit(value) for name, value in template.items()}
    expr_columns = {name: F.expr(sql) for name, sql in expressions.items()}
    return (
        spark.range(num_rows, numPartitions=16)
        .withColumns(literal_columns | expr_columns)
        .drop("id")
    )


@pytest.fixture
def events(spark):
    """Skewed events in which one song accounts for a third of the plays."""
    song_expr = "string(IF(id % 3 = 0, 0, id % 1000))"
    return generate_df(
        spark,
        NUM_PLAYS,
        make_event(),
        song=song_expr,
        userid="id",
        ts="1000L * hash(id)",
    )


@pytest.fixture
def catalog(spark):
    return generate_df(spark, 1000, record(), title="string(id)", song_id="'S' || id")


def test_fact_join_salts_hot_key_without_aqe(events, catalog, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    fact_df = build_songplay_rows(events, catalog)
    partition_sizes = get_partition_sizes(fact_df)
    joins = re.findall(r"(\w+Join) \[(\w+)", get_executed_plan(fact_df))
    assert sorted(joins) == [("BroadcastHashJoin", "_key_hash")] * 2 + [
        ("SortMergeJoin", "title")
    ]
    assert sum(partition_sizes) == NUM_PLAYS and max(partition_sizes) < NUM_PLAYS / 8


def test_fact_join_avoids_shuffle_for_small_catalog(events, catalog, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1m"})
    assert "hashpartitioning" not in get_executed_plan(
        build_songplay_rows(events, catalog)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, how):
    key_expr = "CASE id % 4 WHEN 0 THEN 1 WHEN 1 THEN 99 WHEN 2 THEN NULL ELSE id % 50 END AS key"
    df = spark.range(400, numPartitions=5).selectExpr(key_expr, "id")
    lookup_df = spark.range(30).selectExpr("nullif(id % 20, 0) AS key", "id AS value")
    expected_df = df.join(lookup_df, "key", how)
    assert_same_rows(lookup_join(df, lookup_df, ["key"], how), expected_df.collect())


def test_salt_counts_scale_with_key_frequency_on_large_cluster(spark):
    zipf_df = spark.range(500_000).selectExpr("int(pow(20000, id / 500000)) AS key")
    salt_counts = dict(
        compute_salt_counts(zipf_df, F.col("key"), tasks=20_000).collect()
    )
    assert (salt_counts[1], salt_counts[10], salt_counts[100]) == (2800, 385, 41)
    assert sum(salt_counts.values()) < 2 * 20_000


def test_bucketed_join_avoids_shuffle_unless_bucket_is_skewed(
    warehouse, events, catalog, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "64k"})
    statement = "SELECT title, user_id FROM songplays JOIN songs USING (song_id)"
    uniform_df, hot_key_df = (
        build_songplay_rows(events.where(f"song {op} '0'"), catalog)
        for op in ("!=", "=")
    )
    for table in (SONGPLAYS, SONGS):
        warehouse.raise_buckets(
            table, max(8, warehouse.spark.sparkContext.defaultParallelism)
        )
    warehouse.append_all((SONGPLAYS, uniform_df), (SONGS, song_rows(catalog)))
    assert "Exchange" not in get_executed_plan(run_sql(warehouse, statement))
    assert (
        "Exchange"
        not in get_executed_plan(top_songs(StoredStar(warehouse))).partition("Join")[2]
    )

    warehouse.append(SONGPLAYS, hot_key_df.union(hot_key_df))
    assert "skew=true" in get_executed_plan(run_sql(warehouse, statement))


def test_skew_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="bigint on one side"):
        skew_join(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"])


def test_skew_join_to_aggregate_splits_hot_key(events):
    joined_df = skew_join(
        events.select("song", "ts"), events.groupBy("song").count(), ["song"]
    )
    assert "skew=true" in get_executed_plan(joined_df)


def test_anti_join_is_not_pushed_below_aggregation(events, catalog):
    known_songs_df = catalog.selectExpr("title AS song")
    plan = get_executed_plan(
        anti_join_aggregated(events.groupBy("song").count(), known_songs_df, ["song"])
    )
    assert plan.index("Join") < plan.index("HashAggregate")


def test_skewed_bucket_is_written_and_aggregated_by_multiple_tasks(
    warehouse, events, catalog
):
    warehouse.append_all(
        (SONGPLAYS, build_songplay_rows(events, catalog)), (SONGS, song_rows(catalog))
    )
    rows_per_file_df = warehouse.read(SONGPLAYS).groupBy("_metadata.file_name").count()
    assert max(count for _, count in rows_per_file_df.collect()) < NUM_PLAYS / 6

    bucketed_df = compute_song_totals(warehouse, hot_factor=100)
    assert "Exchange" not in get_executed_plan(bucketed_df)
    shuffled_df = compute_song_totals(warehouse, hot_factor=1.5)
    assert "Exchange" in get_executed_plan(shuffled_df)
    assert_same_rows(shuffled_df, bucketed_df.collect())


def test_session_burst_within_one_hour_is_split_across_tasks(spark):
    burst_exprs = {
        "userid": "IF(id % 3 = 0, 0, id)",
        "ts": "id * 10",
        "page": "string(id)",
    }
    steps_df = build_session_steps(
        generate_df(spark, NUM_PLAYS, make_event(), **burst_exprs), ["page"]
    )
    assert max(get_partition_sizes(steps_df)) < NUM_PLAYS / 8
    assert steps_df.where("next.ts = ts + 30").count() == NUM_PLAYS / 3 - 1


def test_balanced_sort_spreads_equal_keys_across_partitions(events):
    assert (
        max(get_partition_sizes(sort_balanced(events.select("song", "ts"), "song")))
        < NUM_PLAYS / 4
    )


def test_repeated_rows_span_partitions_in_sorted_order(spark):
    counts = [(n, n % 40 + 1) for n in range(1000)] + [(500, 10_001)]
    repeated_df = repeat_rows_sorted(
        make_inferred_df(spark, "value times", counts), "times", ["value"]
    )
    assert repeated_df.collect() == sorted(
        (value,) for value, times in counts for _ in range(times)
    )
    assert max(get_partition_sizes(repeated_df)) < 10_001 / 4


def test_tiled_join_spreads_single_key_across_partitions(spark):
    group_df = spark.range(200).selectExpr("id div 200 AS key", "200 AS size", "id")
    left_df, right_df = (group_df.withColumnRenamed("id", side) for side in "ab")
    partition_sizes = get_partition_sizes(
        tiled_join(left_df, right_df, "key", "size", "a", "b", tile_rows=20)
    )
    assert (
        sum(partition_sizes) == 200 * 200
        and max(partition_sizes) < sum(partition_sizes) / 8
    )


def test_edges_are_not_reshuffled_between_iterations(spark):
    edges_df = spark.range(1000).selectExpr(
        "id % 100 AS src", "id div 10 AS dst", "1D AS weight"
    )
    values_df = spark.range(100).selectExpr("id AS node", "1D AS value")
    with laid_out(edges_df, min_task_edges=300) as graph:
        graph.multiply(values_df).collect()
        plan = get_executed_plan(graph.send(values_df))
    assert "Exchange" not in plan.partition("InMemoryTableScan")[0]


def test_top_n_per_group_applies_partial_limit_before_shuffle(events):
    plan = get_executed_plan(top_n_per_group(events, ["song"], ["ts"], 3))
    assert "row_number(), 3, Partial" in plan.partition("Exchange")[2]


def test_report_pushes_down_filters_and_prunes_columns(spark, odd_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(report_top_songs(spark, odd_dir))
    assert "EqualTo(page,NextSong)" in plan and "useragent" not in plan


def test_time_range_filter_is_pushed_down_to_scan(spark, odd_dir):
    assert "GreaterThanOrEqual(start_time," in get_executed_plan(
        plays_in_time_range(spark, odd_dir)
    )


def test_user_songs_are_sorted_across_partitions(spark, odd_dir):
    keys = [
        (row.user_id, row.title) for row in report_user_songs(spark, odd_dir).collect()
    ]
    assert keys == sorted(keys)


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_SETTING) in path for path in files)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
