"""Roll back one day's faulty batch from the star schema tables without a full rebuild."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.clock import SECOND_MS, is_valid_timestamp
from playmart.functions.values import all_not_null, sum_where
from playmart.operators.joins import (
    with_membership_flag,
    lookup_join,
    split_by_membership,
    anti_join_aggregated,
)
from playmart.operators.rows import get_parallelism
from playmart.operators.sequences import SlicedWindow
from playmart.session import materialize, side_by_side
from playmart.star import StagedStar
from playmart.star.rows import SONG_MATCH_COLUMNS, is_complete_play, play_rows
from playmart.warehouse import Table, Warehouse
from playmart.warehouse.merging import delete_rows, collect_folders, read_candidate_rows
from playmart.warehouse.schema import SONGPLAYS, STAR_TABLES

ROLLBACKS = Table("withdrawals", {"file_date": "date", "generation": "int"})

# The event columns that each table is built from.
_LOG_COLUMNS_BY_TABLE = {
    "songplays": "page song artist ts userid level sessionid location useragent".split(),
    "users": "userid firstname lastname gender level".split(),
    "time": ["ts"],
}


def roll_back_delivery(warehouse: Warehouse, star: StagedStar, day: date) -> None:
    """Delete the rows derived only from records that arrived on `day`. Other rows keep their ids.

    `star` must contain all source records of the star schema, with their `file_date`. Days that
    were already rolled back no longer count as a source. Each table is committed separately, and
    a retry only completes the work that an interrupted call left unfinished.
    """
    spark = warehouse.spark
    generation = warehouse.generation(SONGPLAYS)
    previous_rollbacks = warehouse.read_or_empty(ROLLBACKS).where(
        F.col("generation") == generation
    )
    rolled_back_days = {row.file_date for row in previous_rollbacks.collect()}
    if day not in rolled_back_days:
        rollback_entry = spark.sql(
            "SELECT ? AS file_date, ? AS generation", [day, generation]
        )
        warehouse.append(ROLLBACKS, rollback_entry)
    is_removed = F.col("file_date") == day
    is_retained = ~F.col("file_date").isin(day, *rolled_back_days)
    batch = _filter_staged_star(star, is_removed)
    removed = StagedStar(materialize(batch.events), materialize(batch.catalog))
    retained = _find_related_inputs(_filter_staged_star(star, is_retained), removed)

    def roll_back_table(table: Table) -> None:
        if table is not SONGPLAYS:
            rows_to_delete = anti_join_aggregated(
                _read_row_structs(table, removed),
                _read_row_structs(table, retained),
                ["row"],
            )
            delete_rows(warehouse, table, materialize(rows_to_delete.select("row.*")))
        elif warehouse.folders(table):
            flagged_catalog = star.catalog.withColumns(
                {"record_goes": is_removed, "record_stays": is_retained}
            )
            affected_plays = materialize(
                _find_affected_plays(removed.events, retained.events, flagged_catalog)
            )
            surplus_plays = materialize(_find_surplus_plays(warehouse, affected_plays))
            folders = collect_folders(warehouse, table, surplus_plays)
            delete_rows(warehouse, table, surplus_plays.select("songplay_id"), folders)

    with side_by_side(spark, roll_back_table, STAR_TABLES) as results:
        list(results)


def _filter_staged_star(star: StagedStar, condition: Column) -> StagedStar:
    return StagedStar(star.events.where(condition), star.catalog.where(condition))


def _read_row_structs(table: Table, star: StagedStar) -> DataFrame:
    return table.conform(star.read(table)).select(_row_struct(table))


def _row_struct(table: Table) -> Column:
    """Pack a row of `table` into a struct for null-safe comparison."""
    return F.struct(*table.given_columns).alias("row")


def _find_related_inputs(retained: StagedStar, removed: StagedStar) -> StagedStar:
    """Return the `retained` inputs that may produce the same rows as `removed`, in one scan each.

    A fact row references its song only by ids, so this includes plays of every title that shares
    the ids of a removed catalog record.
    """
    related_catalog = materialize(
        split_by_membership(retained.catalog, removed.catalog.select("artist_id"))[0]
    )
    same_id_records, _ = split_by_membership(
        related_catalog, removed.catalog.select("song_id", "artist_id")
    )
    titles = removed.catalog.union(same_id_records).selectExpr(
        "title AS song", "artist_name AS artist"
    )
    return StagedStar(
        materialize(_find_related_events(retained.events, removed.events, titles)),
        related_catalog,
    )


def _find_related_events(
    retained: DataFrame, removed: DataFrame, titles: DataFrame
) -> DataFrame:
    """Return `retained` events that may share a user, second or play with `removed`, or play `titles`.

    Each event is exploded into one row per table it may affect, with the other columns set to null.
    All events for a user or a second therefore aggregate to one row with their `count`.
    """
    truncated_ts = F.when(is_valid_timestamp(), F.col("ts") - F.col("ts") % SECOND_MS)
    events = retained.withColumn("ts", truncated_ts)
    removed = removed.withColumn("ts", truncated_ts)
    events = with_membership_flag(
        events, removed.select(*_LOG_COLUMNS_BY_TABLE["users"]), "users"
    )
    events = with_membership_flag(events, removed.select("ts"), "time")
    events = with_membership_flag(
        events, removed.where(is_complete_play()).select("userid", "ts"), "moment"
    )
    events = with_membership_flag(events, titles, "title")
    events = events.withColumn(
        "songplays", is_complete_play() & F.expr("moment OR title")
    )

    def null_if_unused(column: str) -> Column:
        tables = [
            table
            for table, source_columns in _LOG_COLUMNS_BY_TABLE.items()
            if column in source_columns
        ]
        return F.when(F.col("table").isin(tables), F.col(column)).alias(column)

    affected_tables = F.array(
        *(F.when(F.col(table), table) for table in _LOG_COLUMNS_BY_TABLE)
    )
    exploded = events.withColumn("table", F.explode(affected_tables)).where(
        all_not_null("table")
    )
    columns = sorted(set().union(*_LOG_COLUMNS_BY_TABLE.values()))
    return exploded.groupBy(*map(null_if_unused, columns)).count()


def _find_affected_plays(
    removed_events: DataFrame, related_events: DataFrame, flagged_catalog: DataFrame
) -> DataFrame:
    """Return each fact `row` that loses a source record, with the copies to keep in `supported`.

    `removed_events` are being rolled back; `related_events` are the retained ones, with a `count`.
    """
    removed_plays = play_rows(
        removed_events.where(is_complete_play()), F.lit(0).alias("remaining")
    )
    plays = removed_plays.union(
        play_rows(related_events, F.col("count").alias("remaining"))
    )
    songs = flagged_catalog.select(
        *SONG_MATCH_COLUMNS, "song_id", "artist_id", "record_goes", "record_stays"
    )
    played_songs, _ = split_by_membership(songs, plays.select(*SONG_MATCH_COLUMNS))
    matched = SONGPLAYS.conform(
        lookup_join(plays, played_songs, SONG_MATCH_COLUMNS), keep_rest=True
    )
    aggregated = matched.groupBy(_row_struct(SONGPLAYS)).agg(
        F.bool_or(F.expr("remaining = 0 OR record_goes")).alias("affected"),
        sum_where(F.col("record_stays"), "remaining").alias("supported"),
    )
    return aggregated.where("affected").select("row", "supported")


def _find_surplus_plays(warehouse: Warehouse, affected_plays: DataFrame) -> DataFrame:
    """Return the id and folder of each stored copy of an affected row beyond its `supported` count."""
    candidates = read_candidate_rows(
        warehouse, SONGPLAYS, affected_plays.select("row.*")
    )
    stored_plays = materialize(
        candidates.select("songplay_id", "folder", _row_struct(SONGPLAYS))
    )
    joined = materialize(lookup_join(stored_plays, affected_plays, ["row"]))
    salt = F.pmod(F.hash("songplay_id"), F.lit(get_parallelism(warehouse.spark)))
    window = SlicedWindow(["row"], ["songplay_id"], salt)
    excess_copies = window.with_row_number(joined.where("supported > 0"), "copy").where(
        "copy > supported"
    )
    return (
        joined.where("supported = 0")
        .union(excess_copies.drop("copy"))
        .select("songplay_id", "folder")
    )
