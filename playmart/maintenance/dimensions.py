"""Incrementally update the star schema dimensions and their variants with enforced unique keys."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.clock import is_valid_timestamp
from playmart.functions.values import has_valid_coordinates, all_not_null, whole_seconds
from playmart.operators.joins import anti_join_aggregated
from playmart.operators.rows import top_n_per_group
from playmart.star import StagedStar
from playmart.star.rows import get_distinct_start_times, build_time_rows
from playmart.warehouse import Table, Warehouse
from playmart.warehouse.constraints import append_validated
from playmart.warehouse.schema import ARTISTS, SONGS, TIME, USERS

CURRENT_USERS = replace(
    USERS,
    name="current_users",
    columns={
        **USERS.columns,
        "first_ts": "bigint",
        "last_ts": "bigint",
        "last_item": "int",
        "first_load": "int",
    },
)
CURRENT_SONGS = replace(
    SONGS, name="current_songs", columns={**SONGS.columns, "file_date": "date"}
)
CONSOLIDATED_ARTISTS = replace(
    ARTISTS,
    name="consolidated_artists",
    columns={**ARTISTS.columns, "song_count": "bigint"},
    required=(),
)

# Upserts keep the row that sorts last by these columns. All of them are persisted, so late-arriving
# data can be compared with the existing row and the result is independent of batch order.
_USER_PRECEDENCE_COLUMNS = [
    "last_ts",
    "last_item",
    "level",
    "last_name",
    "first_name",
    "gender",
]
_SONG_PRECEDENCE_COLUMNS = ["file_date", "year", "duration", "title", "artist_id"]


def merge_users(warehouse: Warehouse, events: DataFrame, load_no: int) -> None:
    """Upsert users from `events`. A late-arriving event never overwrites a newer value."""
    updates = events.where(
        all_not_null("userid", "firstname", "lastname") & is_valid_timestamp()
    ).selectExpr(
        "userid AS user_id",
        "firstname AS first_name",
        "lastname AS last_name",
        "gender",
        "level",
        "ts AS first_ts",
        "ts AS last_ts",
        "iteminsession AS last_item",
        f"{load_no:d} AS first_load",
    )
    by_user = (
        warehouse.read_or_empty(CURRENT_USERS).unionByName(updates).groupBy("user_id")
    )
    merged = by_user.agg(
        F.max(F.struct(*_USER_PRECEDENCE_COLUMNS)).alias("winner"),
        F.min("first_ts").alias("first_ts"),
        F.min("first_load").alias("first_load"),
    )
    warehouse.overwrite(CURRENT_USERS, merged.select("*", "winner.*"))


def merge_songs(warehouse: Warehouse, catalog: DataFrame) -> DataFrame:
    """Upsert new and corrected song records, keeping the latest by `file_date` for each song.

    Returns all stored songs with the `action` taken: 'inserted', 'updated' or 'unchanged'.
    """
    valid_records = catalog.where(all_not_null("song_id", *SONGS.required))
    updates = CURRENT_SONGS.conform(
        valid_records.withColumn("duration", whole_seconds("duration"))
    )
    existing = warehouse.read_or_empty(CURRENT_SONGS)
    latest_record = F.max(F.struct(*_SONG_PRECEDENCE_COLUMNS)).alias("winner")
    merged = existing.unionByName(updates).groupBy("song_id").agg(latest_record)
    warehouse.overwrite(CURRENT_SONGS, merged.select("song_id", "winner.*"))

    song_struct = F.struct(*SONGS.columns)
    action = (
        F.when(F.col("earlier").isNull(), "inserted")
        .when(F.col("earlier") != song_struct, "updated")
        .otherwise("unchanged")
    )
    previous_songs = existing.select("song_id", song_struct.alias("earlier"))
    joined = warehouse.read(CURRENT_SONGS).join(previous_songs, "song_id", "left")
    return joined.select(*SONGS.columns, action.alias("action"))


def consolidated_artists(catalog: DataFrame) -> DataFrame:
    """Return one row per artist id with its most frequent name, location and coordinates."""
    records = catalog.where(all_not_null("artist_id")).withColumnsRenamed(
        {
            f"artist_{name}": name
            for name in ("name", "location", "latitude", "longitude")
        }
    )
    artists = records.groupBy("artist_id").agg(
        F.count_distinct("song_id").alias("song_count")
    )
    for columns, is_valid in (
        (["name"], F.col("name") != ""),
        (["location"], F.col("location") != ""),
        (["latitude", "longitude"], has_valid_coordinates("latitude", "longitude")),
    ):
        artists = artists.join(
            _select_most_frequent(records, columns, is_valid), "artist_id", "left"
        )
    return artists.select(*CONSOLIDATED_ARTISTS.columns)


def extend_time_dimension(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Append missing start times to the time dimension and return the inserted rows."""
    missing_times = anti_join_aggregated(
        get_distinct_start_times(events), warehouse.read_or_empty(TIME), TIME.key
    )
    draft = warehouse.draft(TIME, build_time_rows(missing_times))
    warehouse.publish(draft)
    return warehouse.read_draft(draft)


def add_new_rows(warehouse: Warehouse, table: Table, star: StagedStar) -> None:
    """Append the candidate rows missing from a star schema dimension, using null-safe equality."""
    if table is TIME:
        extend_time_dimension(warehouse, star.events)
        return
    row_struct = F.struct(*table.columns).alias("row")
    candidates = table.conform(star.candidates(table)).select(row_struct)
    existing, quarantined = (
        warehouse.read_or_empty(t).select(row_struct) for t in (table, table.quarantine)
    )
    new_rows = anti_join_aggregated(candidates, existing.union(quarantined), ["row"])
    append_validated(warehouse, table, new_rows.select("row.*"))


def _select_most_frequent(
    records: DataFrame, columns: Sequence[str], is_valid: Column
) -> DataFrame:
    value_counts = records.where(is_valid).groupBy("artist_id", *columns).count()
    most_frequent = top_n_per_group(
        value_counts, ["artist_id"], [F.desc("count"), *columns], 1
    )
    return most_frequent.select("artist_id", *columns)
