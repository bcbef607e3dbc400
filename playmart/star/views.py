"""A common interface to the star schema, whether materialized or derived from staging data."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.clock import timestamp_to_millis
from playmart.operators.joins import lookup_join, skew_join
from playmart.session import fits_broadcast
from playmart.sources.datasets import read_catalog, read_events
from playmart.star import rows
from playmart.warehouse import Table, Warehouse
from playmart.warehouse.constraints import filter_complete_rows
from playmart.warehouse.merging import populate_if_empty
from playmart.warehouse.schema import SONGPLAYS, STAGING_EVENTS, STAGING_SONGS, TIME

_HIGH_CARDINALITY_COLUMNS = {"user_id", "session_id", "start_time"}


class Star(Protocol):
    """The star schema interface used by reports and data quality checks."""

    def read(self, table: Table) -> DataFrame:
        """Read one of the five star schema tables."""

    def weighted_plays(self, *columns: str, **derived_columns: Column) -> DataFrame:
        """Return fact `columns` with a `plays` weight: the number of fact rows each row represents.

        `derived_columns` are expressions over `start_time` and `ts`, its epoch milliseconds. The
        result may contain duplicates, so callers must group it and sum `plays`.
        """

    def join_songs(
        self, plays: DataFrame, songs: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join DataFrames derived from the fact table and the songs table on `song_id`."""


@dataclass(frozen=True)
class StagedStar:
    """An unmaterialized view of the star schema that loading `events` and `catalog` would store."""

    events: DataFrame
    catalog: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "StagedStar":
        return cls(read_events(spark, data_dir), read_catalog(spark, data_dir))

    @classmethod
    def from_staging(cls, warehouse: Warehouse) -> "StagedStar":
        return cls(warehouse.read(STAGING_EVENTS), warehouse.read(STAGING_SONGS))

    def candidates(self, table: Table) -> DataFrame:
        """Return the candidate rows for `table`, including those with nulls in required columns."""
        match table.name:
            case "songplays":
                return rows.build_songplay_rows(self.events, self.catalog)
            case "users":
                return rows.user_rows(self.events)
            case "songs":
                return rows.song_rows(self.catalog)
            case "artists":
                return rows.build_artist_rows(self.catalog)
            case "time":
                return rows.build_time_rows(rows.get_distinct_start_times(self.events))
        raise ValueError(f"{table.name} is not a table of the star")

    def read(self, table: Table) -> DataFrame:
        # Calendar fields are never null, and a filter on them would be evaluated for every event.
        candidates = self.candidates(table)
        return candidates if table is TIME else filter_complete_rows(table, candidates)

    def stored(self, location: str | None, *tables: Table) -> Warehouse:
        """Open the warehouse at `location` and populate any `tables` that are missing or empty."""
        warehouse = Warehouse.open(self.events.sparkSession, location)
        populate_if_empty(warehouse, self.read, *tables)
        return warehouse

    def weighted_plays(self, *columns: str, **derived_columns: Column) -> DataFrame:
        """See `Star.weighted_plays`. `columns` may also include any catalog column.

        Both sides are pre-aggregated and their counts multiplied, so a hot key or a heavily
        duplicated record reaches the join as a few rows. Plays are not pre-aggregated if the
        grouping columns have high cardinality or the catalog is small enough to broadcast.
        """
        song_columns = [name for name in columns if name in STAGING_SONGS.columns]
        play_columns = [name for name in columns if name not in song_columns] + list(
            derived_columns
        )
        valid_events = self.events.where(rows.is_complete_play())
        plays = rows.play_rows(valid_events, "ts").withColumns(derived_columns)
        song_counts = self.catalog.groupBy(*rows.SONG_MATCH_COLUMNS, *song_columns).agg(
            F.count("*").alias("copies")
        )
        if _HIGH_CARDINALITY_COLUMNS.isdisjoint(play_columns) and not fits_broadcast(
            song_counts
        ):
            play_counts = plays.groupBy(*rows.SONG_MATCH_COLUMNS, *play_columns).agg(
                F.count("*").alias("logged")
            )
            matched = skew_join(play_counts, song_counts, rows.SONG_MATCH_COLUMNS)
        else:
            matched = lookup_join(
                plays.withColumn("logged", F.lit(1)),
                song_counts,
                rows.SONG_MATCH_COLUMNS,
            )
        return matched.selectExpr(
            *columns, *derived_columns, "logged * copies AS plays"
        )

    def join_songs(
        self, plays: DataFrame, songs: DataFrame, how: str = "inner"
    ) -> DataFrame:
        return skew_join(plays, songs, ["song_id"], how)


@dataclass(frozen=True)
class StoredStar:
    """A star schema materialized in a warehouse."""

    warehouse: Warehouse

    def read(self, table: Table) -> DataFrame:
        return self.warehouse.read_for_join(table)

    def weighted_plays(self, *columns: str, **derived_columns: Column) -> DataFrame:
        songplays = self.read(SONGPLAYS).withColumn(
            "ts", timestamp_to_millis("start_time")
        )
        return songplays.withColumns(derived_columns).selectExpr(
            *columns, *derived_columns, "1L AS plays"
        )

    def join_songs(
        self, plays: DataFrame, songs: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Use a bucketed join if buckets are balanced, otherwise a skew join to split hot keys."""
        if self.warehouse.has_even_buckets(SONGPLAYS):
            return plays.join(songs, "song_id", how)
        return skew_join(plays, songs, ["song_id"], how)


def count_plays(star: Star, *columns: str, **derived_columns: Column) -> DataFrame:
    """Count fact rows as `play_count`, grouped by the given columns."""
    plays = star.weighted_plays(*columns, **derived_columns)
    return plays.groupBy(*columns, *derived_columns).agg(
        F.sum("plays").alias("play_count")
    )
