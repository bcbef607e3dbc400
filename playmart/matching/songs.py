"""Match logged song titles to catalog records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.values import cleaned, is_play, all_not_null
from playmart.operators.edits import edit_distance_join
from playmart.operators.joins import (
    lookup_join,
    split_by_membership,
    anti_join_aggregated,
)
from playmart.operators.sequences import SlicedWindow
from playmart.session import checkpoint_df, materialize

_SONG_KEY = ["artist", "song"]
_SPELLING_KEY = ["cleaned", "artist_text", "title_text"]
# Skew thresholds per title. Up to these, one task compares every catalog record and logged length.
_MAX_RECORDS = 16
_MAX_LENGTHS = 1024


def match_plays_to_songs(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per play with its best-matching catalog song, if any.

    Matching ignores case and extra whitespace, but prefers an exact spelling. Ties are broken by
    the duration closest to the logged length, then the smallest song id and artist id. `match_kind`
    is 'exact', 'cleaned' or 'none'. Each distinct (artist, song, length) is resolved only once.
    """
    # Use NaN for missing lengths because, unlike null, it equals itself in a join key.
    plays = events.where(is_play()).withColumn(
        "seconds", F.expr("ifnull(length, double('NaN'))")
    )
    play_keys = (
        plays.where(all_not_null(*_SONG_KEY)).select(*_SONG_KEY, "seconds").distinct()
    )
    matched = lookup_join(
        plays,
        materialize(_select_best_matches(play_keys, catalog)),
        play_keys.columns,
        "left",
    )
    match_kind = (
        F.when(F.col("cleaned"), "cleaned")
        .when(~F.col("cleaned"), "exact")
        .otherwise("none")
    )
    return matched.select(
        "ts",
        "userid",
        "sessionid",
        *_SONG_KEY,
        "song_id",
        "artist_id",
        match_kind.alias("match_kind"),
    )


def suggest_title_corrections(
    events: DataFrame, catalog: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Suggest the same artist's closest title, within `max_edits`, for each unmatched played title."""
    play_counts = (
        events.where(is_play() & all_not_null(*_SONG_KEY)).groupBy(*_SONG_KEY).count()
    )
    catalog_keys = catalog.selectExpr(
        "artist_name AS artist", "title AS song"
    ).distinct()
    unmatched = anti_join_aggregated(play_counts, catalog_keys, _SONG_KEY).withColumn(
        "typed", F.lower("song")
    )
    titles = (
        catalog.where(all_not_null("title", "song_id"))
        .groupBy(F.col("artist_name").alias("artist"), F.lower("title").alias("listed"))
        .agg(F.min(F.struct("song_id", "title")).alias("entry"))
    )
    candidates = edit_distance_join(
        unmatched, titles, ["artist"], "typed", "listed", max_edits
    )
    nearest = F.min(F.struct("distance", "entry")).alias("nearest")
    return (
        candidates.groupBy(*_SONG_KEY, "count")
        .agg(nearest)
        .selectExpr(
            *_SONG_KEY, "nearest.entry.*", "nearest.distance", "count AS play_count"
        )
    )


def _select_best_matches(play_keys: DataFrame, catalog: DataFrame) -> DataFrame:
    """Select the best catalog song for each (artist, song, length) in `play_keys`.

    Most titles are resolved with a single join. Only skewed titles incur the extra shuffles that
    distribute their work across tasks.
    """
    hashed_keys = materialize(play_keys.select(_title_hash("artist", "song"), "*"))
    valid_catalog = catalog.where(all_not_null("song_id", "title", "artist_name"))
    records = valid_catalog.select(_title_hash("artist_name", "title"), "*")
    skewed = _find_skewed_titles(hashed_keys, _MAX_LENGTHS).union(
        _find_skewed_titles(records, _MAX_RECORDS)
    )
    skewed = materialize(skewed)
    skewed_keys, regular_keys = split_by_membership(hashed_keys, skewed)
    skewed_records, regular_records = split_by_membership(records, skewed)

    regular_candidates = _find_nearest_by_join(regular_keys, regular_records)
    skewed_candidates = _find_nearest_by_window(
        skewed_keys.drop("title_hash"), skewed_records
    )
    best_matches = regular_candidates.select(
        *play_keys.columns, _best_candidate().alias("best")
    ).union(skewed_candidates.groupBy(*play_keys.columns).agg(F.min(_best_candidate())))
    return best_matches.select(
        *play_keys.columns, "best.cleaned", "best.ids.song_id", "best.ids.artist_id"
    )


def _title_hash(artist: str, title: str) -> Column:
    """Hash the normalized artist and title, co-locating spellings without shuffling normalized text."""
    return F.xxhash64(cleaned(artist), cleaned(title)).alias("title_hash")


def _find_skewed_titles(rows: DataFrame, max_rows: int) -> DataFrame:
    return (
        rows.groupBy("title_hash")
        .count()
        .where(F.col("count") > max_rows)
        .drop("count")
    )


def _find_nearest_by_join(play_keys: DataFrame, records: DataFrame) -> DataFrame:
    """Find the nearest song versions `before` and `after` each length, preferring exact spellings.

    The text is compared too, to rule out hash collisions. The aggregation reuses the join's shuffle.
    """
    is_exact = F.expr("artist = artist_name AND song = title")
    is_cleaned_match = (cleaned("artist") == cleaned("artist_name")) & (
        cleaned("song") == cleaned("title")
    )
    pairs = (
        play_keys.join(records, "title_hash")
        .where(is_exact | is_cleaned_match)
        .withColumn("cleaned", ~is_exact)
    )
    duration = F.expr(
        "IF(isnan(seconds) OR duration IS NULL, double('NaN'), double(duration))"
    )
    version = F.struct("cleaned", duration.alias("seconds"), _id_sort_key())
    is_shorter = duration < F.col("seconds")
    return pairs.groupBy(*play_keys.columns).agg(
        F.min_by(
            version, F.when(is_shorter, F.struct("cleaned", -duration, _id_sort_key()))
        ).alias("before"),
        F.min(F.when(~is_shorter, version)).alias("after"),
    )


def _find_nearest_by_window(play_keys: DataFrame, records: DataFrame) -> DataFrame:
    """Find the nearest song versions `before` and `after` each length, once per spelling.

    A title's versions and logged lengths are unioned and ordered by seconds, so each length is
    compared only with the preceding and following version. This handles skewed titles of any
    size, because the cost grows with the sum of the two row counts rather than their product.
    """
    spellings = play_keys.select("*", _explode_spellings("artist", "song"))
    combined = checkpoint_df(
        spellings.unionByName(_build_song_versions(records), allowMissingColumns=True)
    )
    window = SlicedWindow(_SPELLING_KEY, ["seconds"], F.rint(F.col("seconds") / 4))
    return window.with_nearest(combined, "version").where("version IS NULL")


def _best_candidate() -> Column:
    """Return the better of the `before` and `after` versions, as a struct that sorts best first."""

    def sort_key(side: str) -> Column:
        # NaN sorts after every number, so an unknown difference ranks last.
        difference = F.abs(F.col(f"{side}.seconds") - F.col("seconds")).alias(
            "difference"
        )
        return F.when(
            all_not_null(side), F.struct(f"{side}.cleaned", difference, f"{side}.ids")
        )

    return F.least(sort_key("before"), sort_key("after"))


def _build_song_versions(records: DataFrame) -> DataFrame:
    """Deduplicate catalog records to the preferred ids per spelling and duration.

    Every record is also emitted with NaN seconds. That row is the fallback for plays without a
    length, and for all plays of a title whose records have no duration.
    """
    durations = F.expr("explode(array_compact(array(double(duration), double('NaN'))))")
    spellings = records.select(
        "*", _explode_spellings("artist_name", "title")
    ).withColumn("seconds", durations)
    version = F.struct("cleaned", "seconds", F.min(_id_sort_key()).alias("ids"))
    return spellings.groupBy(*_SPELLING_KEY, "seconds").agg(version.alias("version"))


def _id_sort_key() -> Column:
    """Return a struct that sorts by song id, then artist id with nulls last."""
    return F.struct("song_id", F.isnull("artist_id"), "artist_id").alias("ids")


def _explode_spellings(artist: str, title: str) -> Column:
    """Explode the artist and title into two rows, one raw and one normalized."""
    variants = (
        (F.lit(False), F.col(artist), F.col(title)),
        (F.lit(True), cleaned(artist), cleaned(title)),
    )
    return F.inline(
        F.array(
            *(F.struct(*_alias_columns(variant, _SPELLING_KEY)) for variant in variants)
        )
    )


def _alias_columns(columns: Sequence[Column], names: Sequence[str]) -> list[Column]:
    return [column.alias(name) for column, name in zip(columns, names)]
