"""Recommend songs that a listener has not played yet.

The model is a weighted mixture of three signals: song popularity, transitions from songs the user
plays, and artist affinity. A score is the probability of reaching the song through one of them.
Each signal generates candidates from a user's top unheard songs, reading its ranked lists deep
enough to allow for songs already heard. Every candidate is then fully scored on all three signals.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from playmart.behaviour.sessions import SESSION_KEY, SONG_KEY
from playmart.functions.clock import epoch_millis
from playmart.functions.values import all_not_null
from playmart.models.scores import report_score
from playmart.models.sequences import count_transitions
from playmart.operators.joins import lookup_join, skew_join
from playmart.operators.offers import (
    LARGE_OWNER_THRESHOLD,
    score_top_items,
    score_items_beyond_depth,
    round_score,
)
from playmart.operators.rows import with_row_numbers, repeat_rows, top_n_per_group
from playmart.operators.sequences import SlicedWindow
from playmart.session import checkpoint_df, materialize
from playmart.star.rows import is_complete_play
from playmart.warehouse import Table, Warehouse

RECOMMENDATIONS = Table(
    "recommendations",
    {
        "user_id": "bigint",
        "position": "int",
        "artist": "string",
        "song": "string",
        "score": "double",
    },
    key=["user_id", "position"],
)

_POPULARITY_WEIGHT = 0.4
_TRANSITION_WEIGHT = 0.5
_ARTIST_WEIGHT = 0.1
_TRANSITION_SMOOTHING = 5.0
# A popular song transitions to most of the catalog, so lists are ranked in slices of at most this size.
_SONGS_PER_SLICE = 100_000

# This module identifies a song by its zero-based popularity rank, and an artist by their best rank.
_USER_SONG_KEY = ["user_id", "rank"]


def build_recommendations(
    warehouse: Warehouse, events: DataFrame, cutoff: datetime, limit: int = 10
) -> None:
    """Write the top `limit` unheard songs per user, training on the plays before `cutoff`.

    Plays from `cutoff` onward are held out and used only to count hits, both for the model and for
    a baseline that recommends each user's unheard songs with the most listeners.
    """
    plays = events.where(is_complete_play() & all_not_null(*SONG_KEY)).withColumn(
        "user_id", F.col("userid")
    )
    is_training = F.col("ts") < epoch_millis(cutoff)
    songs = materialize(_rank_songs_by_popularity(plays.where(is_training)))
    training, holdout = (
        lookup_join(
            plays.where(split_filter), songs.select(*SONG_KEY, "rank"), SONG_KEY
        )
        for split_filter in (is_training, ~is_training)
    )
    training = materialize(training.select(*SESSION_KEY, "ts", "iteminsession", "rank"))

    transition_lists = materialize(_build_transition_lists(training))
    artist_lists = materialize(_build_artist_lists(songs))
    histories = materialize(
        _build_listening_histories(training, transition_lists, artist_lists)
    )
    baseline = materialize(_get_popular_unheard_songs(histories, songs.count(), limit))
    artist_affinity = materialize(_compute_artist_affinity(histories))
    candidates = _generate_candidates(
        histories, baseline, transition_lists, artist_affinity, artist_lists, limit
    )
    scored = _scores(candidates, artist_affinity, artist_lists)
    top_songs = materialize(
        top_n_per_group(scored, ["user_id"], [F.desc("score"), "rank"], limit)
    )
    warehouse.overwrite(RECOMMENDATIONS, skew_join(top_songs, songs, ["rank"]))
    report_score(
        warehouse,
        RECOMMENDATIONS.name,
        "hits",
        *_count_hits(top_songs, baseline, holdout),
    )


def _rank_songs_by_popularity(plays: DataFrame) -> DataFrame:
    """Return each song's count of distinct `listeners` and its popularity `rank`."""
    songs = plays.groupBy(*SONG_KEY).agg(F.count_distinct("user_id").alias("listeners"))
    return with_row_numbers(songs, [F.desc("listeners"), *SONG_KEY], "rank")


def _build_listening_histories(
    plays: DataFrame, transition_lists: DataFrame, artist_lists: DataFrame
) -> DataFrame:
    """Return one row per user and played song, with its share of the user's plays (`liking`).

    Each row also has the user's distinct song count (`user_songs`), the song's `artist`, and the
    lengths of its transition list and artist list.
    """
    play_counts = checkpoint_df(
        plays.groupBy(F.col("userid").alias("user_id"), "rank").count()
    )
    user_totals = play_counts.groupBy("user_id").agg(
        F.count("*").alias("user_songs"), F.sum("count").alias("user_plays")
    )
    out_degrees = transition_lists.where("place = 1").selectExpr(
        "seed AS rank", "length AS followers"
    )
    songs = artist_lists.selectExpr("rank", "artist", "length AS artist_songs")
    enriched = skew_join(play_counts, songs.join(out_degrees, "rank", "left"), ["rank"])
    histories = skew_join(enriched, user_totals, ["user_id"])
    return histories.withColumn("liking", F.expr("count / user_plays")).drop(
        "count", "user_plays"
    )


def _get_popular_unheard_songs(
    histories: DataFrame, song_count: int, limit: int
) -> DataFrame:
    """Return each user's `limit` most popular unheard songs.

    For a user who has heard n songs, only the top n + `limit` ranks need to be checked.
    """
    depth = F.least(F.col("user_songs") + limit, F.lit(song_count))
    popular = repeat_rows(
        histories.select("user_id", depth.alias("depth")).distinct(), "depth", "rank"
    )
    unheard = popular.join(
        histories.where(F.col("rank") < depth), _USER_SONG_KEY, "left_anti"
    )
    return top_n_per_group(unheard, ["user_id"], ["rank"], limit).select(
        *_USER_SONG_KEY
    )


def _build_transition_lists(plays: DataFrame) -> DataFrame:
    transitions = count_transitions(plays, ["rank"]).toDF("seed", "rank", "moves")
    return _build_ranked_lists(transitions, "seed", "moves", _TRANSITION_SMOOTHING)


def _build_artist_lists(songs: DataFrame) -> DataFrame:
    artists = songs.groupBy("artist").agg(F.min("rank").alias("best"))
    artist_songs = skew_join(songs, artists, ["artist"]).selectExpr(
        "best artist", "rank", "listeners"
    )
    return _build_ranked_lists(materialize(artist_songs), "artist", "listeners")


def _compute_artist_affinity(histories: DataFrame) -> DataFrame:
    """Count the `songs` heard per user and artist, with their share of the user's distinct songs."""
    by_user_artist = histories.groupBy(
        "user_id", "user_songs", "artist", "artist_songs"
    )
    return by_user_artist.agg(
        F.expr("count(*) / user_songs AS liking"), F.count("*").alias("songs")
    )


def _build_ranked_lists(
    entries: DataFrame, key_col: str, weight_col: str, smoothing: float = 0.0
) -> DataFrame:
    """Rank each key's songs by weight, adding their position (`place`) and weight share (`part`)."""
    slice_key = F.struct(-F.col(weight_col), F.floor(F.col("rank") / _SONGS_PER_SLICE))
    ranked = SlicedWindow([key_col], ["rank"], slice_key).with_row_number(
        entries, "place"
    )
    total_weight = (F.sum(weight_col) + smoothing).alias("total")
    totals = entries.groupBy(key_col).agg(total_weight, F.count("*").alias("length"))
    return skew_join(ranked, totals, [key_col]).withColumn(
        "part", F.col(weight_col) / F.col("total")
    )


def _generate_candidates(
    histories: DataFrame,
    baseline: DataFrame,
    transition_lists: DataFrame,
    artist_affinity: DataFrame,
    artist_lists: DataFrame,
    limit: int,
) -> DataFrame:
    """Combine `baseline` with each user's top unheard songs by artist affinity and by transition.

    Each list is read to a depth of `limit` plus the number of its songs the user may have heard.
    A user has few candidates, so each can then be looked up in the remainder of the lists to
    complete its transition score (`following`).
    """
    owner_exprs = ["user_id AS owner", f"user_songs > {LARGE_OWNER_THRESHOLD} AS large"]
    artist_seeds = artist_affinity.selectExpr(
        *owner_exprs,
        "artist AS key",
        "liking",
        f"songs + {limit:d} AS depth",
        "artist_songs AS length",
    )
    song_seeds = histories.selectExpr(
        *owner_exprs,
        "rank AS key",
        "liking",
        f"user_songs + {limit:d} AS depth",
        "followers AS length",
    )
    artist_lists = artist_lists.withColumnsRenamed({"artist": "key", "rank": "item"})
    transition_lists = transition_lists.withColumnsRenamed(
        {"seed": "key", "rank": "item"}
    )

    excluded = histories.selectExpr(*owner_exprs, "rank AS item", "false AS wanted")
    included = (
        score_top_items(artist_seeds, artist_lists, excluded, limit)
        .drop("chance")
        .union(baseline)
    )
    included = skew_join(
        included, histories.selectExpr(*owner_exprs).distinct(), ["owner"]
    )
    item_flags = excluded.unionByName(
        materialize(included).withColumn("wanted", F.lit(True))
    )
    candidates = materialize(
        score_top_items(song_seeds, transition_lists, item_flags, limit)
    )
    partial_scores = candidates.union(
        score_items_beyond_depth(song_seeds, transition_lists, candidates)
    )
    return (
        partial_scores.groupBy("owner", "item")
        .sum("chance")
        .toDF(*_USER_SONG_KEY, "following")
    )


def _scores(
    candidates: DataFrame, artist_affinity: DataFrame, songs: DataFrame
) -> DataFrame:
    enriched = skew_join(candidates, songs, ["rank"]).join(
        artist_affinity, ["user_id", "artist"], "left"
    )
    score = (
        _POPULARITY_WEIGHT * F.col("listeners") / songs.agg(F.sum("listeners")).scalar()
        + _TRANSITION_WEIGHT * F.col("following")
        + _ARTIST_WEIGHT * F.zeroifnull("liking") * F.col("part")
    )
    return enriched.select(*_USER_SONG_KEY, round_score(score).alias("score"))


def _count_hits(predictions: DataFrame, baseline: DataFrame, holdout: DataFrame) -> Row:
    """Count the model and baseline recommendations that their users played in the holdout period."""
    recommended = predictions.selectExpr(*_USER_SONG_KEY, "true AS by_model").union(
        baseline.selectExpr(*_USER_SONG_KEY, "false")
    )
    hits = recommended.join(holdout.select(*_USER_SONG_KEY).distinct(), _USER_SONG_KEY)
    return hits.selectExpr("count_if(by_model)", "count_if(NOT by_model)").first()
