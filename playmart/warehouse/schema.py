"""Definitions of the two staging tables and the five star schema tables."""

from playmart.warehouse.table import Table

MAX_TEXT_BYTES = 256
MAX_TEXT_BYTES_OVERRIDES = {"gender": 1}


def get_max_byte_length(column: str) -> int:
    """Return the maximum length of a text column, in UTF-8 bytes."""
    return MAX_TEXT_BYTES_OVERRIDES.get(column, MAX_TEXT_BYTES)


STAGING_EVENTS = Table(
    "staging_events",
    {
        "artist": "string",
        "auth": "string",
        "firstname": "string",
        "gender": "string",
        "iteminsession": "int",
        "lastname": "string",
        "length": "double",
        "level": "string",
        "location": "string",
        "method": "string",
        "page": "string",
        "registration": "double",
        "sessionid": "bigint",
        "song": "string",
        "status": "int",
        "ts": "bigint",
        "useragent": "string",
        "userid": "bigint",
    },
)

STAGING_SONGS = Table(
    "staging_songs",
    {
        "num_songs": "int",
        "artist_id": "string",
        "artist_latitude": "double",
        "artist_longitude": "double",
        "artist_location": "string",
        "artist_name": "string",
        "song_id": "string",
        "title": "string",
        "duration": "decimal(18,0)",
        "year": "int",
    },
)

SONGPLAYS = Table(
    "songplays",
    {
        "songplay_id": "bigint",
        "start_time": "timestamp_ntz",
        "user_id": "bigint",
        "level": "string",
        "song_id": "string",
        "artist_id": "string",
        "session_id": "bigint",
        "location": "string",
        "user_agent": "string",
    },
    key=["songplay_id"],
    required=["start_time", "user_id"],
    identity="songplay_id",
    distribute_by="song_id",
    sort_by=["start_time"],
)

USERS = Table(
    "users",
    {
        "user_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "gender": "string",
        "level": "string",
    },
    key=["user_id"],
    required=["first_name", "last_name"],
    replicated=True,
)

SONGS = Table(
    "songs",
    {
        "song_id": "string",
        "title": "string",
        "artist_id": "string",
        "year": "int",
        "duration": "double",
    },
    key=["song_id"],
    required=["title", "artist_id"],
    distribute_by="song_id",
    sort_by=["year"],
)

ARTISTS = Table(
    "artists",
    {
        "artist_id": "string",
        "name": "string",
        "location": "string",
        "latitude": "double",
        "longitude": "double",
    },
    key=["artist_id"],
    required=["name"],
    distribute_by="artist_id",
    sort_by=["name"],
)

TIME = Table(
    "time",
    {
        "start_time": "timestamp_ntz",
        "hour": "int",
        "day": "int",
        "week": "int",
        "month": "int",
        "year": "int",
        "weekday": "int",
    },
    key=["start_time"],
    required=["start_time", "hour", "day", "week", "month", "year", "weekday"],
    replicated=True,
    sort_by=["start_time"],
)

# Each list is in load order.
STAGING_TABLES = (STAGING_EVENTS, STAGING_SONGS)
DIMENSION_TABLES = (USERS, SONGS, ARTISTS, TIME)
STAR_TABLES = (SONGPLAYS, *DIMENSION_TABLES)
ALL_TABLES = (*STAGING_TABLES, *STAR_TABLES)
