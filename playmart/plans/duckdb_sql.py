"""What the loads return, in plain DuckDB SQL over the datasets. Tests compare the two."""

from playmart.maintenance import duckdb_sql as maintained
from playmart.star.duckdb_sql import (
    ARTISTS_SQL,
    SONGS_SQL,
    STAR_DEFINITIONS,
    TIME_SQL,
    USERS_SQL,
)
from playmart.warehouse.schema import STAGING_EVENTS, STAGING_SONGS

_SOURCES = {"events": STAGING_EVENTS, "songs": STAGING_SONGS}

_DECLARED_COLUMNS = ",\n        ".join(
    f"('{source}', {place}, '{name}', '{kind}')"
    for source, table in _SOURCES.items()
    for place, (name, kind) in enumerate(table.columns.items())
)


def _valid_records_sql(source: str) -> str:
    def typed(name: str, kind: str) -> str:
        text = f"any_value(value) FILTER (column_name = '{name}')"
        if kind.startswith("decimal"):
            return f"trunc(TRY_CAST({text} AS DOUBLE))::{kind} AS {name}"
        return f"TRY_CAST({text} AS {kind}) AS {name}"

    columns = ",\n           ".join(
        typed(*column) for column in _SOURCES[source].columns.items()
    )
    return f"""
    SELECT file_path, line_no,
           {columns}
    FROM cells ANTI JOIN rejects USING (source, file_path, line_no)
    WHERE source = '{source}' GROUP BY file_path, line_no
"""


WITH_STAGING = rf"""
WITH declared(source, place, column_name, kind) AS (
    VALUES {_DECLARED_COLUMNS}
),
texts(source, file_path, line_no, raw_text) AS (
    SELECT 'events', file_path, line_no, line FROM log_lines WHERE file_path ^@ 'log_data/'
    UNION ALL
    SELECT 'songs', file_path, 1, body FROM song_files WHERE file_path ^@ 'song_data/'
),
records AS (
    SELECT *, CASE WHEN json_valid(raw_text) AND regexp_matches(raw_text, '^\s*\{{')
                   THEN raw_text END AS document
    FROM texts WHERE regexp_matches(raw_text, '\S')
),
cells AS (
    SELECT source, file_path, line_no, raw_text, place, d.column_name, kind,
           json_extract_string(document, '$."' || coalesce(json_key, d.column_name) || '"') AS value
    FROM records JOIN declared d USING (source)
    LEFT JOIN log_field_map m ON source = 'events' AND m.column_name = d.column_name
),
faults AS (
    SELECT source, file_path, line_no, raw_text, 0 AS rank, 'malformed' AS reason,
           NULL AS column_name
    FROM records WHERE document IS NULL
    UNION ALL
    SELECT source, file_path, line_no, raw_text, 100 + place, 'bad_number', column_name
    FROM cells
    WHERE kind != 'string' AND value != '' AND NOT coalesce(
        regexp_full_match(value, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?') AND CASE kind
            WHEN 'int' THEN value SIMILAR TO '-?\d+' AND TRY_CAST(value AS INT) NOT NULL
            WHEN 'bigint' THEN value SIMILAR TO '-?\d+' AND TRY_CAST(value AS BIGINT) NOT NULL
            WHEN 'double' THEN isfinite(TRY_CAST(value AS DOUBLE))
            ELSE abs(TRY_CAST(value AS DOUBLE)) < 1e18 END, false)
    UNION ALL
    SELECT source, file_path, line_no, raw_text, 200 + place, 'too_long', column_name
    FROM cells WHERE kind = 'string' AND strlen(value) > if(column_name = 'gender', 1, 256)
),
rejects AS (
    SELECT source, file_path, line_no, reason, column_name, raw_text FROM faults
    QUALIFY row_number() OVER (PARTITION BY source, file_path, line_no ORDER BY rank) = 1
),
events AS ({_valid_records_sql("events")}),
catalog AS ({_valid_records_sql("songs")})"""

_WITH_COUNTS = f"""{WITH_STAGING}, {STAR_DEFINITIONS},
counts(table_name, load_order, stored_rows, offered_rows, distinct_keys) AS (
    SELECT 'staging_events', 1, count(*), (SELECT count(*) FROM records WHERE source = 'events'),
           NULL::BIGINT FROM events
    UNION ALL
    SELECT 'staging_songs', 2, count(*), (SELECT count(*) FROM records WHERE source = 'songs'),
           NULL FROM catalog
    UNION ALL
    SELECT 'songplays', 3, count(*), (SELECT count(*) FROM songplay_candidates),
           count(*) FROM songplays
    UNION ALL
    SELECT 'users', 4, count(*), (SELECT count(*) FROM user_candidates),
           count(DISTINCT user_id) FROM users
    UNION ALL
    SELECT 'songs', 5, count(*), (SELECT count(*) FROM song_candidates),
           count(DISTINCT song_id) FROM songs
    UNION ALL
    SELECT 'artists', 6, count(*), (SELECT count(*) FROM artist_candidates),
           count(DISTINCT artist_id) FROM artists
    UNION ALL
    SELECT 'time', 7, count(*), count(*), count(*) FROM "time"
)"""

EVENTS_WITH_POSITIONS_SQL = f"{WITH_STAGING} SELECT * FROM events"
STAGED_EVENTS_SQL = f"{WITH_STAGING} SELECT * EXCLUDE (file_path, line_no) FROM events"
STAGED_SONGS_SQL = f"{WITH_STAGING} SELECT * EXCLUDE (file_path, line_no) FROM catalog"
REJECTS_SQL = f"{WITH_STAGING} SELECT * FROM rejects"

FILE_OUTCOMES_SQL = f"""{WITH_STAGING}
SELECT file_path, count(r.source) AS record_count, count(reason) AS bad_count,
       min(line_no) FILTER (reason NOT NULL) AS first_bad_line,
       if(count(reason) > 0, 'failed', 'loaded') AS status,
       if(count(reason) > 0, 0, count(r.source)) AS loaded_rows
FROM texts t
LEFT JOIN records r USING (file_path, line_no)
LEFT JOIN rejects USING (file_path, line_no)
WHERE t.source = 'events' GROUP BY file_path
"""

LOAD_REPORT_SQL = f"""{_WITH_COUNTS}
SELECT table_name, load_order, stored_rows, offered_rows - stored_rows AS rejected_rows,
       distinct_keys
FROM counts
"""

TWO_RUNS_SQL = f"""{_WITH_COUNTS}
SELECT 1 AS run_no, table_name, stored_rows, distinct_keys FROM counts
UNION ALL
SELECT 2, table_name, stored_rows * if(table_name = 'songplays', 5, 2),
       distinct_keys * if(table_name = 'songplays', 5, 1)
FROM counts
"""

TWO_ATTEMPTS_SQL = f"""{_WITH_COUNTS}
SELECT table_name, if(load_order <= 3, 1, 2) AS attempt,
       if(load_order <= 3, stored_rows, 0) AS rows_at_stop, stored_rows
FROM counts
"""

STRICT_INSERTS_SQL = f"""{_WITH_COUNTS},
judged AS (
    SELECT *, min(if(offered_rows > stored_rows, load_order, 99)) OVER () AS first_failure
    FROM counts WHERE load_order > 2
)
SELECT table_name, offered_rows AS candidate_rows, offered_rows - j.stored_rows AS violating_rows,
       CASE WHEN load_order < first_failure THEN 'loaded'
            WHEN load_order = first_failure THEN 'failed' ELSE 'skipped' END AS status,
       if(load_order < first_failure, offered_rows, 0) AS stored_rows
FROM judged j
"""

PLAYS_BY_DECADE_SQL = f"""{WITH_STAGING}, {STAR_DEFINITIONS},
dated AS (
    SELECT (SELECT min(year) // 10 * 10 FROM songs s WHERE s.song_id = p.song_id AND s.year > 0)
               AS decade,
           dayofweek(start_time)::INT AS weekday, song_id
    FROM songplays p
)
SELECT decade, weekday, count(*) AS play_count, count(DISTINCT song_id) AS songs_played
FROM dated GROUP BY decade, weekday
"""

MAINTAINED_ROWS_SQL = f"""
WITH plays AS (
    SELECT * EXCLUDE (file_date), min(file_date) AS delivered
    FROM activity_log WHERE page = 'NextSong' AND ts NOT NULL AND userid NOT NULL GROUP BY ALL
),
records AS (
    SELECT *, file_date = min(file_date) OVER (PARTITION BY title, artist_name) AS came_first
    FROM song_catalog
)
SELECT 'songplays' AS table_name, count(*) AS stored_rows
FROM plays JOIN records ON title = song AND artist_name = artist
WHERE came_first OR file_date <= delivered
UNION ALL SELECT 'pending_plays', count(*)
FROM plays ANTI JOIN records ON title = song AND artist_name = artist
UNION ALL SELECT 'current_users', count(*) FROM ({maintained.CURRENT_USERS_SQL})
UNION ALL SELECT 'current_songs', count(*) FROM ({maintained.CURRENT_SONGS_SQL})
UNION ALL SELECT 'time', count(*) FROM ({TIME_SQL})
UNION ALL SELECT 'level_history', count(*) FROM ({maintained.LEVEL_HISTORY_SQL})
UNION ALL SELECT 'daily_plays', count(*) FROM ({maintained.REFRESHED_DAYS_SQL})
UNION ALL SELECT 'users', count(*) FROM ({USERS_SQL})
UNION ALL SELECT 'songs', count(*) FROM ({SONGS_SQL})
UNION ALL SELECT 'artists', count(*) FROM ({ARTISTS_SQL})
"""


def _reports_after_delivery_sql(delivery_no: int, log_folder: str) -> str:
    return f"""(
WITH events AS (FROM all_events WHERE file_path ^@ '{log_folder}'), {STAR_DEFINITIONS}
SELECT {delivery_no} AS delivery_no, report, title, play_date, user_id, first_name, last_name,
       play_count
FROM (
    (SELECT 'top_songs' AS report, title, count(*) AS play_count
     FROM songplays JOIN songs USING (song_id) GROUP BY ALL ORDER BY 3 DESC, 2 LIMIT 10)
    UNION ALL BY NAME
    SELECT 'daily_plays' AS report, start_time::DATE AS play_date, count(*) AS play_count
    FROM songplays JOIN "time" USING (start_time) GROUP BY ALL
    UNION ALL BY NAME
    (SELECT 'active_users' AS report, user_id, first_name, last_name, count(*) AS play_count
     FROM songplays JOIN users USING (user_id) GROUP BY ALL ORDER BY 5 DESC, 2, 3, 4 LIMIT 10)
    UNION ALL BY NAME
    SELECT 'user_songs' AS report, user_id, first_name, last_name, title
    FROM songplays JOIN users USING (user_id) JOIN songs USING (song_id)
))"""


REFRESHED_REPORTS_SQL = f"""{WITH_STAGING}, all_events AS (FROM events)
{_reports_after_delivery_sql(1, "log_data/2024/")} UNION ALL {_reports_after_delivery_sql(2, "log_data/")}
"""
