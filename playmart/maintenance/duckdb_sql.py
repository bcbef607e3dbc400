"""What the maintenance queries return, in plain DuckDB SQL. Tests compare the two.

Each statement works from all records at once, which merging two deliveries has to reproduce.
"""

from playmart.star.duckdb_sql import STAR_DEFINITIONS, WITH_STAR

DELIVERED_PLAYS_WITHOUT_IDS_SQL = """
WITH events AS (
    SELECT * EXCLUDE (file_date), min(if(file_date < DATE '2025-01-01', 1, 2)) AS load_no
    FROM activity_log GROUP BY ALL
)
SELECT load_no, make_timestamp(ts // 1000 * 1000000) AS start_time, userid AS user_id, level,
       song_id, artist_id, sessionid AS session_id, location, useragent AS user_agent
FROM events JOIN song_catalog ON title = song AND artist_name = artist
WHERE page = 'NextSong' AND ts NOT NULL AND userid NOT NULL
"""

RECOVERED_PLAYS_SQL = """
WITH first_records AS (
    FROM song_catalog QUALIFY file_date = min(file_date) OVER (PARTITION BY title, artist_name)
)
SELECT make_timestamp(ts // 1000 * 1000000) AS start_time, userid AS user_id,
       sessionid AS session_id, song_id, artist_id, r.file_date AS resolved_on,
       (r.file_date - e.file_date)::INT AS days_waited
FROM activity_log e JOIN first_records r ON title = song AND artist_name = artist
WHERE page = 'NextSong' AND ts NOT NULL AND userid NOT NULL AND r.file_date > e.file_date
"""

CURRENT_USERS_SQL = """
SELECT userid AS user_id, firstname AS first_name, lastname AS last_name, gender, level,
       min(ts) OVER of_user AS first_ts, ts AS last_ts,
       min(file_date) OVER of_user >= DATE '2025-01-01' AS is_new
FROM activity_log
WHERE userid NOT NULL AND ts NOT NULL AND firstname NOT NULL AND lastname NOT NULL
WINDOW of_user AS (PARTITION BY userid)
QUALIFY row_number() OVER (
    of_user ORDER BY ts DESC, iteminsession DESC NULLS LAST, level DESC NULLS LAST, lastname DESC,
                     firstname DESC, gender DESC NULLS LAST
) = 1
"""

CURRENT_SONGS_SQL = """
WITH ranked AS (
    SELECT song_id, file_date,
           {title: title, artist_id: artist_id, year: year, duration: trunc(duration) + 0} AS song,
           row_number() OVER (
               PARTITION BY song_id ORDER BY file_date DESC, year DESC NULLS LAST,
                   trunc(duration) DESC NULLS LAST, title DESC, artist_id DESC
           ) AS rank
    FROM song_catalog WHERE song_id NOT NULL AND title NOT NULL AND artist_id NOT NULL
),
winners AS (
    SELECT song_id, arg_min(song, rank) AS latest,
           arg_min(song, rank) FILTER (file_date < DATE '2024-12-01') AS earlier
    FROM ranked GROUP BY song_id
)
SELECT song_id, latest.*,
       CASE WHEN earlier IS NULL THEN 'inserted'
            WHEN earlier IS DISTINCT FROM latest THEN 'updated' ELSE 'unchanged' END AS action
FROM winners
"""

CONSOLIDATED_ARTISTS_SQL = """
WITH names AS (
    SELECT DISTINCT ON (artist_id) artist_id, artist_name AS name FROM song_catalog
    WHERE artist_name != '' GROUP BY 1, 2 ORDER BY count(*) DESC, 2
),
places AS (
    SELECT DISTINCT ON (artist_id) artist_id, artist_location AS location FROM song_catalog
    WHERE artist_location != '' GROUP BY 1, 2 ORDER BY count(*) DESC, 2
),
homes AS (
    SELECT DISTINCT ON (artist_id) artist_id, artist_latitude AS latitude,
           artist_longitude AS longitude
    FROM song_catalog WHERE abs(artist_latitude) <= 90 AND abs(artist_longitude) <= 180
    GROUP BY 1, 2, 3 ORDER BY count(*) DESC, 2, 3
)
SELECT artist_id, name, location, latitude, longitude, count(DISTINCT song_id) AS song_count
FROM song_catalog
LEFT JOIN names USING (artist_id)
LEFT JOIN places USING (artist_id)
LEFT JOIN homes USING (artist_id)
WHERE artist_id NOT NULL GROUP BY ALL
"""

ADDED_SECONDS_SQL = f"""{WITH_STAR}
SELECT * FROM "time"
WHERE NOT EXISTS (
    FROM events
    WHERE file_date < DATE '2025-01-01' AND make_timestamp(ts // 1000 * 1000000) = start_time
)
"""

LEVEL_HISTORY_SQL = """
WITH instants AS (
    SELECT DISTINCT ON (userid, ts) userid AS user_id, make_timestamp(ts * 1000) AS moment, level
    FROM activity_log WHERE userid NOT NULL AND ts NOT NULL AND level NOT NULL
    ORDER BY iteminsession DESC NULLS LAST, level DESC
),
changes AS (
    FROM instants
    QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY user_id ORDER BY moment)
)
SELECT user_id, (row_number() OVER timeline)::INT AS version, level, moment AS valid_from,
       lead(moment) OVER timeline AS valid_to, lead(moment) OVER timeline IS NULL AS is_current
FROM changes WINDOW timeline AS (PARTITION BY user_id ORDER BY moment)
"""

REFRESHED_DAYS_SQL = """
SELECT make_timestamp(ts * 1000)::DATE AS play_date,
       count(*) FILTER (file_date < DATE '2025-01-01') AS plays_before, count(*) AS play_count,
       count(DISTINCT userid) AS listeners,
       CASE WHEN min(file_date) >= DATE '2025-01-01' THEN 'inserted'
            WHEN max(file_date) >= DATE '2025-01-01' THEN 'replaced' ELSE 'kept' END AS action
FROM activity_log WHERE page = 'NextSong' AND ts NOT NULL GROUP BY 1
"""

ERASURE_RECEIPTS_SQL = f"""{WITH_STAR}
SELECT userid AS user_id,
       (SELECT count(*) FROM songplays p WHERE p.user_id = userid) AS plays_deleted,
       (SELECT count(*) FROM users u WHERE u.user_id = userid) AS user_rows_deleted
FROM (SELECT DISTINCT userid FROM events WHERE page = 'CloseAccount' AND userid NOT NULL)
"""


def _build_table_sizes_sql(arrivals: str) -> str:
    return f"""(
WITH events AS (FROM activity_log WHERE {arrivals}),
catalog AS (FROM song_catalog WHERE {arrivals}), {STAR_DEFINITIONS}
SELECT 'songplays' AS table_name, count(*) AS size, count(*) AS distinct_keys FROM songplays
UNION ALL SELECT 'users', count(*), count(DISTINCT user_id) FROM users
UNION ALL SELECT 'songs', count(*), count(DISTINCT song_id) FROM songs
UNION ALL SELECT 'artists', count(*), count(DISTINCT artist_id) FROM artists
UNION ALL SELECT 'time', count(*), count(*) FROM "time"
)"""


ROLLED_BACK_ROWS_SQL = f"""
SELECT table_name, whole.size AS rows_before, whole.size - rest.size AS rows_removed,
       rest.size AS rows_after, rest.distinct_keys AS keys_after
FROM {_build_table_sizes_sql("true")} whole
JOIN {_build_table_sizes_sql("file_date != DATE '2024-12-11'")} rest USING (table_name)
"""
