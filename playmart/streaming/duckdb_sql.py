"""DuckDB batch queries that compute the expected output of the streaming jobs, for tests."""

UNIQUE_EVENTS_SQL = "SELECT DISTINCT * EXCLUDE (file_date) FROM activity_log"

HOURLY_PLAYS_SQL = """
SELECT date_trunc('hour', make_timestamp(ts * 1000)) AS hour_start, level, count(*) AS play_count,
       count(DISTINCT userid) AS listeners,
       coalesce(fsum(length) FILTER (length > 0), 0) AS song_seconds
FROM activity_log WHERE page = 'NextSong' AND ts NOT NULL GROUP BY 1, 2
"""

TRENDING_SONGS_SQL = """
WITH counts AS (
    SELECT time_bucket(INTERVAL 6 HOUR, make_timestamp(ts * 1000)) - to_hours(hours)
               AS window_start,
           artist, song, count(*) AS play_count
    FROM activity_log, unnest([0, 6, 12, 18]) AS earlier(hours)
    WHERE page = 'NextSong' AND ts NOT NULL AND artist NOT NULL AND song NOT NULL GROUP BY ALL
)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY play_count DESC, artist, song)::INT
           AS position,
       artist, song, play_count
FROM counts QUALIFY position <= 10
"""

VISITS_SQL = """
WITH marked AS (
    SELECT userid, ts, page, ts - lag(ts) OVER (PARTITION BY userid ORDER BY ts) > 1800000 AS opens
    FROM activity_log WHERE userid NOT NULL AND ts NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY userid ORDER BY ts) AS visit FROM marked
)
SELECT userid AS user_id, make_timestamp(min(ts) * 1000) AS visit_start,
       make_timestamp(max(ts) * 1000) AS visit_end, count(*) AS event_count,
       count(*) FILTER (page = 'NextSong') AS play_count
FROM numbered GROUP BY userid, visit
"""

USER_STATE_SQL = """
WITH events AS (FROM activity_log WHERE userid NOT NULL AND ts NOT NULL),
levels AS (
    SELECT DISTINCT ON (userid) userid, level FROM events WHERE level NOT NULL
    ORDER BY ts DESC, iteminsession DESC NULLS LAST, level DESC
),
last_plays AS (
    SELECT DISTINCT ON (userid) userid, artist AS last_artist, song AS last_song FROM events
    WHERE page = 'NextSong' AND artist NOT NULL AND song NOT NULL
    ORDER BY ts DESC, iteminsession DESC NULLS LAST, artist DESC, song DESC
)
SELECT userid AS user_id, max(ts) AS last_ts, count(*) FILTER (page = 'NextSong') AS play_count,
       levels.level, last_artist, last_song
FROM events LEFT JOIN levels USING (userid) LEFT JOIN last_plays USING (userid) GROUP BY ALL
"""

ADVERT_UPGRADES_SQL = """
SELECT DISTINCT userid AS user_id, make_timestamp(u.ts * 1000) AS upgrade_time,
       make_timestamp(a.ts * 1000) AS advert_time, u.ts - a.ts AS lead_ms
FROM activity_log u JOIN activity_log a USING (userid)
WHERE u.page = 'Upgraded' AND a.page = 'Advert' AND u.ts - a.ts BETWEEN 0 AND 3600000
"""
