"""What the star queries return, in plain DuckDB SQL over the datasets. Tests compare the two."""

# Definitions of the five tables and their candidates, over relations `events` and `catalog`.
STAR_DEFINITIONS = """
songplay_candidates AS (
    SELECT make_timestamp(e.ts // 1000 * 1000000) AS start_time, e.userid AS user_id, e.level,
           c.song_id, c.artist_id, e.sessionid AS session_id, e.location, e.useragent AS user_agent,
           make_timestamp(e.ts * 1000) AS played_at, c.year, c.artist_latitude, c.artist_longitude
    FROM events e, catalog c
    WHERE e.page = 'NextSong' AND c.title = e.song AND c.artist_name = e.artist
),
user_candidates(user_id, first_name, last_name, gender, level) AS (
    SELECT DISTINCT userid, firstname, lastname, gender, level FROM events WHERE userid NOT NULL
),
song_candidates(song_id, title, artist_id, year, duration) AS (
    SELECT DISTINCT song_id, title, artist_id, year, trunc(duration::DOUBLE) + 0
    FROM catalog WHERE song_id NOT NULL
),
artist_candidates(artist_id, name, location, latitude, longitude) AS (
    SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
    FROM catalog WHERE artist_id NOT NULL
),
songplays AS (FROM songplay_candidates WHERE start_time NOT NULL AND user_id NOT NULL),
users AS (FROM user_candidates WHERE first_name NOT NULL AND last_name NOT NULL),
songs AS (FROM song_candidates WHERE title NOT NULL AND artist_id NOT NULL),
artists AS (FROM artist_candidates WHERE name NOT NULL),
"time"(start_time, hour, day, week, month, year, weekday) AS (
    SELECT t, hour(t)::INT, day(t)::INT, week(t)::INT, month(t)::INT, year(t)::INT,
           dayofweek(t)::INT
    FROM (SELECT DISTINCT make_timestamp(ts // 1000 * 1000000) AS t FROM events WHERE ts NOT NULL)
)"""

WITH_STAR = f"""
WITH events AS (FROM activity_log), catalog AS (FROM song_catalog), {STAR_DEFINITIONS}"""

FACT_COLUMNS = (
    "start_time, user_id, level, song_id, artist_id, session_id, location, user_agent"
)

SONGPLAYS_WITHOUT_IDS_SQL = f"{WITH_STAR} SELECT {FACT_COLUMNS} FROM songplays"
USERS_SQL = f"{WITH_STAR} SELECT * FROM users"
SONGS_SQL = f"{WITH_STAR} SELECT * FROM songs"
ARTISTS_SQL = f"{WITH_STAR} SELECT * FROM artists"
TIME_SQL = f'{WITH_STAR} SELECT * FROM "time"'

NUMBERED_SONGPLAYS_SQL = f"""{WITH_STAR}
SELECT row_number() OVER (ORDER BY {FACT_COLUMNS}) - 1 AS songplay_id, {FACT_COLUMNS}
FROM songplays
"""

SONG_TOTALS_SQL = f"""{WITH_STAR}
SELECT song_id, title, count(user_id) AS play_count, count(DISTINCT user_id) AS listeners
FROM (SELECT song_id, min(title) AS title FROM songs GROUP BY song_id)
LEFT JOIN songplays USING (song_id)
GROUP BY song_id, title
"""

PLAYS_IN_TIME_RANGE_SQL = f"""{SONGPLAYS_WITHOUT_IDS_SQL}
WHERE start_time >= TIMESTAMP '2024-12-30' AND start_time < TIMESTAMP '2025-01-02'
"""

SONGS_IN_YEAR_RANGE_SQL = f"""{WITH_STAR}
SELECT *, (SELECT count(*) FROM songplays p WHERE p.song_id = s.song_id) AS play_count
FROM songs s WHERE year BETWEEN 1990 AND 1999
"""

ARTISTS_IN_NAME_RANGE_SQL = f"""{WITH_STAR}
SELECT *,
       (SELECT count(DISTINCT song_id) FROM catalog c WHERE c.artist_id = a.artist_id) AS song_count
FROM artists a WHERE name >= 'D' AND name < 'G'
"""

MONTHLY_MANIFEST_SQL = f"""{WITH_STAR}
SELECT year(start_time)::INT AS year, month(start_time)::INT AS month, count(*) AS row_count,
       count(DISTINCT user_id) AS listeners, min(start_time) AS first_start,
       max(start_time) AS last_start
FROM songplays GROUP BY 1, 2
"""

PLAY_DETAILS_WITHOUT_IDS_SQL = f"""{WITH_STAR},
u AS (SELECT DISTINCT ON (user_id) user_id, last_name, first_name, gender FROM users
      ORDER BY last_name DESC, first_name DESC, gender DESC NULLS LAST),
s AS (SELECT DISTINCT ON (song_id) song_id, year AS release_year, duration, title FROM songs
      ORDER BY year DESC NULLS LAST, duration DESC NULLS LAST, title DESC),
a AS (SELECT DISTINCT ON (artist_id) artist_id, name AS artist_name, location AS artist_location
      FROM artists ORDER BY name DESC, location DESC NULLS LAST),
t AS (SELECT start_time, hour, week, weekday FROM "time")
FROM (SELECT {FACT_COLUMNS} FROM songplays)
LEFT JOIN u USING (user_id) LEFT JOIN s USING (song_id) LEFT JOIN a USING (artist_id)
LEFT JOIN t USING (start_time)
"""
