"""What the checks return, in plain DuckDB SQL over the datasets. Tests compare the two."""

from playmart.sources.datasets import DATASETS
from playmart.star.duckdb_sql import WITH_STAR

_UNION = "\nUNION ALL\n"
_SOURCE_COLUMNS = [
    (table, name, kind)
    for table in ("activity_log", "song_catalog")
    for name, kind in DATASETS[table].items()
]

MISSING_VALUES_SQL = WITH_STAR + _UNION.join(
    f"""
    SELECT '{table}s' AS table_name, '{name}' AS column_name, count(*) AS candidate_rows,
           count(*) - count({name}) AS null_rows
    FROM {table}_candidates"""
    for table, names in (
        ("songplay", ["start_time", "user_id"]),
        ("user", ["first_name", "last_name"]),
        ("song", ["title", "artist_id"]),
        ("artist", ["name"]),
    )
    for name in names
)

TEXT_LENGTHS_SQL = _UNION.join(
    f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, {limit} AS limit_bytes,
           count(*) FILTER (strlen({name}) > {limit}) AS too_long_rows,
           max(strlen({name}))::INT AS max_bytes
    FROM {table}"""
    for table, name, kind in _SOURCE_COLUMNS
    if kind == "string"
    for limit in [1 if name == "gender" else 256]
)

COLUMN_PROFILES_SQL = _UNION.join(f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
           count(*) - count({name}) AS null_count,
           count(*) FILTER ({name}::VARCHAR = '') AS empty_count,
           count(DISTINCT {name}) AS distinct_count,
           (SELECT coalesce(max(n), 0)
            FROM (SELECT count({name}) AS n FROM {table} GROUP BY {name})) AS top_count
    FROM {table}""" for table, name, _ in _SOURCE_COLUMNS)

DUPLICATE_KEYS_SQL = f"""{WITH_STAR}
SELECT *, count(*) AS row_count
FROM (
    SELECT 'users' AS table_name, user_id::VARCHAR AS key_value FROM users
    UNION ALL SELECT 'songs', song_id FROM songs
    UNION ALL SELECT 'artists', artist_id FROM artists
)
GROUP BY table_name, key_value HAVING count(*) > 1
"""

JOIN_OUTCOMES_SQL = WITH_STAR + _UNION.join(
    f"""
    SELECT '{table}' AS dimension, count(*) AS fact_rows, count(*) FILTER (n = 0) AS orphan_rows,
           count(*) FILTER (n > 1) AS multiplied_rows, coalesce(sum(n), 0)::BIGINT AS joined_rows
    FROM (SELECT (SELECT count(*) FROM "{table}" d WHERE d.{key} = p.{key}) AS n
          FROM songplays p)"""
    for table, key in (
        ("users", "user_id"),
        ("songs", "song_id"),
        ("artists", "artist_id"),
        ("time", "start_time"),
    )
)

MOST_FREQUENT_KEY_VALUES_SQL = f"""{WITH_STAR},
counts AS (
    SELECT *, count(*) AS n
    FROM (
        SELECT 'song_id' AS key_name, song_id AS key_value FROM songplays
        UNION ALL SELECT 'artist_id', artist_id FROM songplays
        UNION ALL SELECT 'user_id', user_id::VARCHAR FROM songplays
        UNION ALL SELECT 'session_id', session_id::VARCHAR FROM songplays
    )
    GROUP BY key_name, key_value
)
SELECT key_name, row_number() OVER (of_key ORDER BY n DESC, key_value NULLS LAST)::INT AS position,
       key_value, n AS row_count, n / sum(n) OVER of_key AS row_share,
       count(*) OVER of_key AS distinct_values
FROM counts WINDOW of_key AS (PARTITION BY key_name) QUALIFY position <= 10
"""

RECONCILED_PLAYS_SQL = """
WITH plays AS (
    SELECT make_timestamp(ts * 1000)::DATE AS play_date,
           CASE WHEN ts NOT NULL AND userid NOT NULL THEN
               (SELECT count(*) FROM song_catalog WHERE title = song AND artist_name = artist)
           END AS n
    FROM activity_log WHERE page = 'NextSong'
)
SELECT play_date, count(*) AS logged_plays, count(*) FILTER (n IS NULL) AS invalid_plays,
       count(*) FILTER (n = 0) AS unmatched_plays, count(*) FILTER (n = 1) AS single_plays,
       count(*) FILTER (n > 1) AS multiplied_plays, coalesce(sum(n), 0)::BIGINT AS fact_rows
FROM plays GROUP BY play_date
"""

UNMATCHED_SONGS_SQL = """
SELECT artist, song, count(*) AS play_count, count(DISTINCT userid) AS listeners,
       EXISTS (FROM song_catalog WHERE artist_name = artist) AS artist_known,
       EXISTS (FROM song_catalog WHERE title = song) AS title_known
FROM activity_log
WHERE page = 'NextSong' AND artist NOT NULL AND song NOT NULL
  AND NOT EXISTS (FROM song_catalog WHERE artist_name = artist AND title = song)
GROUP BY artist, song
"""

JSON_KEYS_SQL = r"""
WITH documents AS (
    SELECT file_path,
           CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line END AS document
    FROM log_lines WHERE file_path ^@ 'log_data/'
),
fields AS (
    SELECT file_path, json_key, json_type(document, '$."' || json_key || '"') AS kind
    FROM (SELECT *, unnest(json_keys(document)) AS json_key FROM documents)
)
SELECT json_key,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS line_count, count(DISTINCT file_path) AS file_count,
       min(file_path) AS first_file, json_key IN (SELECT json_key FROM log_field_map) AS mapped
FROM fields GROUP BY 1, 2
"""

DELIVERY_AUDIT_SQL = """
WITH first_copies AS (
    SELECT * EXCLUDE (file_date), min(file_date) AS first_date FROM activity_log GROUP BY ALL
),
days AS (
    SELECT file_date, count(*) AS row_count, count(*) - count(ts) AS undated_rows,
           count(*) FILTER (file_date > make_timestamp(ts * 1000)::DATE) AS late_rows,
           max(file_date - make_timestamp(ts * 1000)::DATE)::INT AS max_delay_days,
           (SELECT count(*) FROM first_copies WHERE first_date = file_date) AS new_events
    FROM activity_log GROUP BY file_date
)
SELECT *, row_count - new_events AS repeated_rows FROM days
"""

IS_EPOCH_SECONDS_SQL = """
abs(floor(ts / 86400) - epoch(file_date) / 86400)
    < abs(floor(ts / 86400000) - epoch(file_date) / 86400)
"""

EPOCH_SECOND_EVENTS_SQL = f"""
SELECT file_date, userid, sessionid, iteminsession, page, useragent, ts,
       make_timestamp(ts * 1000000) AS repaired_time,
       (file_date - repaired_time::DATE)::INT AS delay_days
FROM activity_log WHERE {IS_EPOCH_SECONDS_SQL}
"""

DELIVERY_VOLUMES_SQL = """
WITH calendar AS (
    SELECT unnest(generate_series(min(file_date), max(file_date), INTERVAL 1 DAY))::DATE AS day
    FROM activity_log
),
delivered AS (SELECT file_date, count(*) AS size FROM activity_log GROUP BY file_date),
days AS (
    SELECT day AS file_date, coalesce(size, 0) AS row_count, (
        SELECT median(d.size) FROM delivered d WHERE day - d.file_date IN (7, 14, 21, 28)
        HAVING count(*) >= 3
    ) AS usual_rows
    FROM calendar LEFT JOIN delivered ON file_date = day
)
SELECT *, CASE WHEN row_count = 0 THEN 'missing' WHEN usual_rows IS NULL THEN NULL
               WHEN row_count * 1.5 < usual_rows THEN 'low'
               WHEN row_count > usual_rows * 1.5 THEN 'high' ELSE 'usual' END AS verdict
FROM days
"""
