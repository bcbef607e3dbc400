"""What the matching jobs return, in brute-force DuckDB SQL. Tests compare the two."""

BEST_SONG_MATCH_SQL = """
WITH plays AS (SELECT *, row_number() OVER () AS play FROM activity_log WHERE page = 'NextSong')
SELECT ts, userid, sessionid, artist, song, song_id, artist_id,
       CASE WHEN song_id IS NULL THEN 'none'
            WHEN title = song AND artist_name = artist THEN 'exact' ELSE 'cleaned' END AS match_kind
FROM plays
LEFT JOIN (FROM song_catalog WHERE song_id NOT NULL)
  ON regexp_replace(trim(lower(title), ' '), ' +', ' ', 'g')
   = regexp_replace(trim(lower(song), ' '), ' +', ' ', 'g')
 AND regexp_replace(trim(lower(artist_name), ' '), ' +', ' ', 'g')
   = regexp_replace(trim(lower(artist), ' '), ' +', ' ', 'g')
QUALIFY row_number() OVER (
    PARTITION BY play
    ORDER BY match_kind DESC, abs(duration - length) NULLS LAST, song_id, artist_id NULLS LAST
) = 1
"""

# DuckDB counts edits in bytes, so the characters of each pair are first renamed to one byte each.
TITLE_CORRECTIONS_SQL = """
WITH unmatched AS (
    SELECT artist, song, count(*) AS play_count FROM activity_log
    WHERE page = 'NextSong' AND song NOT NULL
      AND NOT EXISTS (FROM song_catalog WHERE artist_name = artist AND title = song)
    GROUP BY artist, song
),
pairs AS (
    SELECT artist, song, song_id, title, play_count,
           regexp_extract_all(lower(song), '(?s).') AS typed,
           regexp_extract_all(lower(title), '(?s).') AS listed,
           list_sort(list_distinct(typed || listed)) AS alphabet
    FROM unmatched JOIN song_catalog ON artist_name = artist
    WHERE title NOT NULL AND song_id NOT NULL
),
measured AS (
    SELECT artist, song, song_id, title, levenshtein(
               coalesce(array_to_string([chr(list_position(alphabet, c)) FOR c IN typed], ''), ''),
               coalesce(array_to_string([chr(list_position(alphabet, c)) FOR c IN listed], ''), '')
           )::INT AS distance, play_count
    FROM pairs
)
SELECT * FROM measured WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY artist, song ORDER BY distance, song_id, title) = 1
"""

IDENTITY_GROUPS_SQL = """
WITH RECURSIVE names AS (
    SELECT DISTINCT artist_id, nullif(trim(lower(artist_name), ' '), '') AS name
    FROM song_catalog WHERE artist_id NOT NULL
),
reached(artist_id, other) AS (
    SELECT artist_id, artist_id FROM names
    UNION
    SELECT reached.artist_id, b.artist_id
    FROM reached JOIN names a ON a.artist_id = other JOIN names b ON b.name = a.name
)
SELECT artist_id, min(other) AS group_id, count(*) OVER (PARTITION BY min(other)) AS group_size
FROM reached GROUP BY artist_id
"""
