"""Brute-force DuckDB reference queries that tests compare with the exact models' output."""

from playmart.behaviour.duckdb_sql import PLAY_STEPS_CTE

_WITH_TRANSITIONS = f"""
WITH {PLAY_STEPS_CTE},
transitions AS MATERIALIZED (
    SELECT artist, song, next_artist, next_song, count(*) AS transition_count,
           count(*) / sum(count(*)) OVER (PARTITION BY artist, song) AS probability
    FROM play_steps WHERE next_artist != artist OR next_song != song
    GROUP BY artist, song, next_artist, next_song
)"""

NEXT_SONGS_SQL = f"""{_WITH_TRANSITIONS}
SELECT artist, song, row_number() OVER (
           PARTITION BY artist, song ORDER BY transition_count DESC, next_artist, next_song
       )::INT AS position,
       next_artist, next_song, transition_count, probability
FROM transitions QUALIFY position <= 3
"""

_PAGERANK_STEPS = ",".join(f"""
scores_{step + 1} AS MATERIALIZED (
    SELECT n.artist, n.song, n.dead_end, 0.15 / n.total + 0.85 * (
               coalesce(sum(s.score * t.probability), 0)
               + (SELECT coalesce(sum(score), 0) FROM scores_{step} WHERE dead_end) / n.total
           ) AS score
    FROM nodes n
    LEFT JOIN transitions t ON t.next_artist = n.artist AND t.next_song = n.song
    LEFT JOIN scores_{step} s ON s.artist = t.artist AND s.song = t.song
    GROUP BY n.artist, n.song, n.dead_end, n.total
)""" for step in range(20))

SONG_CENTRALITY_SQL = f"""{_WITH_TRANSITIONS},
nodes AS MATERIALIZED (
    SELECT artist, song, count(*) OVER () AS total,
           NOT EXISTS (FROM transitions t WHERE t.artist = p.artist AND t.song = p.song) AS dead_end
    FROM (SELECT DISTINCT artist, song FROM play_steps) p
),
scores_0 AS (SELECT artist, song, dead_end, 1 / total AS score FROM nodes), {_PAGERANK_STEPS}
SELECT artist, song, score FROM scores_20
"""

SONG_PAIRS_SQL = """
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY artist, song) AS sessions
    FROM (
        SELECT DISTINCT userid, sessionid, artist, song FROM activity_log
        WHERE page = 'NextSong' AND userid NOT NULL AND sessionid NOT NULL
          AND artist NOT NULL AND song NOT NULL
    )
)
SELECT a.artist AS artist_a, a.song AS song_a, b.artist AS artist_b, b.song AS song_b,
       count(*) AS sessions_both, a.sessions AS sessions_a, b.sessions AS sessions_b,
       count(*) * (SELECT count(DISTINCT (userid, sessionid)) FROM members)
           / (a.sessions * b.sessions) AS lift
FROM members a JOIN members b USING (userid, sessionid)
WHERE (a.artist, a.song) < (b.artist, b.song)
GROUP BY 1, 2, 3, 4, 6, 7 HAVING count(*) >= 5
"""

LISTENER_PAIRS_SQL = """
WITH sets AS (
    SELECT *, count(*) OVER (PARTITION BY userid) AS size
    FROM (
        SELECT DISTINCT userid, artist, song FROM activity_log
        WHERE page = 'NextSong' AND userid NOT NULL AND artist NOT NULL AND song NOT NULL
    )
    QUALIFY size >= 10
)
SELECT a.userid AS user_a, b.userid AS user_b, count(*) AS shared_songs,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM sets a JOIN sets b USING (artist, song) WHERE a.userid < b.userid
GROUP BY a.userid, b.userid, a.size, b.size HAVING jaccard >= 0.5
"""
