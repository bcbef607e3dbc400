"""An analyst-style report in plain SQL over the stored star schema."""

from pyspark.sql import DataFrame

from playmart.warehouse import Warehouse
from playmart.warehouse.sql import run_sql

# Pre-aggregate plays before each join to avoid skew from hot timestamps and popular songs.
_PLAYS_BY_DECADE_SQL = """
WITH counted AS (
    SELECT song_id, start_time, count(*) AS plays FROM songplays GROUP BY song_id, start_time
),
played AS (
    SELECT song_id, weekday, sum(plays) AS plays
    FROM counted JOIN time USING (start_time)
    GROUP BY song_id, weekday
),
released AS (
    SELECT song_id, min(year) AS first_year FROM songs WHERE year > 0 GROUP BY song_id
)
SELECT first_year - first_year % 10 AS decade, weekday, sum(plays) AS play_count,
       count(song_id) AS songs_played
FROM played LEFT JOIN released USING (song_id)
GROUP BY decade, weekday
"""


def plays_by_decade(warehouse: Warehouse) -> DataFrame:
    """Count plays by weekday and the song's first release decade (null if the year is unknown)."""
    return run_sql(warehouse, _PLAYS_BY_DECADE_SQL)
