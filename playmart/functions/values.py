"""Column expressions for log events and song records."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAY_PAGE = "NextSong"
FINGERPRINT_COLUMNS = ["fingerprint_high", "fingerprint_low"]


def is_play() -> Column:
    """Return true for song play events."""
    return F.col("page") == PLAY_PAGE


def is_account_closure() -> Column:
    """Return true for account closure events with a non-null user ID."""
    return (F.col("page") == "CloseAccount") & all_not_null("userid")


def all_not_null(*columns: str) -> Column:
    """Return true where all `columns` are non-null. Unlike `dropna`, it pushes down to Parquet."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns) or "true")


def whole_seconds(duration: str) -> Column:
    """Truncate a duration toward zero, as a double: 218.93 becomes 218.0 and -1.5 becomes -1.0."""
    seconds = F.col(duration).cast("double")
    return seconds - seconds % 1


def has_valid_coordinates(latitude: str, longitude: str) -> Column:
    """Return true where both coordinates are non-null and in range."""
    return F.col(latitude).between(-90, 90) & F.col(longitude).between(-180, 180)


def cleaned(text: str) -> Column:
    """Lowercase and trim `text`, and collapse repeated spaces."""
    return F.regexp_replace(F.trim(F.lower(text)), " {2,}", " ")


def fingerprint(columns: Collection[str]) -> list[Column]:
    """Return a 128-bit row hash as the two `FINGERPRINT_COLUMNS`.

    The hash replaces wide rows in shuffles and ledgers. Equal rows get equal hashes, with nulls
    treated as equal. The probability of any collision among 10^12 distinct rows is about 10^-15.
    """
    # Spark's hash functions skip nulls, so without the null flags (x, NULL) and (NULL, x) collide.
    hash_args = ", ".join(f"`{name}` IS NULL, `{name}`" for name in columns)
    return [
        F.expr(f"xxhash64('{hash_col}', {hash_args})").alias(hash_col)
        for hash_col in FINGERPRINT_COLUMNS
    ]


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum `value` over the rows in a group that match `condition`, or return 0 if none do."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))
