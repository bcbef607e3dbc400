"""Filter captures against the URL blocklist and allowlist in effect at their fetch time.

A list entry has a `pattern`, an `action`, an `effective_at` time and a `category`. The pattern is
a domain, which also matches its subdomains, with an optional path, which matches everything below
it: `example.com` or `example.com/forum`. A `block` or `allow` action applies until the pattern's
next entry; any other action, such as `remove`, only ends the previous one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.corpus import nest_rows, unnest_rows
from playmart.operators.joins import lookup_join, skew_join
from playmart.operators.sequences import SlicedWindow
from playmart.session import materialize

RESULT_COLUMNS = ("blocked", "pattern", "category", "listed_at")

# Times are epoch microseconds. These sentinels lie outside the timestamp range (years 1 to 9999).
_BEGINNING, _END = -(2**60), 2**60
# Each time grid's cells are 2^4 times as wide as those of the previous grid.
_GRID_STEP_BITS = 4
# Extracts a URL's host and path, skipping the scheme, user info, port, query and fragment.
_URL_REGEX = r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*://|//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*([^?#]*)"


def apply_url_blocklist(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add `blocked` and the matching entry's `pattern`, `category` and `listed_at` to each row.

    `captures` has `url` and `fetched_at`. Among the entries in effect at that time, the longest
    domain takes precedence, then the longest path. Captures with no match are not blocked. Hosts
    are case-insensitive and paths are case-sensitive. A null URL, or one without a host, matches
    nothing. A capture with a null `fetched_at` is checked against the latest entries. All rows are
    kept, including duplicates, and existing columns with the result names are replaced.
    """
    intervals = materialize(build_validity_intervals(entries))
    fetch_time = F.coalesce(_to_epoch_micros("fetched_at"), F.lit(_END - 1)).alias(
        "time"
    )
    nested = nest_rows(captures, capture=F.struct("url", fetch_time))
    candidates = _explode_candidate_patterns(
        nested.select("capture").distinct(), intervals
    )
    rule = F.struct(
        "labels", "segments", "blocks", "pattern", "category", "effective_at"
    )
    best_matches = (
        _as_of_join(candidates, intervals)
        .groupBy("capture")
        .agg(F.max(rule).alias("rule"))
    )
    flagged = skew_join(nested, best_matches, ["capture"], "left").selectExpr(
        "row",
        "rule.blocks IS TRUE AS blocked",
        "rule.pattern",
        "rule.category",
        "rule.effective_at AS listed_at",
    )
    return unnest_rows(flagged, *RESULT_COLUMNS)


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return the block and allow entries with their half-open validity interval [`start`, `end`).

    An entry with a null time has no lower bound, and one without a host is ignored. Ties on pattern
    and time resolve to block, then allow, then other actions, and finally to the last category in
    sort order. Each pattern's history is sorted in time slices, so it can be arbitrarily long.
    """
    host_labels = _host_labels("pattern")
    path_segments = _path_segments("pattern")
    parsed = entries.where(F.size(host_labels) > 0).select(
        _build_pattern(host_labels, path_segments).alias("pattern"),
        F.size(host_labels).alias("labels"),
        F.size(path_segments).alias("segments"),
        F.coalesce(_to_epoch_micros("effective_at"), F.lit(_BEGINNING)).alias("start"),
        F.expr(
            "CASE action WHEN 'block' THEN true WHEN 'allow' THEN false END AS blocks"
        ),
        "category",
        "effective_at",
    )
    keys = ["pattern", "labels", "segments", "start"]
    top_priority_entry = F.max(F.struct("blocks", "category", "effective_at")).alias(
        "entry"
    )
    changes = parsed.groupBy(*keys).agg(top_priority_entry).select(*keys, "entry.*")
    history_window = SlicedWindow(["pattern"], ["start"], F.shiftright("start", 32))
    return (
        history_window.with_next(changes, ["start"])
        .where("blocks IS NOT NULL")
        .withColumn("end", F.coalesce("next.start", F.lit(_END)))
        .drop("next")
    )


def _explode_candidate_patterns(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return a row per capture and matching `pattern`, up to the list's max host and path depth."""
    max_labels, max_segments = intervals.agg(F.max("labels"), F.max("segments")).first()
    parsed = captures.select(
        "capture",
        _host_labels("capture.url").alias("host"),
        _path_segments("capture.url").alias("path"),
    ).where("size(host) > 0")
    host_depths = F.sequence(F.lit(1), F.least(F.size("host"), F.lit(max_labels or 1)))
    path_depths = F.sequence(
        F.lit(0), F.least(F.size("path"), F.lit(max_segments or 0))
    )
    exploded = parsed.withColumn("labels", F.explode(host_depths)).withColumn(
        "depth", F.explode(path_depths)
    )
    pattern = _build_pattern(
        F.slice("host", -F.col("labels"), "labels"), F.slice("path", 1, "depth")
    )
    return exploded.select("capture", pattern.alias("pattern"))


def _as_of_join(candidates: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each candidate to the interval of its pattern that contains its capture time.

    Each interval is bucketed on the finest time grid whose cells are wider than the interval, so it
    spans at most two cells. A cell holds few intervals because they don't overlap. A candidate
    looks up one cell per grid used by its pattern, so its cost doesn't grow with the pattern's
    history. Hot patterns are salted like any other skewed join key.
    """
    duration_bits = F.length(F.bin(F.col("end") - F.col("start")))
    grid = (F.ceil(duration_bits / _GRID_STEP_BITS) * _GRID_STEP_BITS).cast("int")
    intervals_with_grid = intervals.withColumn("grid", F.least(grid, F.lit(63)))
    cells = F.expr("sequence(shiftright(start, grid), shiftright(end - 1, grid))")
    bucketed_intervals = materialize(
        intervals_with_grid.withColumn("cell", F.explode(cells))
    )
    pattern_grids = materialize(bucketed_intervals.select("pattern", "grid").distinct())
    candidates_with_grid = lookup_join(candidates, pattern_grids, ["pattern"])
    bucketed_candidates = candidates_with_grid.withColumn(
        "cell", F.expr("shiftright(capture.time, grid)")
    )
    joined = lookup_join(
        bucketed_candidates, bucketed_intervals, ["pattern", "grid", "cell"]
    )
    return joined.where("start <= capture.time AND capture.time < end")


def _host_labels(url_col: str) -> Column:
    return F.array_remove(
        F.split(F.lower(F.regexp_extract(url_col, _URL_REGEX, 1)), r"\."), ""
    )


def _path_segments(url_col: str) -> Column:
    return F.array_remove(
        F.split(F.trim(F.regexp_extract(url_col, _URL_REGEX, 2)), "/"), ""
    )


def _build_pattern(host_labels: Column, path_segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(host_labels, "."), path_segments)


def _to_epoch_micros(time_col: str) -> Column:
    """Convert to epoch microseconds. Naive dates and times are UTC, whatever the session zone."""
    ntz_micros = f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01', {time_col}::timestamp_ntz)"
    return F.expr(
        f"IF(typeof({time_col}) = 'timestamp', unix_micros({time_col}::timestamp), {ntz_micros})"
    )
