"""Parse JSON records into typed staging columns, with a rejection reason for invalid records.

Spark's JSON reader silently turns a quoted number or a mistyped value into null. Here every value
is read as a string and cast by explicit rules, so a record either loads correctly or is rejected.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.strict_json import with_json_fields
from playmart.operators.rows import ensure_parallelism
from playmart.sources.field_map import FieldMap
from playmart.warehouse import Table
from playmart.warehouse.schema import STAGING_EVENTS, STAGING_SONGS, get_max_byte_length

BLANK = "blank"

# The JSON number grammar. The integer pattern omits the fraction and exponent.
_INTEGER_PATTERN = r"^-?(0|[1-9][0-9]*)\z"
_NUMBER_PATTERN = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


@dataclass(frozen=True)
class Delivery:
    """The inputs of one load. Each is read lazily, only if its staging table is not yet populated.

    Attributes:
        log_lines: Returns file_path, line_no and line, plus `split` if line_no is provisional.
        song_files: Returns file_path and body.
    """

    log_lines: Callable[[], DataFrame]
    song_files: Callable[[], DataFrame]
    field_map: FieldMap

    def decoded(self, table: Table) -> DataFrame:
        """Decode the records for the given staging table. See `decode` for the schema."""
        if table is STAGING_SONGS:
            return decode_songs(self.song_files())
        return decode_events(self.log_lines(), self.field_map)


def decode_events(log_lines: DataFrame, field_map: FieldMap) -> DataFrame:
    """Decode log lines using the field mapping. See `decode` for the schema."""
    lines = ensure_parallelism(log_lines, "file_path", "line_no")
    records = lines.withColumnRenamed("line", "raw_text").selectExpr(
        "'events' AS source", "*"
    )
    return decode(records, STAGING_EVENTS, field_map)


def decode_songs(song_files: DataFrame) -> DataFrame:
    """Decode song files, whose JSON keys match the column names. See `decode` for the schema."""
    files = ensure_parallelism(song_files, "file_path")
    records = files.selectExpr(
        "'songs' AS source", "file_path", "1L line_no", "body AS raw_text"
    )
    return decode(
        records, STAGING_SONGS, {name: name for name in STAGING_SONGS.columns}
    )


def decode(records: DataFrame, table: Table, field_map: FieldMap) -> DataFrame:
    """Parse each record into its source position, the columns of `table` and a validation result.

    `reason` is null for a valid record. Otherwise it is the first match among 'blank',
    'malformed', 'bad_number' and 'too_long', with the first invalid column in `column_name`.
    `raw_text` is kept only where `reason` is not null.
    """
    text_field_map = {f"{name}_text": field_map[name] for name in table.columns}
    parsed = with_json_fields(records, "raw_text", text_field_map)
    casts = [
        f"{_try_cast_sql(f'{name}_text', dtype, field_map[name])} AS {name}"
        for name, dtype in table.columns.items()
    ]
    validated = parsed.selectExpr("*", *casts).withColumn(
        "fault", F.expr(_first_error_sql(table))
    )
    return validated.selectExpr(
        *(name for name in records.columns if name != "raw_text"),
        *table.columns,
        "fault[0] AS reason",
        "fault[1] AS column_name",
        "IF(fault IS NULL, NULL, raw_text) AS raw_text",
    )


def is_valid_record() -> Column:
    return F.col("reason").isNull()


def filter_valid_records(decoded: DataFrame) -> DataFrame:
    return decoded.where(is_valid_record())


def filter_invalid_records(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason") != BLANK)


def _try_cast_sql(column: str, dtype: str, json_key: str) -> str:
    """Build a SQL expression that casts the string `column` to `dtype`, or is null on failure."""
    if dtype == "string":
        return column
    if dtype in ("int", "bigint"):
        return f"IF({column} RLIKE r'{_INTEGER_PATTERN}', try_cast({column} AS {dtype}), NULL)"
    as_double = f"try_cast({column} AS double)"
    if dtype == "double":
        return f"IF({column} RLIKE r'{_NUMBER_PATTERN}' AND abs({as_double}) < double('inf'), {as_double}, NULL)"
    # The parser rounds an unquoted number to a double, so recover the exact literal from raw_text.
    matches = (
        rf"""regexp_extract_all(raw_text, r'"{json_key}"\s*:\s*(-?[0-9][-+.0-9eE]*)')"""
    )
    literal = f"coalesce(get(filter({matches}, n -> try_cast(n AS double) = {as_double}), 0), {column})"
    # Casting to a zero-scale decimal would round 218.93 to 219, so truncate the fraction first.
    truncated = (
        f"IF({literal} ILIKE '%e%', try_cast(try_cast({literal} AS decimal(38, 20)) AS bigint),"
        f" try_cast(substring_index({literal}, '.', 1) AS bigint))"
    )
    return f"IF({column} RLIKE r'{_NUMBER_PATTERN}', try_cast({truncated} AS {dtype}), NULL)"


def _first_error_sql(table: Table) -> str:
    """Build a SQL expression for a record's first error as [reason, column], or null if valid."""
    parse_checks = [
        rf"WHEN NOT well_formed AND raw_text NOT RLIKE r'(?U)\S' THEN array('{BLANK}', NULL)",
        "WHEN NOT well_formed THEN array('malformed', NULL)",
    ]
    number_checks = [
        f"WHEN {name} IS NULL AND {name}_text != '' THEN array('bad_number', '{name}')"
        for name, dtype in table.columns.items()
        if dtype != "string"
    ]
    length_checks = [
        f"WHEN octet_length({name}) > {get_max_byte_length(name)} THEN array('too_long', '{name}')"
        for name, dtype in table.columns.items()
        if dtype == "string"
    ]
    return f"CASE {' '.join([*parse_checks, *number_checks, *length_checks])} END"
