"""Load and validate the mapping from event staging columns to top-level JSON keys."""

import json
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from playmart.files import FileSystem
from playmart.warehouse.schema import STAGING_EVENTS

FieldMap = Mapping[str, str]

_TOP_LEVEL_PATH = re.compile(r"""\$(?:\.(\w+)|\['([^']+)'\]|\["([^"]+)"\])""")


def field_map_from_rows(df: DataFrame) -> FieldMap:
    """Build the mapping from `column_name` and `json_key` rows, one per staging column."""
    pairs = df.select("column_name", "json_key").take(len(STAGING_EVENTS.columns) + 1)
    return _validate_field_map(pairs)


def field_map_from_file(spark: SparkSession, path: str) -> FieldMap:
    """Load the mapping from a JSON file in either of two formats.

    `{"userid": "userId", ...}` maps each column to its key. `{"jsonpaths": ["$.artist", ...]}`
    lists one JSONPath per column, in column order.
    """
    document = json.loads(FileSystem(spark, path).read_text(path))
    if "jsonpaths" not in document:
        return _validate_field_map(list(document.items()))
    keys = [_parse_json_path_key(json_path) for json_path in document["jsonpaths"]]
    if len(keys) != len(STAGING_EVENTS.columns):
        raise ValueError(
            f"expected {len(STAGING_EVENTS.columns)} paths, found {len(keys)}"
        )
    return dict(zip(STAGING_EVENTS.columns, keys))


def _parse_json_path_key(json_path: str) -> str:
    match = _TOP_LEVEL_PATH.fullmatch(json_path)
    if not match:
        raise ValueError(f"not a path to a top-level key: {json_path}")
    return match[match.lastindex]


def _validate_field_map(pairs: Sequence[tuple[str, str]]) -> FieldMap:
    mapping = {column: key for column, key in pairs if isinstance(key, str)}
    if len(pairs) != len(mapping) or mapping.keys() != STAGING_EVENTS.columns.keys():
        expected = ", ".join(STAGING_EVENTS.columns)
        raise ValueError(
            f"the field mapping must name exactly one key for each of: {expected}"
        )
    return mapping
