"""Parse text that must be exactly one well-formed JSON object."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_broken",
}


def with_json_map(df: DataFrame, json_col: str) -> DataFrame:
    """Add `fields`, a map of top-level keys to variants; null unless `json_col` is one object."""
    parsed = _with_json_envelope(
        df, json_col, _parse_json_envelope(json_col, "map<string, variant>")
    )
    fields = F.when(F.col("well_formed"), F.get("_items", 0))
    return parsed.select(*df.columns, fields.alias("fields"))


def with_json_fields(
    df: DataFrame, json_col: str, keys: Mapping[str, str]
) -> DataFrame:
    """Extract top-level JSON values as string columns. `keys` maps column names to JSON keys.

    Key matching is case-sensitive. Also adds `well_formed`; where it is false, the extracted
    values are undefined.
    """
    aliases = {key: f"slot_{index}" for index, key in enumerate(keys.values())} | {
        "_end": "_end"
    }
    key_ddl = ", ".join(f"`{key.replace('`', '``')}` string" for key in aliases)
    # Spark resolves struct fields case-insensitively, so rename them before selecting them.
    alias_ddl = ", ".join(f"{alias} string" for alias in aliases.values())
    envelope = _parse_json_envelope(json_col, f"struct<{key_ddl}>").cast(
        _envelope_schema(f"struct<{alias_ddl}>")
    )
    field_exprs = (
        f"get(_items, 0).{aliases[key]} AS {name}" for name, key in keys.items()
    )
    return _with_json_envelope(df, json_col, envelope).selectExpr(
        *df.columns, "well_formed", *field_exprs
    )


def _parse_json_envelope(json_col: str, object_type: str) -> Column:
    """Parse `json_col` wrapped in an array, followed by a sentinel derived from its hash.

    Spark's parser stops at the end of the first object, so two concatenated records would parse
    as one and the second would be silently dropped. The sentinel is the second array element only
    if the input has no trailing content.
    """
    wrapped = F.concat(
        F.lit('{"_items":['),
        json_col,
        F.lit(',{"_end":"'),
        _sentinel(json_col),
        F.lit('"}]}'),
    )
    return F.from_json(wrapped, _envelope_schema(object_type), _STRICT_JSON_OPTIONS)


def _with_json_envelope(df: DataFrame, json_col: str, envelope: Column) -> DataFrame:
    # A generator stops the optimizer from inlining the parser into downstream filters, which
    # would parse each row several times.
    parsed = df.select("*", F.inline(F.array(envelope)))
    sentinel_is_second = (
        F.get("_items", 1)["_end"].try_cast("string").eqNullSafe(_sentinel(json_col))
    )
    has_object = F.expr("_broken IS NULL AND get(_items, 0) IS NOT NULL")
    return parsed.withColumn("well_formed", has_object & sentinel_is_second)


def _envelope_schema(object_type: str) -> str:
    return f"struct<_items array<{object_type}>, _broken string>"


def _sentinel(json_col: str) -> Column:
    return F.xxhash64(json_col).cast("string")
